"""Dashboard SQL queries that read the published facts and forecast report by catalog name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.time import to_naive_utc
from gridhouse.operators.current import READING_KEY
from gridhouse.operators.frames import union_all
from gridhouse.plans import models
from gridhouse.sources.warehouse import PARTITION_PREFIX


def hourly_series(
    spark: SparkSession, namespace: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the row count and sum of each series per UTC hour in the range [`start`, `end`).

    A series is a fact measure or a report type. Only the day partitions in range are scanned.
    """
    bounds = ", ".join(f"TIMESTAMP_NTZ '{to_naive_utc(ts)}'" for ts in (start, end))

    def build_fact_query(name: str) -> str:
        columns = spark.table(f"{namespace}.{name}").drop(*READING_KEY).columns
        sums = (
            f"'{col}', sum({col})"
            for col in columns
            if not col.startswith(PARTITION_PREFIX)
        )
        return f"""
            SELECT '{name}' AS relation, series, hour_start, row_count, value_sum
            FROM (SELECT window.start AS hour_start, count(*) AS row_count,
                         map({", ".join(sums)}) AS sums
                  FROM {name}_between({bounds}) GROUP BY window(ts, '1 hour'))
            LATERAL VIEW explode(sums) AS series, value_sum
        """

    report_query = f"""
        SELECT '{models.REPORT_VIEW}' AS relation, type AS series, window.start AS hour_start,
               count(*) AS row_count, sum(load) AS value_sum
        FROM {models.REPORT_VIEW}_between({bounds}) GROUP BY type, window(ts, '1 hour')
    """
    queries = [*(build_fact_query(fact.name) for fact in models.FACTS), report_query]
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        return union_all(map(spark.sql, queries))
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
