"""Generate the data dictionary from catalog metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.feeds import FEEDS, Feed
from gridhouse.operators.frames import union_all
from gridhouse.plans import models
from gridhouse.plans.catalog import Namespaces, relations
from gridhouse.sources.warehouse import PARTITION_PREFIX, Warehouse

DICTIONARY_FILE = "data_dictionary.md"

_LINEAGE = {
    **{f"vw_{feed.name}": feed.name for feed in FEEDS},
    **{
        fact.name: ", ".join(
            f"{models.staging_name(x)} (from vw_{x.name})" for x in fact.feeds
        )
        for fact in models.FACTS
    },
    models.CALENDAR_NAME: "the date of the run",
    models.REPORT_VIEW: models.FORECAST_FACT.name,
}
_DEFAULT_LINEAGE = {"raw": "the landing folder", "modelled": "a job of its own"}


def write_data_dictionary(
    warehouse: Warehouse, namespaces: Namespaces = Namespaces()
) -> str:
    """Document all published relations in a Markdown file in the warehouse and return its path."""
    spark, lines = warehouse.spark, ["# Data dictionary"]
    for layer, name, relation in relations(spark, namespaces):
        lineage = _LINEAGE.get(relation.name, _DEFAULT_LINEAGE[layer])
        summary = f"{relation.description or relation.name}. Built from {lineage}."
        lines += ["", f"## {name}", "", summary]
        lines += ["", "| Column | Type | Description |", "| --- | --- | --- |"]
        lines += [
            f"| {column.name} | {column.dataType} | {column.description or ''} |"
            for column in spark.catalog.listColumns(name)
            if not column.name.startswith(PARTITION_PREFIX)
        ]
    warehouse.root.write_text(DICTIONARY_FILE, "\n".join([*lines, ""]))
    return f"{warehouse.root.path}/{DICTIONARY_FILE}"


def describe_source_columns(
    spark: SparkSession, namespaces: Namespaces = Namespaces()
) -> DataFrame:
    """Return the description, not-null rule and null count of each published source view column."""

    def profile_columns(feed: Feed) -> DataFrame:
        name = f"{namespaces.raw}.vw_{feed.name}"
        view = spark.catalog.getTable(name)
        entries = [
            F.struct(
                F.lit(view.name).alias("relation"),
                F.lit(column.name).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.lit(view.description).alias("relation_description"),
                F.lit(column.description).cast("string").alias("description"),
                F.lit(column.name in feed.required).alias("tested_not_null"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column.name)).alias("null_count"),
            )
            for position, column in enumerate(spark.catalog.listColumns(name), start=1)
        ]
        return (
            spark.table(name)
            .agg(F.array(*entries).alias("entries"))
            .select(F.inline("entries"))
        )

    return union_all(map(profile_columns, FEEDS))
