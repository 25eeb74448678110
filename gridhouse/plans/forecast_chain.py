"""End-to-end forecast pipeline: responses, landing, staging, fact and long-format report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridhouse.feeds import FORECAST_FEEDS
from gridhouse.functions.keys import country_key
from gridhouse.plans.ingest import ingest
from gridhouse.plans.models import FORECAST_FACT, unpivot_forecasts
from gridhouse.plans.refresh import rebuild_facts
from gridhouse.session import map_concurrently
from gridhouse.sources.landing import Landing
from gridhouse.sources.warehouse import Warehouse


def run_forecast_pipeline(
    responses: DataFrame, landing: Landing, warehouse: Warehouse
) -> DataFrame:
    """Ingest both forecast feeds, rebuild their tables and return the report per `country_key`.

    Areas are matched case-insensitively, as in the landing zone. Every stage is idempotent, so a
    run interrupted at any point can be completed by rerunning it.
    """
    map_concurrently(
        landing.spark, lambda feed: ingest(responses, landing, feed), FORECAST_FEEDS
    )
    views = {
        feed: view.withColumn("country_code", country_key())
        for feed, view in landing.views(FORECAST_FEEDS).items()
    }
    rebuild_facts(views, warehouse, [FORECAST_FACT], by_country=True)
    fact_df = FORECAST_FACT.table(warehouse).read()
    return unpivot_forecasts(fact_df.withColumnRenamed("country_code", "country_key"))
