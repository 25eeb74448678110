"""Warehouse jobs exposed as named queries over a dataset directory.

Each query runs its job in a scratch landing zone or warehouse and returns the job's output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.feeds import (
    ACTUAL_LOAD,
    FEEDS,
    FORECAST_FEEDS,
    GENERATION,
    LOAD_FORECAST,
    WIND_SOLAR_SWAPPED,
    WIND_SOLAR_FORECAST,
    Feed,
    with_wind_columns_swapped,
)
from gridhouse.functions.keys import logical_date
from gridhouse.operators.frames import union_all
from gridhouse.plans import (
    compaction,
    dashboard,
    dictionary,
    forecast_chain,
    generation_repair,
    incremental,
    ingest,
    models,
    propagation,
    requests,
    wind_repair,
)
from gridhouse.session import materialize, map_concurrently, create_literal_df
from gridhouse.sources import responses, seeds
from gridhouse.sources.dataset import UPSERT_BUCKETS, Dataset
from gridhouse.sources.landing import to_published_view
from gridhouse.sources.names import CatalogEntry
from gridhouse.sources.warehouse import BY_DAY, Table, Warehouse

AS_OF = date(2024, 4, 3)
REFRESH_TIMES = (
    datetime(2024, 3, 29, 7),
    datetime(2024, 4, 3, 7),
    datetime(2024, 4, 5, 7),
)


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand scheduled runs into provider requests."""
    return requests.request_grid(Dataset(spark, data_dir).table("scheduled_runs"))


def backfill_requests(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the country-days that are due but have not landed."""
    data = Dataset(spark, data_dir)
    return requests.backfill_requests(data.table("scheduled_runs"), data.views(), as_of)


def extract_actual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract load readings for the scheduled requests, with their response IDs."""
    return _extract_feed(Dataset(spark, data_dir), ACTUAL_LOAD)


def extract_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract load forecasts for the scheduled requests, with their response IDs."""
    return _extract_feed(Dataset(spark, data_dir), LOAD_FORECAST)


def extract_wind_solar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract wind and solar forecasts for the scheduled requests, with wind columns swapped."""
    return _extract_feed(Dataset(spark, data_dir), WIND_SOLAR_SWAPPED)


def extract_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract generation rows for the scheduled requests, with their response IDs."""
    return _extract_feed(Dataset(spark, data_dir), GENERATION)


def ingest_actual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest actual load from the latest response for each country-day."""
    return _ingest_feed(Dataset(spark, data_dir), ACTUAL_LOAD)


def ingest_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the day-ahead load forecast under its run's logical date."""
    return _ingest_feed(Dataset(spark, data_dir), LOAD_FORECAST)


def ingest_wind_solar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the day-ahead wind and solar forecasts with the wind columns swapped."""
    return _ingest_feed(Dataset(spark, data_dir), WIND_SOLAR_SWAPPED)


def ingest_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest generation by column position, rejecting responses with too few columns."""
    return _ingest_feed(Dataset(spark, data_dir), GENERATION)


def ingest_generation_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest generation by provider label, so no response is rejected or misaligned."""
    data = Dataset(spark, data_dir)
    return _ingest_feed(
        data, responses.labelled_generation(data.table("production_types"))
    )


def normalize_generation_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation readings in long format, mapped by provider label."""
    data = Dataset(spark, data_dir)
    return responses.generation_by_label(
        data.table("responses"), data.table("production_types")
    )


def replace_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed actual load after overwriting the country-days that have new responses."""
    data = Dataset(spark, data_dir)
    landing = data.scratch_landing([ACTUAL_LOAD], UPSERT_BUCKETS)
    ingest.ingest(data.table("responses"), landing, ACTUAL_LOAD)
    return landing.read(ACTUAL_LOAD)


def catch_up_forecasts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 4, 4),
    lookback_days: int = requests.LOOKBACK_DAYS,
) -> DataFrame:
    """Backfill missing forecasts and return the landed country-days."""
    data = Dataset(spark, data_dir)
    feeds = with_wind_columns_swapped(FORECAST_FEEDS)
    landing = data.scratch_landing(feeds)
    ingest.backfill_missing_days(
        data.table("responses"), landing, as_of, lookback_days, feeds
    )
    return ingest.landed_snapshots(landing, feeds).select(
        "feed", *requests.COUNTRY_DAY_KEY, "row_count", "response_id"
    )


def scan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source view over a landing directory of wind and solar forecasts."""
    landing = Dataset(spark, data_dir).scratch_landing([WIND_SOLAR_FORECAST])
    return to_published_view(landing.view(WIND_SOLAR_FORECAST))


def vw_actual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual load source view: every landed row with its import date."""
    return to_published_view(Dataset(spark, data_dir).view(ACTUAL_LOAD))


def vw_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load forecast source view."""
    return to_published_view(Dataset(spark, data_dir).view(LOAD_FORECAST))


def vw_wind_solar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind and solar forecast source view."""
    return to_published_view(Dataset(spark, data_dir).view(WIND_SOLAR_FORECAST))


def vw_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generation source view."""
    return to_published_view(Dataset(spark, data_dir).view(GENERATION))


def stg_actual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the actual load staging table."""
    return _build_staging(Dataset(spark, data_dir), ACTUAL_LOAD)


def stg_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the load forecast staging table."""
    return _build_staging(Dataset(spark, data_dir), LOAD_FORECAST)


def stg_wind_solar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the wind and solar forecast staging table."""
    return _build_staging(Dataset(spark, data_dir), WIND_SOLAR_FORECAST)


def stg_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the generation staging table."""
    return _build_staging(Dataset(spark, data_dir), GENERATION)


def fct_actual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the load fact table."""
    data = Dataset(spark, data_dir)
    return _build_fact_table(data, models.LOAD_FACT, data.scratch_warehouse()).read()


def fct_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the generation fact table."""
    data = Dataset(spark, data_dir)
    return _build_fact_table(
        data, models.GENERATION_FACT, data.scratch_warehouse()
    ).read()


def fct_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the forecast fact table, joining wind and solar to each load forecast."""
    data = Dataset(spark, data_dir)
    return _build_fact_table(
        data, models.FORECAST_FACT, data.scratch_warehouse()
    ).read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension through the year of the latest actual load import."""
    data = Dataset(spark, data_dir)
    run_date = data.landed(ACTUAL_LOAD).agg(F.max(logical_date())).first()[0]
    dates_df = models.build_dim_date(spark, run_date or date.min)
    return models.calendar_table(data.scratch_warehouse()).rebuild(dates_df).read()


def forecast_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, solar and wind forecasts in long format and time order; also `vw_forecast_by_type`."""
    return models.register_report_view(fct_forecast(spark, data_dir))


def forecast_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot forecasts with their area, leaving them unsorted for downstream processing."""
    fact_df = _build_fact_rows(
        Dataset(spark, data_dir), models.FORECAST_FACT, by_country=True
    )
    return models.unpivot_forecasts(fact_df)


def read_load_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 25, 6),
    end: datetime = datetime(2024, 4, 1, 6),
) -> DataFrame:
    """Read a time range from the load fact table, with its date dimension attributes."""
    data = Dataset(spark, data_dir)
    warehouse = data.scratch_warehouse()
    _build_fact_table(data, models.LOAD_FACT, warehouse)
    return models.read_load_between(warehouse, start, end)


def provider_to_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from provider responses to the long-format forecast report per area."""
    data = Dataset(spark, data_dir)
    return forecast_chain.run_forecast_pipeline(
        data.table("responses"), data.scratch_landing(), data.scratch_warehouse()
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    max_age_days: int | None = 14,
) -> DataFrame:
    """Drop expired days from the actual load staging table and return the remaining rows."""
    data = Dataset(spark, data_dir)
    table = models.rebuild_staging(
        data.scratch_warehouse(), data.view(ACTUAL_LOAD), ACTUAL_LOAD
    )
    table.limit_age(max_age_days, as_of)
    return table.read()


def propagate_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate refetches and report added, removed and unchanged staging rows per feed and day."""
    data = Dataset(spark, data_dir)
    landing = data.scratch_landing(FEEDS, UPSERT_BUCKETS)
    warehouse = data.scratch_warehouse()

    def read_staging(feed: Feed) -> DataFrame:
        return models.staging_table(warehouse, feed).read()

    propagation.sync_warehouse(landing, warehouse)
    snapshots = map_concurrently(
        spark, lambda feed: materialize(read_staging(feed)), FEEDS
    )
    feeds = with_wind_columns_swapped(FEEDS)
    propagation.propagate_fetches(data.table("responses"), landing, warehouse, feeds)
    return union_all(
        propagation.diff_staging(before_df, read_staging(feed)).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed, before_df in zip(FEEDS, snapshots, strict=True)
    )


def incremental_forecast_fact(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[date] = (date(2024, 3, 31), date(2024, 4, 1)),
) -> DataFrame:
    """Load the per-country forecast fact incrementally through each batch end, then the rest."""
    data = Dataset(spark, data_dir)
    landing = data.scratch_landing(FORECAST_FEEDS)
    fact = incremental.IncrementalForecastFact(data.scratch_warehouse())
    for batch_end in (*batch_ends, date.max):
        fact.advance(landing, batch_end)
    return fact.table.read()


def upsert_current_load(
    spark: SparkSession,
    data_dir: str,
    late_imports: tuple[date, date] = (date(2024, 3, 30), date(2024, 4, 1)),
) -> DataFrame:
    """Upsert current load in three batches, the last containing the late-arriving imports."""
    data = Dataset(spark, data_dir)
    current_load = incremental.CurrentLoad(data.scratch_warehouse())
    import_date, (start, end) = F.col("import_date"), late_imports
    batch_filters = (
        import_date < start,
        import_date > end,
        import_date.between(start, end),
    )
    for batch_id, batch_filter in enumerate(batch_filters):
        current_load.upsert(batch_id, data.view(ACTUAL_LOAD).filter(batch_filter))
    return current_load.table.read()


def load_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table with every version of each load reading."""
    data = Dataset(spark, data_dir)
    history_df = incremental.load_revision_history(data.view(ACTUAL_LOAD))
    return data.scratch_warehouse().store("load_revision_history", history_df, BY_DAY)


def compact_landing(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compact closed months of landed actual load and report monthly totals and file counts."""
    landing = Dataset(spark, data_dir).scratch_landing([ACTUAL_LOAD])
    before = compaction.file_stats_by_month(landing, ACTUAL_LOAD)
    compacted = compaction.compact_landing(landing, ACTUAL_LOAD, as_of)
    after = compaction.file_stats_by_month(landing, ACTUAL_LOAD)
    file_counts_df = create_literal_df(
        spark,
        [
            (
                month.year,
                month.month,
                month in compacted,
                before[month].count,
                after[month].count,
            )
            for month in after
        ],
        "year int, month int, compacted boolean, files_before bigint, files_after bigint",
    )
    metrics = {
        "row_count": F.count("*"),
        "import_days": F.count_distinct("day"),
        "load_sum": F.sum("actual_load"),
    }
    return (
        landing.read(ACTUAL_LOAD)
        .groupBy("year", "month")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(file_counts_df, ["year", "month"])
        .select("year", "month", "compacted", *metrics, "files_before", "files_after")
    )


def repair_wind_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair swapped offshore and onshore columns in the landed wind forecasts."""
    data = Dataset(spark, data_dir)
    target = data.scratch_landing()
    wind_repair.repair_wind_labels(
        data.landed(WIND_SOLAR_FORECAST),
        data.landed(GENERATION),
        data.scratch_warehouse(),
        target,
    )
    repaired_df = target.read(WIND_SOLAR_FORECAST, provenance=True)
    return repaired_df.select(*WIND_SOLAR_FORECAST.landed_schema.names, "repaired")


def repair_generation_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign landed generation values with their labels in areas with shifted columns."""
    data = Dataset(spark, data_dir)
    feed = responses.labelled_generation(data.table("production_types"))
    target = data.scratch_landing()
    generation_repair.repair_generation_columns(
        data.landed(GENERATION),
        data.table("responses"),
        feed,
        data.scratch_warehouse(),
        target,
    )
    repaired_df = target.read(GENERATION, provenance=True)
    return repaired_df.select(*GENERATION.landed_schema.names, "repaired")


def _extract_feed(data: Dataset, feed: Feed) -> DataFrame:
    requests_df = requests.request_grid(data.table("scheduled_runs"))
    return responses.extract(
        requests.match_responses(requests_df, data.table("responses")), feed
    )


def _ingest_feed(data: Dataset, feed: Feed) -> DataFrame:
    landing = data.scratch_landing()
    ingest.ingest(data.table("responses"), landing, feed)
    return landing.read(feed)


def _build_staging(data: Dataset, feed: Feed) -> DataFrame:
    return models.rebuild_staging(
        data.scratch_warehouse(), data.view(feed), feed
    ).read()


def _build_fact_rows(
    data: Dataset, fact: models.Fact, by_country: bool = False
) -> DataFrame:
    staging_by_feed = {
        feed: models.staged(data.view(feed), feed) for feed in fact.feeds
    }
    return fact.rows(staging_by_feed, by_country)


def _build_fact_table(data: Dataset, fact: models.Fact, warehouse: Warehouse) -> Table:
    return fact.table(warehouse).rebuild(_build_fact_rows(data, fact))
