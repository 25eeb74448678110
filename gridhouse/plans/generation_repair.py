"""Remap landed generation values, originally mapped by position, to columns by header label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import DATE_PARTITION_COLUMNS, GENERATION, Feed
from gridhouse.functions.keys import country_key
from gridhouse.session import run_parallel_jobs
from gridhouse.sources.landing import Landing
from gridhouse.sources.responses import filter_successful
from gridhouse.sources.warehouse import Warehouse

LAYOUTS_TABLE = "generation_layouts"
UNMAPPED_VALUES_TABLE = "generation_unplaced_values"


def detect_area_layouts(responses: DataFrame, labelled_feed: Feed) -> DataFrame:
    """Return each area's most frequent `headers` and whether they are `shifted`.

    Responses with too few columns to ingest are ignored. Ties are broken by the latest response.
    """
    width = len(labelled_feed.measures)
    return (
        filter_successful(responses, GENERATION)
        .filter(F.size("headers") >= width)
        .groupBy(country_key().alias("country_key"), "headers")
        .agg(
            F.count_distinct("response_id").alias("votes"),
            F.max("response_id").alias("latest"),
        )
        .groupBy("country_key")
        .agg(F.max_by("headers", F.struct("votes", "latest")).alias("headers"))
        .withColumn(
            "shifted", F.slice("headers", 1, width) != F.lit(list(labelled_feed.labels))
        )
    )


def repair_generation_columns(
    landed_df: DataFrame,
    responses: DataFrame,
    labelled_feed: Feed,
    warehouse: Warehouse,
    target: Landing,
) -> None:
    """Copy landed generation data to a new landing zone, realigning areas with shifted columns.

    Remapped rows are flagged as `repaired`. The input is not modified, and rows already flagged
    pass through unchanged, so no value is remapped twice.

    Args:
        landed_df: Landed generation data, read from a location other than `target`.
        responses: Provider responses whose headers determine each area's column layout.
        labelled_feed: The generation feed with the provider's label for each measure.
        warehouse: Stores `generation_layouts` and `generation_unplaced_values`. The latter lists
            values that map to no column, along with their headers.
        target: The landing zone that receives all rows under their original logical dates.
    """
    headers = F.slice("headers", 1, len(labelled_feed.measures))
    source_indices = F.array(
        *(
            F.array_position(headers, label).cast("int") - 1
            for label in labelled_feed.labels
        )
    )
    mapping_df = (
        warehouse.store(LAYOUTS_TABLE, detect_area_layouts(responses, labelled_feed))
        .filter("shifted")
        .select("country_key", "headers", source_indices.alias("sources"))
    )
    is_repaired = (
        F.col("repaired").eqNullSafe(True)
        if "repaired" in landed_df.columns
        else F.lit(False)
    )
    needs_repair = F.col("sources").isNotNull() & ~is_repaired
    joined_df = landed_df.join(
        mapping_df, country_key() == F.col("country_key"), "left"
    ).withColumn("values", F.array(*labelled_feed.measures))
    remapped_columns = {
        name: F.when(needs_repair, F.get("values", F.col("sources")[index])).otherwise(
            F.col(name)
        )
        for index, name in enumerate(labelled_feed.measures)
    }
    repaired_df = joined_df.withColumns(
        remapped_columns | {"repaired": needs_repair | is_repaired}
    ).select(*landed_df.drop("repaired").columns, "repaired")
    unmapped_df = (
        joined_df.filter(needs_repair)
        .select("*", F.posexplode("values").alias("place", "value"))
        .filter(
            F.col("value").isNotNull() & ~F.array_contains("sources", F.col("place"))
        )
        .withColumn("header", F.get("headers", "place"))
        .select("ts", "country_code", *DATE_PARTITION_COLUMNS, "header", "value")
    )
    run_parallel_jobs(
        warehouse.spark,
        lambda: target.overwrite_dates(GENERATION, repaired_df),
        lambda: warehouse.table(UNMAPPED_VALUES_TABLE).append_new(unmapped_df),
    )
