"""Migration of a landing zone written by another pipeline."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.feeds import FEEDS, Feed
from gridhouse.functions.keys import logical_date
from gridhouse.functions.measures import aggregate_per_measure
from gridhouse.operators.frames import report_per_source
from gridhouse.plans.refresh import Step, refresh_warehouse
from gridhouse.session import map_concurrently
from gridhouse.sources.folders import Folder
from gridhouse.sources.landing import Landing
from gridhouse.sources.mixed_files import MixedSchemaReader
from gridhouse.sources.warehouse import Warehouse

_MIGRATED_MARKER_PREFIX = "_adopted-"


class MigrationError(RuntimeError):
    """Raised when the migrated row count for a date does not match its source files."""


def migrate_feeds(
    source_root: str, folder_names: Mapping[Feed, str], landing: Landing
) -> None:
    """Copy each feed's source folder into the landing zone, applying the declared schema.

    A missing folder raises an error before anything is copied. Row counts are reconciled per date
    against the source file footers, and source files are never modified. A verified date is not
    copied again unless its source count changes, so a rerun does not overwrite later ingests.
    """
    root = Folder(landing.spark, source_root)
    if root.qualified_path == landing.root.qualified_path:
        raise ValueError("The source and the landing zone must be different folders")
    for feed, name in folder_names.items():
        has_invalid_layout = root.holds(f"{name}/[^_.]*") and not root.holds(
            f"{name}/year=*"
        )
        if has_invalid_layout or not root.holds(name):
            raise FileNotFoundError(
                f"{root.path}/{name} is no landing folder of {feed.name}"
            )

    def migrate_feed(feed: Feed) -> None:
        reader = MixedSchemaReader(root / folder_names[feed], feed)
        target = landing.folder(feed)
        markers = target.glob(f"{_MIGRATED_MARKER_PREFIX}*")
        verified = {
            entry for marker in markers for entry in target.read_marker(marker).items()
        }
        pending = {
            day: n
            for day, n in reader.row_counts.items()
            if (str(day), n) not in verified
        }
        if not pending:
            return
        landing.overwrite_dates(
            feed, reader.read().filter(logical_date().isin(list(pending)))
        )
        written = dict(
            landing.read(feed, pending).groupBy(logical_date()).count().collect()
        )
        if mismatched := sorted(
            str(day) for day in pending if written.get(day, 0) != pending[day]
        ):
            raise MigrationError(
                f"The rows of {feed.name} differ in number on {mismatched}"
            )
        target.write_marker(
            f"{_MIGRATED_MARKER_PREFIX}{len(markers)}",
            {str(day): n for day, n in pending.items()},
        )

    map_concurrently(landing.spark, migrate_feed, folder_names)


def migrate_and_rebuild(
    source_root: str,
    folder_names: Mapping[Feed, str],
    landing: Landing,
    warehouse: Warehouse,
    as_of: datetime,
) -> list[Step]:
    """Run `migrate_feeds`, then rebuild. A failed quality gate does not roll back the migration."""
    migrate_feeds(source_root, folder_names, landing)
    return refresh_warehouse(landing, warehouse, as_of)


def landing_inventory(landing: Landing) -> DataFrame:
    """Report row, area and value counts, time range and sum per feed, import date and measure."""

    def summarize_feed(view: DataFrame, feed: Feed) -> DataFrame:
        area_stats = view.groupBy("import_date", "country_code").agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            aggregate_per_measure(
                feed.measures, value_count=F.count, value_sum=F.sum
            ).alias("measures"),
        )
        return area_stats.select("*", F.inline("measures")).drop("measures")

    return (
        report_per_source(landing.views(FEEDS), summarize_feed)
        .withColumnsRenamed({"source": "feed", "measure_name": "measure"})
        .groupBy("feed", "import_date", "measure")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("country_code").alias("areas"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("value_count").alias("value_count"),
            F.sum("value_sum").alias("value_sum"),
        )
    )
