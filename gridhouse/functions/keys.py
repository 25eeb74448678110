"""Key expressions for requesting, partitioning and looking up fetched data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridhouse.functions.calendar import zero_pad
from gridhouse.functions.time import as_column, midnight

PARTITION_VALUE_WIDTHS = {"year": 4, "month": 2, "day": 2}


def country_key(area_code: Column | str = "country_code") -> Column:
    """Return an area's lowercase landing key, so that 'FR' and 'fr' map to the same object."""
    return F.lower(area_code)


def extract_country(area_code: Column | str = "country_code") -> Column:
    """Extract the country from an area code, such as 'FR' from 'FR_W3'."""
    return F.substring(area_code, 1, 2)


def logical_date() -> Column:
    """Build a landed row's logical date from its `year`, `month` and `day` partition columns."""
    return F.make_date("year", "month", "day")


def date_partition_columns(day: Column | str) -> dict[str, Column]:
    """Return the `year`, `month` and `day` partition columns for a logical date."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def request_window(
    day: Column | str, day_offset: Column | int
) -> tuple[Column, Column]:
    """Return the inclusive start and exclusive end of the UTC day fetched for a logical date."""
    fetch_date = F.date_add(day, day_offset)
    return midnight(fetch_date), midnight(F.date_add(fetch_date, 1))


def content_digest(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum string of row count and summed hashes."""
    null_flags = [F.col(column).isNull() for column in columns]
    hash_sum = F.sum(F.xxhash64(*columns, *null_flags).cast("decimal(28, 0)"))
    return F.concat_ws(":", F.count("*"), hash_sum).alias("digest")


def object_name(
    feed: Column | str, day: Column | str, area_code: Column | str
) -> Column:
    """Build the object path for a country-day, relative to the landing root."""
    feed = as_column(feed)
    partition_dirs = [
        F.concat(F.lit(f"{column}="), zero_pad(value, PARTITION_VALUE_WIDTHS[column]))
        for column, value in date_partition_columns(day).items()
    ]
    file_name = F.concat(feed, F.lit("_"), country_key(area_code), F.lit(".parquet"))
    return F.concat_ws("/", feed, *partition_dirs, file_name)
