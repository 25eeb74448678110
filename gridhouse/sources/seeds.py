"""Load seeds (manually maintained CSV lookup files) as warehouse tables.

Spark's CSV reader tolerates stray quotes and lets an unclosed quote consume the rest of the line.
Seeds with a declared schema are therefore validated line by line against a strict regex, and
malformed lines are rejected instead of being parsed permissively.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.time import parse_iso_date
from gridhouse.session import map_concurrently
from gridhouse.sources.folders import Folder
from gridhouse.sources.warehouse import Warehouse

# A quoted or unquoted field. Possessive quantifiers prevent a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'


@dataclass(frozen=True)
class SeedColumn:
    """A seed column definition: its name, Spark SQL type and whether a value is required."""

    name: str
    data_type: str = "string"
    required: bool = False


@dataclass(frozen=True)
class Seed:
    """The declared schema of the file `<name>.csv`."""

    name: str
    columns: tuple[SeedColumn, ...]


HOLIDAYS = Seed(
    "holidays",
    (
        SeedColumn("country", required=True),
        SeedColumn("holiday_date", "date", required=True),
        SeedColumn("holiday_name"),
    ),
)


def parse_lines(lines_df: DataFrame, seed: Seed) -> DataFrame:
    """Parse numbered lines, adding the seed's typed columns and `problem` (null for valid lines).

    Skips the header (`line_no` 1) and empty lines.
    """
    text = F.col("line_text")
    record_pattern = rf"\A{','.join([_CSV_FIELD_PATTERN] * len(seed.columns))}\z"
    values = {}
    errors = [
        F.when(~text.rlike(record_pattern), "wrong number of fields or stray quote")
    ]
    for group, column in enumerate(seed.columns, start=1):
        field = _unquote(F.regexp_extract(text, record_pattern, group))
        parsed_value = parse_iso_date(field) if column.data_type == "date" else field
        values[column.name] = parsed_value.try_cast(column.data_type)
        cast_failed = field.isNotNull() & values[column.name].isNull()
        errors.append(F.when(cast_failed, f"{column.name} is not a {column.data_type}"))
        if column.required:
            errors.append(F.when(field.isNull(), f"{column.name} is empty"))
    records_df = lines_df.filter((F.col("line_no") != 1) & (text != ""))
    return records_df.withColumns({**values, "problem": F.coalesce(*errors)})


def load_seed(lines_df: DataFrame, seed: Seed, warehouse: Warehouse) -> None:
    """Rebuild the seed's table from valid lines and `<name>_rejected` from invalid lines."""
    parsed_df = parse_lines(lines_df, seed)
    is_valid = F.col("problem").isNull()
    outputs = {
        seed.name: parsed_df.filter(is_valid).select(
            *(column.name for column in seed.columns)
        ),
        f"{seed.name}_rejected": parsed_df.filter(~is_valid).select(
            "line_no", "line_text", "problem"
        ),
    }
    map_concurrently(
        warehouse.spark, lambda name: warehouse.store(name, outputs[name]), outputs
    )


def load_seed_files(
    folder: str, warehouse: Warehouse, declared_seeds: Iterable[Seed] = (HOLIDAYS,)
) -> list[str]:
    """Load every CSV file in `folder` as a table of the same name, and return those names.

    Files without a declared seed use schema inference. A missing folder is treated as empty.
    """
    spark = warehouse.spark
    seeds_by_name = {seed.name: seed for seed in declared_seeds}
    table_names = [
        file.removesuffix(".csv") for file in Folder(spark, folder).glob("*.csv")
    ]
    for name in table_names:
        path = f"{folder}/{name}.csv"
        if name in seeds_by_name:
            line_no = (F.monotonically_increasing_id() + 1).alias("line_no")
            lines_df = spark.read.text(path).select(
                line_no, F.col("value").alias("line_text")
            )
            load_seed(lines_df, seeds_by_name[name], warehouse)
        else:
            df = spark.read.csv(
                path, header=True, inferSchema=True, escape='"', mode="FAILFAST"
            )
            warehouse.store(name, df)
    return table_names


def _unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes; return null if empty."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )
