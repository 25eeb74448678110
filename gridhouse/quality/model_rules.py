"""Post-build data quality tests: declarative rules on stored staging and fact tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.feeds import FEEDS
from gridhouse.functions.time import utc_day
from gridhouse.operators.current import READING_KEY
from gridhouse.operators.tasks import DAY_KEY, by_day
from gridhouse.plans import models
from gridhouse.quality.gates import CheckResult, save_check_report
from gridhouse.session import map_concurrently, create_literal_df
from gridhouse.sources.warehouse import Table, Warehouse

_REPORT_SCHEMA = (
    "model string, rule_name string, row_count bigint, failures bigint, status string"
)


@dataclass(frozen=True)
class Rule:
    """A named data quality rule for a stored model. `violations` returns the failing rows."""

    model: str
    name: str
    violations: Callable[[DataFrame, Warehouse], DataFrame]

    def failures(self, warehouse: Warehouse) -> Table:
        """Return the table of rows that failed the most recent evaluation of this rule."""
        return warehouse.table(f"failed_rows/{self.model}_{self.name}")


def unique_rule(model: str, key_columns: Sequence[str] = tuple(READING_KEY)) -> Rule:
    """Build a rule that fails all rows with a duplicate key, ignoring keys that contain a null."""

    def find_duplicates_by_join(df: DataFrame) -> DataFrame:
        duplicate_keys = df.groupBy(*key_columns).count().filter(F.col("count") > 1)
        return df.join(duplicate_keys, list(key_columns), "left_semi").select(
            df.columns
        )

    def find_duplicates_by_window(df: DataFrame) -> DataFrame:
        for column in key_columns:
            df = df.filter(F.col(column).isNotNull())
        key_count = F.count("*").over(Window.partitionBy(*key_columns, DAY_KEY))
        return (
            df.withColumn("key_sharers", key_count)
            .filter("key_sharers > 1")
            .select(df.columns)
        )

    def find_violations(df: DataFrame, _: Warehouse) -> DataFrame:
        has_ts_key = "ts" in key_columns and ("ts", "timestamp_ntz") in df.dtypes
        return (
            by_day(df, find_duplicates_by_window, find_duplicates_by_join)
            if has_ts_key
            else find_duplicates_by_join(df)
        )

    return Rule(model, "unique", find_violations)


def not_null(model: str, column: str = "ts") -> Rule:
    """Build a rule that fails rows where `column` is null."""
    return Rule(model, "not_null", lambda df, _: df.filter(F.col(column).isNull()))


def in_calendar(model: str) -> Rule:
    """Build a rule that fails rows whose non-null `ts` is on a date not in the calendar table."""

    def find_violations(df: DataFrame, warehouse: Warehouse) -> DataFrame:
        calendar = warehouse.read(models.CALENDAR_NAME)
        return df.dropna(subset="ts").join(
            calendar, utc_day() == utc_day("date"), "left_anti"
        )

    return Rule(model, "in_calendar", find_violations)


STANDARD_RULES = (
    *(unique_rule(models.staging_name(feed)) for feed in FEEDS),
    *(
        build_rule(fact.name)
        for fact in models.FACTS
        for build_rule in (not_null, in_calendar)
    ),
)


def check_models(
    warehouse: Warehouse, rules: Sequence[Rule] = STANDARD_RULES
) -> CheckResult:
    """Validate the stored tables and save the failing rows and the `check_models` report.

    Models are not modified. An empty model passes, and so does an empty list of rules.
    """
    if len({(rule.model, rule.name) for rule in rules}) < len(rules):
        raise ValueError("The rules of one model need different names")

    def evaluate_rule(rule: Rule) -> tuple:
        model_table = warehouse.table(rule.model)
        failures_table = rule.failures(warehouse).rebuild(
            rule.violations(model_table.read(), warehouse)
        )
        row_count, failure_count = (
            table.current_build().row_count for table in (model_table, failures_table)
        )
        return (
            rule.model,
            rule.name,
            row_count,
            failure_count,
            "fail" if failure_count else "pass",
        )

    report_rows = map_concurrently(warehouse.spark, evaluate_rule, rules)
    return save_check_report(
        create_literal_df(warehouse.spark, report_rows, _REPORT_SCHEMA).coalesce(1),
        warehouse,
        "models",
    )
