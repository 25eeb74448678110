"""Day-ahead hourly load forecasting from lag and calendar features.

An hour's `usual_load` is the median for the same local hour over the previous seven days, which is
robust to outliers. A single linear regression, shared by all areas, predicts the log ratio of load
to that median. Predictions only use load from earlier UTC days.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.analytics.places import parse_holiday_dates, with_local_time
from gridhouse.functions.measures import array_median, or_zero
from gridhouse.functions.time import HOUR, instant, to_ticks, utc_day
from gridhouse.learning.evaluation import Evaluation, evaluate
from gridhouse.operators.current import hourly_load
from gridhouse.operators.regression import fit_least_squares
from gridhouse.session import materialize, create_literal_df
from gridhouse.sources.warehouse import Warehouse

_LAG_DAYS = {"yesterday": 1, "last_week": 7}
_DAY_TYPES = ("saturday", "sunday", "holiday")


def build_load_history(
    readings: DataFrame, countries: DataFrame, holiday_lines: DataFrame
) -> DataFrame:
    """Return `hourly_load` per area and hour with readings, plus features known the day before."""
    weekday = F.weekday("local_day")
    day_type = (
        F.when(F.col("is_holiday"), "holiday")
        .when(weekday == 5, "saturday")
        .when(weekday == 6, "sunday")
    )
    local_hour_window = Window.partitionBy("country_code", "local_hour").orderBy(
        "day_no"
    )
    lag_columns = {
        f"{column}_{lag_name}": F.max(column).over(
            local_hour_window.rangeBetween(-days, -days)
        )
        for lag_name, days in _LAG_DAYS.items()
        for column in ("hourly_load", "day_kind")
    }
    past_week_loads = F.collect_list("hourly_load").over(
        local_hour_window.rangeBetween(-7, -1)
    )
    last_known_load = F.last("hourly_load").over(
        local_hour_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    area_window = Window.partitionBy("country_code").orderBy(
        to_ticks("hour_start", HOUR)
    )
    return (
        with_local_time(hourly_load(readings), countries, "hour_start")
        .withColumn("local_day", F.col("local_ts").cast("date"))
        .join(parse_holiday_dates(holiday_lines), ["country", "local_day"], "left")
        .select(
            "country_code",
            "hour_start",
            "hourly_load",
            day_type.alias("day_kind"),
            F.hour("local_ts").alias("local_hour"),
            F.unix_date(utc_day("hour_start")).alias("day_no"),
            F.max("hourly_load")
            .over(area_window.rangeBetween(-24, -24))
            .alias("baseline_load"),
        )
        .withColumns(
            {**lag_columns, "past_week": past_week_loads, "last_seen": last_known_load}
        )
        .withColumn("usual_load", F.coalesce(array_median("past_week"), "last_seen"))
        .drop("local_hour", "day_no", "past_week", "last_seen")
    )


class DayAheadModel:
    """A linear regression persisted as one weight per term, plus a default load for cold starts.

    A load whose absolute log ratio to `usual_load` exceeds `max_log_ratio` is treated as an
    outlier. It is excluded from both the training labels and the lag features of later days.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "day_ahead_load",
        max_log_ratio: float = 0.5,
    ) -> None:
        self.max_log_ratio = max_log_ratio
        self.warehouse = warehouse
        self.name = name

    def fit(self, history: DataFrame) -> None:
        """Fit on `build_load_history` rows. With no usable rows, the model predicts `usual_load`."""
        features = _build_features(self.max_log_ratio)
        label = _log_ratio("hourly_load", self.max_log_ratio)
        training_df = history.withColumns({"label": label, **features})
        weights = fit_least_squares(training_df, list(features), "label")
        weights["default_load"] = history.agg(or_zero(F.avg("hourly_load"))).first()[0]
        model_df = create_literal_df(
            history.sparkSession, weights.items(), "term string, weight double"
        )
        self.warehouse.store(self.name, model_df.coalesce(1))

    def predict(self, history: DataFrame) -> DataFrame:
        """Add `predicted_load` to rows from `build_load_history`."""
        weights = dict(self.warehouse.read(self.name).collect())
        features = _build_features(self.max_log_ratio)
        log_ratio = sum(weights[name] * feature for name, feature in features.items())
        predicted = F.coalesce(
            F.col("usual_load") * F.exp(log_ratio), F.lit(weights["default_load"])
        )
        return history.withColumn("predicted_load", predicted)

    def backtest(self, history: DataFrame, cutoff: datetime) -> Evaluation:
        """Fit before `cutoff`, predict the rest, and compare MAE with a 24-hour lag baseline."""
        history = materialize(history)
        is_training = F.col("hour_start") < instant(cutoff)
        self.fit(history.filter(is_training))
        predictions = self.predict(history.filter(~is_training)).select(
            "country_code",
            "hour_start",
            "hourly_load",
            "predicted_load",
            "baseline_load",
        )
        actual = F.when(F.col("baseline_load").isNotNull(), F.col("hourly_load"))
        metrics = {
            "scored_rows": F.count(actual),
            "model_mae": F.avg(F.abs(F.col("predicted_load") - actual)),
            "baseline_mae": F.avg(F.abs(F.col("baseline_load") - actual)),
        }
        return evaluate(self.warehouse, self.name, predictions, metrics)


def _log_ratio(load_column: str, max_log_ratio: float) -> Column:
    """Return the log ratio of a load to `usual_load`, or null if it is missing or an outlier."""
    log_ratio = F.log(F.try_divide(load_column, "usual_load"))
    return F.when(F.abs(log_ratio) <= max_log_ratio, log_ratio)


def _build_features(max_log_ratio: float) -> dict[str, Column]:
    """Build the intercept, the one-hot day type, and each lag's log ratio and one-hot day type.

    A lagged day type corrects for the calendar effect in that day's load, so it is only set when
    the lagged log ratio is non-null.
    """
    features = {"intercept": F.lit(1.0)}
    features |= {
        day_type: (F.col("day_kind") == day_type).cast("double")
        for day_type in _DAY_TYPES
    }
    for lag_name in _LAG_DAYS:
        features[lag_name] = _log_ratio(f"hourly_load_{lag_name}", max_log_ratio)
        for day_type in _DAY_TYPES:
            indicator = features[lag_name].isNotNull() & (
                F.col(f"day_kind_{lag_name}") == day_type
            )
            features[f"{lag_name}_{day_type}"] = indicator.cast("double")
    return {name: or_zero(feature) for name, feature in features.items()}
