"""Error models for the provider's load forecast: bias, prediction intervals and miss probability.

Each model is trained on forecast-actual pairs before a cutoff and applied from the cutoff onward.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.functions.calendar import is_weekend
from gridhouse.functions.measures import or_zero
from gridhouse.functions.time import instant, utc_day
from gridhouse.learning.evaluation import Evaluation, evaluate
from gridhouse.operators.current import READING_KEY
from gridhouse.sources.warehouse import Warehouse

# Prior strength: at this many pairs, an area's estimate has the same weight as the pooled estimate.
PRIOR_PAIRS = 48


def build_training_pairs(
    actuals: DataFrame, forecasts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Join actuals to forecasts on area and timestamp, keeping rows before `cutoff`."""
    return actuals.join(forecasts, READING_KEY).filter(F.col("ts") < instant(cutoff))


def since(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows at or after `cutoff`."""
    return df.filter(F.col("ts") >= instant(cutoff))


class BiasCorrection:
    """A per-area least-squares regression of actual load on forecasted load."""

    def __init__(self, warehouse: Warehouse, name: str = "forecast_bias") -> None:
        self.coefficients = warehouse.table(name)

    def fit(self, pairs: DataFrame, min_pairs: int = 24) -> None:
        """Fit and persist each area's slope and intercept.

        Areas with too few pairs or constant forecasts get no correction. A pair is excluded as an
        outlier unless both values are positive and within a factor of two of each other.
        """
        actual = F.col("actual_load")
        forecast = F.col("forecasted_load")
        is_inlier = (actual > 0) & (actual <= 2 * forecast) & (forecast <= 2 * actual)
        can_fit = (F.count("*") >= min_pairs) & (F.min(forecast) < F.max(forecast))
        self.coefficients.rebuild(
            pairs.filter(is_inlier)
            .groupBy("country_code")
            .agg(
                F.count("*").alias("training_pairs"),
                F.when(can_fit, F.regr_slope(actual, forecast))
                .otherwise(1)
                .alias("slope"),
                F.when(can_fit, F.regr_intercept(actual, forecast))
                .otherwise(0)
                .alias("intercept"),
            )
        )

    def predict(self, forecasts: DataFrame) -> DataFrame:
        """Add the area's coefficients and `corrected_load` to each forecast."""
        defaults = {"training_pairs": 0, "slope": 1.0, "intercept": 0.0}
        corrected_load = F.col("intercept") + F.col("slope") * F.col("forecasted_load")
        return (
            forecasts.join(self.coefficients.read(), "country_code", "left")
            .fillna(defaults)
            .select(
                *forecasts.columns, *defaults, corrected_load.alias("corrected_load")
            )
        )


class ForecastIntervals:
    """Prediction intervals for actual load around each positive forecast, at a target coverage.

    The model stores two quantiles of actual / forecast per area, separately for weekdays and
    weekends. They are shrunk towards the quantiles pooled across all areas, which are also the
    fallback for areas without history.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "forecast_intervals",
        coverage: float = 0.8,
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.coverage = coverage

    def fit(self, pairs: DataFrame) -> None:
        """Persist the per-area quantiles, plus the pooled quantiles under a null `country_code`."""
        # Bin ratios on a log scale at 0.1% resolution. This limits the percentile input to 2,303
        # distinct values per order of magnitude in a group, regardless of the number of pairs.
        ratio = F.col("actual_load") / F.col("forecasted_load")
        binned_ratio = or_zero(
            F.signum(ratio) * F.exp(F.rint(F.log(F.abs(ratio)) * 1000) / 1000)
        )
        tail_prob = (1 - self.coverage) / 2
        quantiles = (
            _with_weekend_flag(pairs.filter(F.col("forecasted_load") > 0))
            .groupBy("weekend", "country_code", binned_ratio.alias("ratio"))
            .count()
            .groupingSets(
                [["weekend", "country_code"], ["weekend"]], "weekend", "country_code"
            )
            .agg(
                F.sum("count").alias("pairs"),
                F.percentile("ratio", [tail_prob, 1 - tail_prob], F.col("count")).alias(
                    "ratios"
                ),
            )
        )
        self.warehouse.store(self.name, quantiles)

    def predict(self, forecasts: DataFrame) -> DataFrame:
        """Return the positive forecasts with `lower_load` and `upper_load` bounds."""
        model_df = self.warehouse.read(self.name)
        pooled_df = model_df.filter(F.col("country_code").isNull())
        weight = F.col("pairs") / (F.col("pairs") + PRIOR_PAIRS)

        def compute_bound(index: int) -> Column:
            area_ratio = F.col("ratios")[index]
            pooled_ratio = F.col("pooled")[index]
            ratio = F.coalesce(
                weight * area_ratio + (1 - weight) * pooled_ratio,
                pooled_ratio,
                F.lit(1),
            )
            return F.col("forecasted_load") * ratio

        return (
            _with_weekend_flag(forecasts.filter(F.col("forecasted_load") > 0))
            .join(model_df, ["weekend", "country_code"], "left")
            .join(
                pooled_df.select("weekend", F.col("ratios").alias("pooled")),
                "weekend",
                "left",
            )
            .select(
                *forecasts.columns,
                compute_bound(0).alias("lower_load"),
                compute_bound(1).alias("upper_load"),
            )
        )

    def backtest(
        self, actuals: DataFrame, forecasts: DataFrame, cutoff: datetime
    ) -> Evaluation:
        """Fit before `cutoff`, predict the rest, and report coverage and mean relative width."""
        self.fit(build_training_pairs(actuals, forecasts, cutoff))
        intervals = self.predict(
            since(forecasts, cutoff).join(actuals, READING_KEY, "left")
        )
        lower = F.col("lower_load")
        upper = F.col("upper_load")
        metrics = {
            "scored_rows": F.count("actual_load"),
            "coverage": F.avg(F.col("actual_load").between(lower, upper).cast("int")),
            "mean_relative_width": F.avg((upper - lower) / F.col("forecasted_load")),
        }
        return evaluate(self.warehouse, self.name, intervals, metrics)


class MissRisk:
    """A model of the probability of a miss: an absolute error above 1 / `parts` of the forecast.

    The predicted log-odds are the overall training log-odds plus an area effect and a slot effect,
    where a slot is a UTC hour on a weekday or weekend. Effects estimated from few pairs are shrunk
    towards zero, and unseen areas or slots have zero effect.
    """

    _FACTORS = ("country_code", "slot")

    def __init__(
        self, warehouse: Warehouse, name: str = "forecast_miss_risk", parts: int = 20
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.parts = parts

    def fit(self, pairs: DataFrame) -> None:
        """Persist pair and miss counts per area, per slot and overall (both keys null)."""
        counts = (
            _with_hour_slot(pairs)
            .groupingSets([*([factor] for factor in self._FACTORS), []], *self._FACTORS)
            .agg(
                F.count("*").alias("pairs"), F.count_if(self._missed()).alias("misses")
            )
        )
        self.warehouse.store(self.name, counts)

    def predict(self, forecasts: DataFrame) -> DataFrame:
        """Add the miss probability as `risk` and the training base rate as `baseline_risk`."""
        model_df = self.warehouse.read(self.name)
        total_pairs, total_misses = (
            model_df.agg(F.max("pairs"), F.max("misses")).fillna(0).first()
        )
        # Additive smoothing keeps the log-odds finite when the observed miss rate is 0 or 1.
        base_rate = F.lit((total_misses + 0.5) / (total_pairs + 1))
        miss_rate = (F.col("misses") + PRIOR_PAIRS * base_rate) / (
            F.col("pairs") + PRIOR_PAIRS
        )
        df = _with_hour_slot(forecasts)
        log_odds = _logit(base_rate)
        for factor in self._FACTORS:
            effect_column = f"{factor}_effect"
            effects = model_df.select(
                factor, (_logit(miss_rate) - _logit(base_rate)).alias(effect_column)
            )
            df = df.join(effects, factor, "left")
            log_odds += F.coalesce(effect_column, F.lit(0))
        return df.select(
            *forecasts.columns,
            (1 / (1 + F.exp(-log_odds))).alias("risk"),
            base_rate.alias("baseline_risk"),
        )

    def backtest(
        self, actuals: DataFrame, forecasts: DataFrame, cutoff: datetime
    ) -> Evaluation:
        """Fit before `cutoff`, predict the remaining pairs, and report the Brier scores."""
        self.fit(build_training_pairs(actuals, forecasts, cutoff))
        holdout_pairs = since(forecasts.join(actuals, READING_KEY), cutoff)
        label = F.col("missed").cast("int")
        metrics = {
            "scored_rows": F.count("*"),
            "model_brier": F.avg((F.col("risk") - label) ** 2),
            "baseline_brier": F.avg((F.col("baseline_risk") - label) ** 2),
        }
        predictions = self.predict(holdout_pairs).withColumn("missed", self._missed())
        return evaluate(self.warehouse, self.name, predictions, metrics)

    def _missed(self) -> Column:
        error = F.col("actual_load") - F.col("forecasted_load")
        return self.parts * F.abs(error) > F.abs("forecasted_load")


def _with_weekend_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("weekend", is_weekend(utc_day()))


def _with_hour_slot(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "slot", F.hour("ts") + F.when(is_weekend(utc_day()), 24).otherwise(0)
    )


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
