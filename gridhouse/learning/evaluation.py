"""Persist a model's holdout predictions and evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from gridhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Evaluation:
    """A model's persisted predictions and single-row table of evaluation metrics."""

    predictions: DataFrame
    scores: DataFrame


def evaluate(
    warehouse: Warehouse,
    model_name: str,
    predictions: DataFrame,
    metrics: Mapping[str, Column],
) -> Evaluation:
    """Write `<model_name>_predictions` and aggregate `metrics` over it into `<model_name>_scores`."""
    stored_predictions = warehouse.store(f"{model_name}_predictions", predictions)
    metrics_df = stored_predictions.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return Evaluation(
        stored_predictions, warehouse.store(f"{model_name}_scores", metrics_df)
    )
