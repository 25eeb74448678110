"""Read the tables of an exported corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, including any columns beyond those listed below.

    - `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
    - `labels`: `doc_id`, `quality`
    - `embeddings`: `vec_id`, `embedding`, `label`
    - `conversations`: `conv_id`, `turn`, `role`, `text`
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
