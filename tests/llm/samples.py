"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.session import create_literal_df

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "ed", "wh", "ly", "ha", "nd", "st"],
    "bb": ["sch", "ung", "ü", "keit", "ver", "pf", "ä", "tz", "ge", "ei"],
    "cc": ["пр", "ов", "ст", "ни", "ка", "ло", "же", "ы", "чи", "да"],
}


def random_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text`."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus dummy columns to test for name collisions."""
    docs_df = create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.withColumns({name: F.lit("in the way") for name in extra_columns})


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
