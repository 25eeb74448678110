"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir`
holds the exported tables, whose labelled rows train the two classifiers. All stages but the last
preserve their input columns, regardless of name. Stages depend only on `doc_id` and the full
`text`, so nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm import language_id, minhash, packing, quality, suffix_dedup
from gridhouse.llm.bpe import Vocabulary
from gridhouse.llm.corpus import read_table
from gridhouse.llm.frames import stored
from gridhouse.session import create_scratch_folder

END_OF_DOCUMENT_ID = 2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not mostly in one of the model's languages.

    Null and empty texts are dropped. Duplicate rows and null IDs get no special handling.
    """
    model = language_id.train_language_model(read_table(spark, sf_dir, "documents"))
    return language_id.filter_by_language_score(docs, model)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null text is treated as empty. Duplicate rows and null IDs get no special handling.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.filter_by_quality(
        docs, quality.train_quality_model(*training_tables)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles).

    Among rows with the same ID, the one whose text sorts first is kept. Texts without words and
    rows with a null ID never match other documents.
    """
    return minhash.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more found in an earlier document, and recompute `n_chars`.

    Documents whose entire text is removed are dropped. Null or empty texts and rows with a null ID
    are unchanged, and rows with the same ID are not deduplicated against each other.
    """
    deduplicated = suffix_dedup.deduplicate_substrings(docs, min_bytes=50)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into bucketed sequences of up to 4,096 token IDs.

    Every row is packed, including duplicates. Null or empty text yields only the end-of-document ID.
    """
    return packing.pack_documents(
        docs, Vocabulary(), END_OF_DOCUMENT_ID, max_length=4096
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = stored(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
