"""Queries with a `(spark, data_dir)` signature that run corpus operators on a full exported table.

Texts and token ids are reported as digests, so that two runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhouse.llm import bpe, language_id, minhash, packing, quality, sharding
from gridhouse.llm.corpus import read_table
from gridhouse.llm.edit_fingerprints import find_edit_duplicates
from gridhouse.llm.embedding_dedup import find_near_duplicate_vectors
from gridhouse.llm.frames import encode_utf8
from gridhouse.llm.suffix_dedup import remove_duplicate_spans


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third marked `held_out` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, folds=3)
    model = language_id.train_language_model(docs.filter(~is_held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The fifth marked `held_out` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, folds=5)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = quality.train_quality_model(docs, train_labels)
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary(), decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, end_id: int = 2) -> DataFrame:
    """Return each document chunk's position among packed sequences of up to 4,096 tokens."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), bpe.Vocabulary(), end_id
    )
    chunk_cols = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    digests = chunks.withColumn("ids_crc32", F.crc32("ids")).select(*chunk_cols)
    return packing.bucket_chunks(digests).select(
        *chunk_cols, "sequence_id", "offset", "bucket_slot"
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added.

    `size` is the record size: the text's bytes plus an 8-byte id. `law` is the sharding strategy.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 8).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, shards)
    return sharded.withColumn(
        "grown_shard", sharding.compute_shard_id(sharded, shards + 1)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine similarity 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.find_near_duplicates(docs, shingle_words=3, threshold=0.85)


def edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by an edit distance of at most 3% of their characters."""
    return find_edit_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 50 bytes that also occur in earlier documents.

    Returns each document's removal counts and a digest of its remaining text.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_spans(docs, min_bytes=50).select(
        "doc_id",
        F.length(encode_utf8("text")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
