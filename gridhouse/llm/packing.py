"""Packing by power-of-two decomposition (Pouransari et al. 2024, "Dataset Decomposition").

A 4,500-token document is split into chunks of 4096, 256, 128, 16 and 4 tokens. Each chunk becomes
its own sequence, and sequences are bucketed by length, so a batch sampled from a bucket needs no
padding and no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.arrays import binary_array, lengths_to_offsets, get_lengths
from gridhouse.llm.bpe import Vocabulary, select_id_and_text
from gridhouse.llm.frames import with_shuffled_row_number, stored

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize, chunk and bucket documents. See `chunk_documents` and `bucket_chunks`."""
    return bucket_chunks(chunk_documents(docs, vocabulary, end_id, max_length))


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into power-of-two chunks, largest first.

    Each chunk has `doc_id`, `start`, `length`, `doc_tokens` and its token `ids` as little-endian
    unsigned 32-bit integers. Every token belongs to exactly one chunk. A null or empty text yields
    one chunk containing `end_id`. Duplicate rows are chunked separately, a null `doc_id` stays
    null, and other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")
    chunk_sizes = max_length >> np.arange(max_length.bit_length())

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vocabulary.encode_batches(batches):
            token_counts = get_lengths(batch["ids"])
            token_ids = np.insert(
                batch["ids"].flatten().to_numpy(), np.cumsum(token_counts), end_id
            )
            doc_lengths = token_counts + 1
            chunk_counts = doc_lengths[:, None] // chunk_sizes
            chunk_counts[:, 1:] &= 1
            chunk_lengths = np.repeat(
                np.tile(chunk_sizes, len(doc_lengths)), chunk_counts.ravel()
            )
            doc_indices = np.repeat(
                np.arange(len(doc_lengths)), chunk_counts.sum(axis=1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": lengths_to_offsets(chunk_lengths)[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_indices],
                    "length": chunk_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": binary_array(token_ids.astype("<u4"), 4 * chunk_lengths),
                }
            )

    return select_id_and_text(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def bucket_chunks(chunks: DataFrame) -> DataFrame:
    """Bucket chunks by length, with one sequence per chunk, preserving their other columns.

    Adds or replaces three columns. `bucket_slot` is a zero-based index within the bucket, in a
    deterministic shuffled order so that consecutive slots form a batch. `sequence_id` is a global
    index across buckets, shortest first. `offset` is the chunk's position in its sequence and is
    always 0.
    """
    chunks = stored(chunks)
    exponent = F.bit_count(F.col("length") - 1)
    # Safe to collect: there is one row per power of two, so at most 63.
    bucket_sizes = dict(chunks.groupBy(exponent).count().collect())
    bucket_offsets = accumulate(
        (bucket_sizes.get(power, 0) for power in range(max(bucket_sizes, default=0))),
        initial=0,
    )
    first_id = F.array(*(F.lit(offset).cast("long") for offset in bucket_offsets))[
        exponent
    ]
    return with_shuffled_row_number(
        chunks, "length", ["doc_id", "start"], "bucket_slot"
    ).withColumns(
        {
            "sequence_id": first_id + F.col("bucket_slot"),
            "offset": F.lit(0).cast("long"),
        }
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new Parquet dataset, partitioned by length and sorted by slot."""
    sort_cols = "length", "bucket_slot"
    sorted_sequences = sequences.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_sequences.write.partitionBy("length").parquet(path)
