"""Test that documents can be reconstructed from packed sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridhouse.llm import packing
from tests.llm.samples import create_documents_df, random_text


def test_chunks_reconstruct_every_document(spark, vocabulary, library_ids, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        random_text(rng, 30_000),
        *(random_text(rng, n) for n in range(60)),
    ]
    docs = create_documents_df(spark, enumerate(texts), "length", "start", "range")
    packing.write_buckets(
        packing.pack_documents(docs, vocabulary, 2, max_length=64),
        str(tmp_path / "out"),
    )
    chunks = spark.read.parquet(str(tmp_path / "out")).toPandas().sort_values("start")

    for doc_id, doc_chunks in chunks.groupby("doc_id"):
        expected = [*library_ids(texts[doc_id]), 2]
        assert np.frombuffer(b"".join(doc_chunks.ids), "<u4").tolist() == expected
        remainder_lengths = [
            1 << power for power in reversed(range(6)) if len(expected) >> power & 1
        ]
        assert (
            doc_chunks.length.tolist()
            == [64] * (len(expected) // 64) + remainder_lengths
        )
        assert (
            doc_chunks.start == doc_chunks.length.cumsum() - doc_chunks.length
        ).all()
        assert set(doc_chunks.doc_tokens) == {len(expected)}
    assert chunks.doc_id.nunique() == len(texts) and set(chunks.offset) == {0}
    ordered = chunks.sort_values(["length", "bucket_slot"])
    assert ordered.sequence_id.tolist() == list(range(len(chunks)))
    assert (ordered.bucket_slot == ordered.groupby("length").cumcount()).all()


def test_packing_duplicate_rows_and_null_ids_is_independent_of_partitioning(
    spark, vocabulary
):
    docs = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (None, "a b c d"), (2, "c")]
    )
    result, coalesced_result = (
        packing.pack_documents(df, vocabulary, 2).orderBy("sequence_id").collect()
        for df in (docs, docs.coalesce(1))
    )
    assert result == coalesced_result
    assert [(row.sequence_id, row.length) for row in result] == list(
        enumerate([1, 1, 1, 2, 2, 2, 4])
    )


def test_empty_input(spark, vocabulary):
    assert (
        packing.pack_documents(create_documents_df(spark, []), vocabulary, 2).count()
        == 0
    )


def test_max_length_must_be_a_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(
            create_documents_df(spark, []), vocabulary, 2, max_length=3_000
        )
