"""Test the corpus queries and pipeline on the supplied tables against brute-force references."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from gridhouse.llm import quality, queries
from gridhouse.llm.corpus import read_table
from gridhouse.llm.frames import stored
from gridhouse.session import create_literal_df
from tests.llm.samples import create_documents_df, replace_random_words
from tests.llm.test_embedding_dedup import expected_links
from tests.llm.test_minhash import expected_clusters
from tests.llm.test_sharding import scalar_jump_hash
from tests.llm.test_suffix_dedup import expected_removals


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )


def test_embedding_duplicates(spark, small_dir):
    rows = (
        read_table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    result = queries.embedding_duplicates(spark, small_dir).collect()
    assert set(map(tuple, result)) == expected_links(rows)


def test_held_out_language_accuracy(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir)
    rows = predictions.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in rows.doc_id
    ]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98


def test_held_out_quality_accuracy(spark, medium_dir):
    predictions = queries.document_quality(spark, medium_dir)
    rows = predictions.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in rows.doc_id
    ]
    assert (rows.quality == rows.predicted)[rows.held_out].mean() > 0.95


def test_length_alone_does_not_change_quality_prediction(spark, small_dir):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    clean_docs = (
        docs.join(labels, "doc_id")
        .where("quality = 1 AND lang = 'en'")
        .orderBy("doc_id")
    )
    # Synthetic data: all clean texts concatenated, plus a copy corrupted with symbols.
    long_text = "\n".join(row.text for row in clean_docs.collect())
    long_docs = create_documents_df(
        spark, [(1, long_text), (2, long_text.replace(" ", "### "))]
    )
    filtered = quality.filter_by_quality(
        long_docs, quality.train_quality_model(docs, labels)
    )
    assert len(long_text) > 100_000 and [row.doc_id for row in filtered.collect()] == [
        1
    ]


def test_token_round_trip(spark, small_dir, texts, library_ids):
    ids_by_doc = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    expected = {
        (n, len(ids), sha256(" ".join(map(str, ids)).encode()))
        for n, ids in ids_by_doc.items()
    }
    assert {
        row[:3] for row in queries.token_round_trip(spark, small_dir).collect()
    } == expected


def test_minhash_duplicates(spark, small_dir, texts):
    result = queries.minhash_duplicates(spark, small_dir).collect()
    assert set(map(tuple, result)) == expected_clusters(texts.items(), 3, 85)


def test_packed_sequences(spark, small_dir, texts, library_ids):
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_sequences(spark, small_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_document_shards(spark, small_dir, texts):
    result = queries.document_shards(spark, small_dir).drop("slot").collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert set(map(tuple, result)) == {
        (
            n,
            len(text) + 8,
            zlib.crc32(text),
            "key",
            scalar_jump_hash(n, 24),
            scalar_jump_hash(n, 25),
        )
        for n, text in encoded_texts.items()
    }


def test_repeated_passages(spark, small_dir, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    assert set(map(tuple, queries.repeated_passages(spark, small_dir).collect())) == {
        (n, sizes[n], sizes[n] - len(deduplicated), len(spans), sha256(deduplicated))
        for n, spans, deduplicated in expected_removals(texts.items(), 50)
    }


def test_each_stage_removes_its_injected_bad_data(spark, small_dir, texts):
    docs = read_table(spark, small_dir, "documents")
    rng = random.Random(0)
    labels = read_table(spark, small_dir, "labels")
    clean_docs = (
        docs.join(labels, "doc_id")
        .where("quality = 1 AND lang = 'en'")
        .orderBy("doc_id")
    )
    words = " ".join(row.text for row in clean_docs.collect()).split(" ")
    # Synthetic data: clean texts built from shuffled words, plus corrupted or duplicated ones.
    clean_text, other_text = (" ".join(rng.sample(words, 300)) for _ in range(2))
    injected = {
        9_000: clean_text,
        9_001: "123 456 789",
        9_002: None,
        9_003: "the### " * 200,
        9_004: replace_random_words(rng, clean_text, 1),
        9_005: f"{other_text}|{clean_text[:500]}",
    }
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in injected.items()
    ]
    docs = docs.union(create_literal_df(spark, rows, docs.schema))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = stored(stage(spark, docs, small_dir))
        assert docs.dtypes == input_docs.dtypes
        stage_outputs.append(
            dict(docs.where("doc_id >= 9000").select("doc_id", "text").collect())
        )
    assert [sorted(n - 9_000 for n in output) for output in stage_outputs[:3]] == [
        [0, 3, 4, 5],
        [0, 4, 5],
        [0, 5],
    ]
    assert stage_outputs[3] == {9_000: clean_text, 9_005: f"{other_text}|"}
    assert docs.where("n_chars != length(text)").isEmpty() and docs.count() > 0.6 * len(
        texts
    )


def test_pipeline_packs_remaining_documents(spark, small_dir):
    chunks = corpus_pipeline.run(spark, small_dir).toPandas()
    assert sorted(chunks.sequence_id) == list(range(len(chunks))) and len(chunks) > 0
    assert (chunks.groupby("doc_id").length.transform("sum") == chunks.doc_tokens).all()


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
