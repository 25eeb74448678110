"""Test the language and quality classifiers on held-out rows. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridhouse.llm import language_id, quality
from gridhouse.llm.byte_network import ByteNetwork
from gridhouse.llm.rule_ensemble import fit_rule_ensemble
from gridhouse.session import create_literal_df
from tests.llm.samples import SYLLABLES, create_documents_df, random_text

LANGUAGE_SCHEMA = "text string, lang string"
QUALITY_LABEL_SCHEMA = "doc_id long, quality int"


def make_language_samples(seed, count):
    rng = random.Random(seed)
    return [
        (random_text(rng, rng.randint(4, 80), lang), lang)
        for lang in rng.choices([*SYLLABLES], k=count)
    ]


def make_quality_samples(seed, count):
    """Yield (text, label) pairs: 1 for clean prose, 0 for prose corrupted in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text[:9]} " * 40,
    ]
    for _ in range(count):
        text = random_text(rng, rng.randint(20, 200))
        yield (text, 1) if rng.random() < 0.7 else (rng.choice(corruptions)(text), 0)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = (
        make_language_samples(0, 200)
        + [(None, "dd"), ("12", "ee"), ("unlabelled", None)] * 2
    )
    return language_id.train_language_model(
        create_literal_df(spark, rows, LANGUAGE_SCHEMA), steps=150
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts, labels = zip(*make_quality_samples(0, 400), strict=True)
    label_rows = [*enumerate(labels), (0, labels[0]), (1, None), (None, 1), (999, 0)]
    docs = create_documents_df(spark, enumerate(texts), "quality")
    return quality.train_quality_model(
        docs, create_literal_df(spark, label_rows, QUALITY_LABEL_SCHEMA), max_labels=300
    )


def test_network_gradients_match_finite_differences():
    network = ByteNetwork(3)
    rng = np.random.default_rng(0)
    windows = rng.integers(6, size=(4, 12))
    classes = np.array([0, 1, 2, 1])

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(4), classes]).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(windows, classes), strict=True
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = loss()
        weight[index] += 1e-3
        assert (loss() - base_loss) / 1e-3 == pytest.approx(gradient[index], rel=0.05)
        weight[index] -= 1e-3


def test_held_out_language_accuracy(spark, language_model):
    held_out = create_literal_df(spark, make_language_samples(1, 300), LANGUAGE_SCHEMA)
    rows = language_id.identify_languages(held_out, language_model).collect()
    assert language_model.languages == ("aa", "bb", "cc")
    assert (
        sum(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows) >= 297
    )


def test_language_id_uses_full_text_and_is_undetermined_without_letters(
    spark, language_model
):
    rng = random.Random(2)
    long_text = f"{random_text(rng, 10_000)} {random_text(rng, 30_000, 'bb')}"
    mixed_text = " ".join(
        random_text(rng, 900, lang).encode()[:4_000].decode(errors="ignore")
        for lang in SYLLABLES
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ … 🙂"),
        (4, long_text),
        (4, long_text),
        (None, "прка"),
        (5, mixed_text),
    ]
    docs = create_documents_df(spark, rows, "score", "lang_pred")
    predictions = {
        row.doc_id: row
        for row in language_id.identify_languages(docs, language_model).collect()
    }
    assert [(predictions[n].lang_pred, predictions[n].score) for n in (1, 2, 3)] == [
        ("und", 0)
    ] * 3
    assert (predictions[4].lang_pred, predictions[4].score) == (
        "bb",
        pytest.approx(0.78, abs=0.05),
    )
    filtered = language_id.filter_by_language_score(docs, language_model).collect()
    assert sorted((row.doc_id or 0, row.score) for row in filtered) == [
        (n, "in the way") for n in (0, 4, 4)
    ]


def test_language_is_undetermined_without_training_data(spark):
    model = language_id.train_language_model(
        create_literal_df(spark, [], LANGUAGE_SCHEMA)
    )
    predictions = language_id.identify_languages(
        create_documents_df(spark, [(1, "some text")]), model
    )
    assert predictions.first()[2:] == ("und", 0)
    assert (
        language_id.identify_languages(create_documents_df(spark, []), model).count()
        == 0
    )


def test_rules_are_sparse_and_calibrated_on_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(5_000) for name in "abcd"}
    positive_prob = np.where((features["a"] > 0.5) & (features["b"] <= 0.3), 0.9, 0.1)
    model = fit_rule_ensemble(
        features, (rng.random(5_000) < positive_prob).astype(int), penalty=0.004
    )
    test_df = create_literal_df(
        spark, [(0.8, 0.1), (0.2, 0.1), (0.8, 0.6)], "a double, b double"
    )
    test_df = test_df.withColumns({"c": F.lit(0.5), "d": F.lit(0.5)})
    scores = [
        row[0] for row in test_df.select(model.probability(F.struct(*"abcd"))).collect()
    ]
    assert scores == pytest.approx([0.9, 0.1, 0.1], abs=0.06)
    assert len(model.weights) <= 12 and " and " in str(model)


def test_held_out_quality_accuracy(spark, quality_model):
    texts, labels = zip(*make_quality_samples(1, 300), strict=True)
    filtered = quality.filter_by_quality(
        create_documents_df(spark, enumerate(texts), "row", "statistics"), quality_model
    )
    assert filtered.columns == ["doc_id", "text", "row", "statistics"]
    expected_ids = {doc_id for doc_id, label in enumerate(labels) if label}
    assert len({row.doc_id for row in filtered.collect()} ^ expected_ids) <= 3


def test_quality_scoring_handles_edge_cases_and_uses_full_text(spark, quality_model):
    clean_text = random_text(random.Random(3), 150)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, clean_text + " ###" * 200_000),
    ]
    scored = quality.score_quality(
        create_documents_df(spark, rows, "score", "parts"), quality_model
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and 0 <= scores[1] == scores[2] <= 1
    assert scores[4] < quality.MIN_SCORE < scores[3] == scores[None]


def test_quality_filter_drops_long_paragraph_repeated_on_one_line(spark):
    rng = random.Random(4)

    def make_sentences(count):
        return "".join(f"{random_text(rng, 12)}. " for _ in range(count))

    texts = [make_sentences(15) * 3 if n % 2 else make_sentences(45) for n in range(90)]
    docs = create_documents_df(spark, enumerate(texts))
    labels = create_literal_df(
        spark, [(n, 1 - n % 2) for n in range(60)], QUALITY_LABEL_SCHEMA
    )
    filtered = quality.filter_by_quality(
        docs.filter("doc_id >= 60"), quality.train_quality_model(docs, labels)
    )
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(60, 90, 2))


def test_scoring_runs_in_jvm_and_computes_features_once(spark, quality_model):
    filtered = quality.filter_by_quality(
        spark.range(3).selectExpr("string(id) AS text"), quality_model
    )
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_replace") == 4
    )


def test_quality_score_is_one_half_without_labels(spark):
    docs = create_documents_df(spark, [(1, "some text")])
    model = quality.train_quality_model(
        docs, create_literal_df(spark, [], QUALITY_LABEL_SCHEMA)
    )
    assert quality.score_quality(docs, model).first().score == 0.5
    assert quality.score_quality(create_documents_df(spark, []), model).count() == 0
