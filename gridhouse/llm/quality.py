"""Document quality classification using a sparse rule ensemble over full-text statistics.

Both the features and the fitted rules are column expressions, so scoring is one scan in the JVM.

Features must not drift with text length, or rules learned from short examples would reject long,
clean documents. Long texts naturally repeat words, so lexical diversity is measured per passage,
and length is captured only as the number of words short of one full passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

MIN_SCORE = 0.3

_PASSAGE_WORDS = 100
_PASSAGE_PATTERN = rf"(?:\S++\s*+){{1,{_PASSAGE_WORDS}}}"
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "stops": ".,",
    "symbols": r"\p{Punct}�",
}


def _prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator so that the optimizer cannot inline it at each use."""
    return F.explode(F.array(value))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def _total_bytes(strings: Column) -> Column:
    return F.octet_length(F.concat_ws("", strings))


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Return each input row as a `row` struct, with its text features in a `statistics` struct."""
    text = F.coalesce("row.text", F.lit(""))
    passages = F.regexp_extract_all(text, F.lit(_PASSAGE_PATTERN), 0)
    parts_struct = F.struct(
        F.transform(
            passages, lambda passage: F.array_remove(F.split(passage, r"\s+"), "")
        ).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.split(text, r"\.").alias("sentences"),
        F.length(text).alias("chars"),
        *(
            F.length(F.regexp_replace(text, f"[^{char_class}]+", "")).alias(name)
            for name, char_class in _CHARACTER_CLASSES.items()
        ),
    )
    parts = F.col("parts")
    word_count = F.size(F.flatten(parts.words))
    line_count = F.size(parts.lines)
    sentences = parts.sentences
    distinct_word_count = F.size(F.flatten(F.transform(parts.words, F.array_distinct)))
    non_space_chars = F.length(F.concat_ws("", F.flatten(parts.words)))
    statistics = {
        "missing_words": F.greatest(_PASSAGE_WORDS - word_count, F.lit(0)),
        "word_length": _safe_ratio(non_space_chars, word_count),
        "line_words": _safe_ratio(word_count, line_count),
        "distinct_words": _safe_ratio(distinct_word_count, word_count),
        "distinct_lines": _safe_ratio(
            F.size(F.array_distinct(parts.lines)), line_count
        ),
        "unrepeated": _safe_ratio(
            _total_bytes(F.array_distinct(sentences)), _total_bytes(sentences)
        ),
        "spaces": _safe_ratio(parts.chars - non_space_chars, parts.chars),
        "capitals": _safe_ratio(parts.capitals, parts.chars),
        "digits": _safe_ratio(parts.digits, parts.chars),
        "symbols": _safe_ratio(parts.symbols - parts.stops, parts.chars),
        "stops": _safe_ratio(parts.stops, word_count),
    }
    statistics_struct = F.struct(
        *(value.cast("double").alias(name) for name, value in statistics.items())
    )
    return (
        docs.select(F.struct("*").alias("row"))
        .select("row", _prevent_inlining(parts_struct).alias("parts"))
        .select("row", _prevent_inlining(statistics_struct).alias("statistics"))
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_labels: int = 20_000, seed: int = 0
) -> RuleEnsemble:
    """Train a model to predict `labels.quality` from document `text`, joined on `doc_id`.

    At most `max_labels` labels are sampled by a hash of the id, which bounds both the broadcast and
    the training set. Labels other than 0 and 1, and labels with no matching document, are skipped.
    Duplicate rows count once. With no training data, the model scores every text 0.5.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .distinct()
        .orderBy(sample_hash, "quality")
        .limit(max_labels)
    )
    examples = (
        _with_statistics(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        )
        .select("row.doc_id", "row.quality", "statistics")
        .distinct()
        .orderBy(sample_hash, "quality", "statistics")
        .limit(max_labels)
        .select("quality", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in examples.column_names[1:]}
    return fit_rule_ensemble(features, examples["quality"].to_numpy(), seed=seed)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace the `score` column with the predicted probability of good quality.

    Preserves all rows, including duplicates, and reads only `text`. Null text is scored as empty.
    """
    score = model.probability(F.col("statistics"))
    return _with_statistics(docs.drop("score")).select("row.*", score.alias("score"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified rows with a quality score of at least `min_score`."""
    score = model.probability(F.col("statistics"))
    return _with_statistics(docs).filter(score >= min_score).select("row.*")
