"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. At inference, the whole document is
split into fixed-length windows, whose probabilities are averaged, weighted by letter count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.arrays import flatten_bytes, concat_ranges
from gridhouse.llm.byte_network import PADDING, ByteNetwork
from gridhouse.llm.frames import encode_utf8

UNDETERMINED = "und"
WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 4096
_MIN_EXAMPLE_BYTES = 12
_IS_LETTER_BYTE = np.array(
    [b > 127 or chr(b).isalpha() for b in range(PADDING)] + [False]
)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Extract a fixed-length window at each start offset, padded from its stop offset onward."""
    indices = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        indices < stops[:, None], data.take(indices, mode="clip"), np.int16(PADDING)
    )


def _has_letter(text: pa.Scalar) -> bool:
    return any(map(str.isalpha, text.as_py().decode(errors="ignore")))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` and its probability `score`, based only on the full text.

        Null texts and texts without letters get `und` and 0, as do all texts if the model had no
        training data. Ties between languages are broken alphabetically.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            votes = self._votes(texts)
            totals = votes.sum(axis=1)
            labels = pa.array([UNDETERMINED, *self.languages]).take(
                votes.argmax(axis=1)
            )
            scores = pa.array(votes.max(axis=1) / np.where(totals > 0, totals, 1))
            return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

        return predict_language(encode_utf8(text))

    def _votes(self, texts: pa.Array) -> np.ndarray:
        """Sum each text's letter-weighted language probabilities. Column 0 (`und`) stays zero."""
        data, text_offsets = flatten_bytes(texts)
        is_classifiable = np.fromiter(map(_has_letter, texts), bool, len(texts)) & bool(
            self.languages
        )
        # Overlap the windows so that the convolution filters are applied once at every byte offset.
        stride = WINDOW_BYTES - self.network.reach + 1
        window_counts = -(-np.diff(text_offsets) // stride) * is_classifiable
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        window_offsets = stride * concat_ranges(0, window_counts)
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            rows = text_indices[batch]
            windows = _extract_windows(
                data, text_offsets[rows] + window_offsets[batch], text_offsets[rows + 1]
            )
            letter_counts = _IS_LETTER_BYTE[windows[:, :stride]].sum(
                axis=1, keepdims=True
            )
            np.add.at(
                votes[:, 1:], rows, letter_counts * self.network.probabilities(windows)
            )
        return votes


def train_language_model(
    labelled_docs: DataFrame,
    *,
    documents_per_language: int = 1_000,
    max_documents: int = 20_000,
    windows_per_document: int = 4,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, skipping rows with a null language or no letters.

    The sample is capped at `documents_per_language` documents per language and `max_documents`
    overall, with `windows_per_document` windows taken from anywhere in each. Documents are bucketed
    by language and text hash, and the lowest hash in each bucket is selected. The sample therefore
    doesn't depend on partitioning, duplicate texts count once, and no task sorts a whole language.
    """
    text = encode_utf8("text")
    num_positions = F.greatest(F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1))
    starts = (
        F.pmod(F.xxhash64("draw", F.lit(n)), num_positions) + 1
        for n in range(windows_per_document)
    )
    excerpts = F.array(
        *(F.substring(text, start.cast("int"), WINDOW_BYTES) for start in starts)
    )
    sample = (
        labelled_docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", "text", F.xxhash64("text", F.lit(seed)).alias("draw"))
        .select("lang", "draw", excerpts.alias("excerpts"))
        .groupBy("lang", F.pmod("draw", documents_per_language).alias("seat"))
        .agg(F.min_by("excerpts", "draw").alias("excerpts"))
        .orderBy("seat", "lang")
        .limit(max_documents)
        .collect()
    )
    languages, class_ids = np.unique([row.lang for row in sample], return_inverse=True)
    network = ByteNetwork(len(languages), seed=seed)
    if sample:
        data, offsets = flatten_bytes(
            pa.array([bytes(x) for row in sample for x in row.excerpts])
        )
        # Truncate about half of the examples to mimic short texts and final partial windows.
        rng = np.random.default_rng(seed)
        max_lengths = rng.integers(_MIN_EXAMPLE_BYTES, 2 * WINDOW_BYTES, len(offsets))
        windows = _extract_windows(
            data, offsets[:-1], np.minimum(offsets[1:], (offsets + max_lengths)[:-1])
        )
        network.fit(windows, np.repeat(class_ids, windows_per_document), steps)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns (see `LanguageModel.predict`).

    Preserves all rows, including duplicates. Reads only `text` and requires no shuffle.
    """
    prediction = model.predict("text")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows predicted as a known language with at least `min_score`."""
    prediction = model.predict("text")
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )
