"""Vectorized byte-pair encoding (BPE) and decoding.

Each task deduplicates the words in a batch of texts and stores their symbols in one flat array.
Each round looks up adjacent pairs by binary search over the sorted pair keys and merges the
lowest-ranked pair in every word at once. Token IDs match those of the `tokenizers` library with
`add_special_tokens=False`. That library is used here only for normalization and pre-tokenization,
never for merging.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    get_lengths,
    list_array,
    split_batches_by_size,
    slice_by_size,
    concat_ranges,
    runs,
)

# Large batches benefit more from word deduplication; small merge batches fit in the CPU cache.
BATCH_BYTES = 16 << 20
_MERGE_BATCH_BYTES = 1 << 17
_OUTPUT_BATCH_IDS = 1 << 19
_NO_MERGE = np.iinfo(np.int32).max

# Normalizers and word pattern of the vocabularies that lowercase text and drop whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Printable Latin text can take a fast path: it is already NFC-normalized, and its character classes
# and case mappings are stable across Unicode versions.
_NON_LATIN_PATTERN = r"[^\x{21}-\x{7E}\x{A1}-\x{17F}]"
# This byte never occurs in UTF-8, so it distinguishes a special token from an identical word.
_SPECIAL_TOKEN_MARKER = b"\xff"


def _build_byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    fallbacks = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 32 else next(fallbacks))
        for b in range(256)
    ]


_CHAR_TO_BYTE = {ord(char): byte for byte, char in enumerate(_build_byte_alphabet())}


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, counts: np.ndarray
) -> pa.ListArray:
    """Gather `lists` at `indices` and concatenate them in groups whose sizes are `counts`."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(lengths_to_offsets(counts)), gathered.values
    )


class _MergeTable:
    """Lookup table of BPE merge rules, keyed by token ID pair."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self.ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self.keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self.products = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )
        self.inner = np.array(
            [vocab[char] for char in _build_byte_alphabet()], np.int32
        )
        self.final = np.array(
            [vocab[char + suffix] for char in _build_byte_alphabet()], np.int32
        )

    def encode(self, words: pa.Array) -> list[pa.ListArray]:
        """Return each word's token IDs, one array per merge batch. Words must be non-empty."""
        return [
            self._merge(words[batch])
            for batch in slice_by_size(get_lengths(words), _MERGE_BATCH_BYTES)
        ]

    def _rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        key_idx = np.searchsorted(self.keys, keys)
        return np.where(self.keys[key_idx] == keys, self.ranks[key_idx], _NO_MERGE)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        symbols = self.inner[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self.final[data[last_idx]]
        ranks = self._rank(symbols, np.arange(len(symbols)))
        active = np.arange(len(words))
        lengths = np.diff(offsets)
        ids = np.empty_like(symbols)
        counts = np.empty_like(lengths)
        while active.size:
            active_offsets = lengths_to_offsets(lengths)
            ranks[active_offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, active_offsets[:-1])
            done = min_ranks == _NO_MERGE
            word_idx = np.repeat(np.arange(len(active)), lengths)
            keep_mask = ~done[word_idx]
            ids[concat_ranges(offsets[active[done]], lengths[done])] = symbols[
                ~keep_mask
            ]
            counts[active[done]] = lengths[done]

            to_merge = np.flatnonzero((ranks == min_ranks[word_idx]) & keep_mask)
            # Pairs overlap within a run of identical symbols, so merge only every other pair.
            to_merge = to_merge[
                concat_ranges(0, runs(to_merge - np.arange(len(to_merge)))[1]) % 2 == 0
            ]
            symbols[to_merge] = self.products[ranks[to_merge]]
            ranks[to_merge] = -1
            keep_mask[to_merge + 1] = False
            lengths = (
                lengths - np.bincount(word_idx[to_merge], minlength=len(active))
            )[~done]
            active = active[~done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate((merged, np.maximum(merged - 1, 0)))
            ranks[changed] = self._rank(symbols, changed)
        return list_array(ids[concat_ranges(offsets[:-1], counts)], counts)


class _PreTokenizer:
    """Splits texts into independently encodable segments, then into normalized words."""

    def __init__(self, config: dict) -> None:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self.rules = tokenizers.Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self.specials = [token["content"] for token in config["added_tokens"]]
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        first_split = config["pre_tokenizer"].get("pretokenizers", [{}])[0]
        is_uncased = (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        self.drops_space = is_uncased and first_split.get("pattern") == {
            "Regex": _WORD_PATTERN
        }

    def stretches(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into segments on whitespace, or keep it whole if tokens include it."""
        if self.drops_space:
            return pc.ascii_split_whitespace(texts)
        return list_array(texts, np.ones(len(texts), np.int64))

    def words(self, segments: pa.Array) -> pa.ListArray:
        """Split each segment into words, returned as bytes."""
        is_latin = np.zeros(len(segments), bool)
        if self.drops_space:
            fallback_re = "|".join(
                [_NON_LATIN_PATTERN, *(rf"\Q{token}\E" for token in self.specials)]
            )
            is_latin = ~pc.match_substring_regex(segments, fallback_re).to_numpy(
                zero_copy_only=False
            )
        fallback_words = [
            self._by_rules(segment)
            for segment in segments.filter(~is_latin).to_pylist()
        ]
        parts = [
            pa.array(fallback_words, pa.list_(pa.binary())),
            self._latin(segments.filter(is_latin)),
        ]
        indices = (
            np.where(
                is_latin,
                len(fallback_words) + np.cumsum(is_latin),
                np.cumsum(~is_latin),
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    @staticmethod
    def _latin(segments: pa.Array) -> pa.ListArray:
        """Split Latin segments into words in one regex pass, terminating each with a space."""
        text = " ".join([*segments.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(regex.findall(f" |{_WORD_PATTERN}", text), pa.binary())
        is_end = pc.equal(matches, b" ").to_numpy(zero_copy_only=False)
        return list_array(
            matches.filter(~is_end), np.diff(np.flatnonzero(is_end), prepend=-1) - 1
        )

    def _by_rules(self, segment: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self.special.split(segment)):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalizer = self.rules.normalizer
                normalized = (
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                pre_tokens = self.rules.pre_tokenizer.pre_tokenize_str(normalized)
                words.extend(_token_to_bytes(word) for word, _ in pre_tokens)
        return words


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a `tokenizers` JSON file.

    An end-of-word suffix is optional. The path defaults to `$TOKENIZER_DIR/word_bpe_49k.json`. The
    vocabulary is serialized with the tasks, so executors don't need a copy of the file.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        config = json.loads(path.read_text("utf-8"))
        model = config["model"]
        added = config["added_tokens"]
        options = [
            model.get(x)
            for x in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            t[x]
            for t in added
            for x in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in str(config["pre_tokenizer"])
            or any(options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
        self._splitter = _PreTokenizer(config)
        self._merges = _MergeTable(model)
        self._special_words = [
            _SPECIAL_TOKEN_MARKER + token["content"].encode() for token in added
        ]
        self._special_ids = pa.array(
            [[token["id"]] for token in added], pa.list_(pa.int32())
        )

        self._restores_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._restores_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= {token["id"]: token["content"].encode() for token in added}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. Nulls are treated as empty strings."""
        segments = self._splitter.stretches(texts.cast(pa.string()).fill_null(""))
        counts = get_lengths(segments)
        segments = segments.flatten().dictionary_encode()
        words = self._splitter.words(segments.dictionary)
        num_special = len(self._special_words)
        all_words = pa.concat_arrays(
            [pa.array(self._special_words, pa.binary()), words.flatten()]
        )
        distinct = all_words.dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._special_ids, *self._merges.encode(distinct.dictionary[num_special:])]
        )
        segment_ids = _gather_and_concat(
            word_ids, distinct.indices[num_special:], get_lengths(words)
        )
        return _gather_and_concat(segment_ids, segments.indices, counts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs, keeping special tokens and skipping unknown or null IDs.

        If the vocabulary has no decoder configured, the raw tokens are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(flat_ids < 0, unk_id, np.minimum(flat_ids, unk_id))
        )
        counts = get_lengths(ids)
        if tokens.null_count:
            valid_offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            counts = np.diff(valid_offsets[lengths_to_offsets(counts)])
        if not self._restores_bytes:
            return pc.binary_join(list_array(tokens, counts), b" ").cast(pa.string())
        texts = pc.binary_join(list_array(tokens, counts), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode batches of `doc_id` and `text` into size-limited batches of `doc_id` and `ids`."""
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            encoded = batch.select(["doc_id"]).append_column(
                "ids", self.encode(batch["text"])
            )
            yield from split_batches_by_size([encoded], "ids", _OUTPUT_BATCH_IDS)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the input for `Vocabulary.encode_batches`, replacing invalid UTF-8 with U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, decoded: bool = False
) -> DataFrame:
    """Tokenize each `text` in full, returning `doc_id`, `ids` and optionally the `decoded` text.

    Produces one row per input row, including duplicates, without a shuffle. Null or empty text
    yields an empty list, a null `doc_id` is preserved, and other columns are dropped.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vocabulary.encode_batches(batches):
            if decoded:
                batch = batch.append_column("decoded", vocabulary.decode(batch["ids"]))
            yield batch

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. Null lists become empty strings."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids", _OUTPUT_BATCH_IDS):
            yield batch.select(["doc_id"]).append_column(
                "text", vocabulary.decode(batch["ids"])
            )

    df = encoded.select(F.col("doc_id").cast("long"), "ids")
    return df.mapInArrow(decode_partition, "doc_id long, text string")


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in `text`, or 0 if it is null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        batch_slices = slice_by_size(get_lengths(texts), BATCH_BYTES)
        counts = (
            get_lengths(vocabulary.encode(texts[batch])) for batch in batch_slices
        )
        return pa.array(np.fromiter(chain.from_iterable(counts), np.int64))

    return count(F.make_valid_utf8(text))
