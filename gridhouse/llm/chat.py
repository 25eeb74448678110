r"""Format conversations into training windows within a token budget.

Turns use the following template. Control sequences inside a turn are escaped with a backslash:

    [SYS] Be brief. [/SYS]
    [INST] What ends a turn? [/INST]
    <s> The string <\/s> does. </s>
    [TURN] tool [/ROLE] Any other role is named. [/TURN]

Conversations are split at turn boundaries using prefix sums of token counts. Each window starts
with the conversation's system turn and a few turns of history. An assistant turn contributes to the
loss only in the first window that contains it, so every target is trained on exactly once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridhouse.llm.arrays import split_batches_by_size
from gridhouse.llm.bpe import Vocabulary, token_count

_ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]\n"),
    "user": ("[INST] ", " [/INST]\n"),
    "assistant": ("<s> ", " </s>\n"),
}
_FALLBACK_DELIMITERS = "[TURN] ", " [/ROLE] ", " [/TURN]\n"
# Matches a backslash or the first character of a delimiter or special token, case-insensitively.
_ESCAPE_PATTERN = r"(?i)(\\|\[(?=/?(?:SYS|INST|TURN|ROLE)\])|<(?=/?s>|\|))"
_TURN_PATTERN = re.compile(
    "|".join(
        "(.*?)".join(map(re.escape, delimiters))
        for delimiters in [*_ROLE_DELIMITERS.values(), _FALLBACK_DELIMITERS]
    ),
    re.DOTALL,
)
_WINDOW_SCHEMA = (
    "conv_id long, first_turn long, repeated_turns int, n_tokens long, text string, "
    "loss_spans array<struct<start: long, stop: long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total tokens and on the turns and tokens repeated as history.

    A window boundary is also forced every `section_turns` turns. Sections are formatted
    independently, so no task has to hold an entire conversation in memory.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_turns: int = 1024


def build_chat_windows(
    turns_df: DataFrame, vocabulary: Vocabulary, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into training windows.

    Each output row has `conv_id`, `text`, `n_tokens`, `first_turn` (zero-based position of the
    first new turn), `repeated_turns` (number of leading turns repeated from earlier windows) and
    `loss_spans` (the `[start, stop)` code point ranges of new assistant text).

    Turns are never truncated or dropped: a turn that exceeds the budget gets its own window, and
    `n_tokens` reflects the overflow. A system turn is carried into every window only if it is the
    conversation's first turn. Null roles and texts are treated as empty, null `turn` values sort
    last, and ties are broken by role and text. Duplicate rows are kept as separate turns, rows
    with a null `conv_id` form one conversation, and other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    formatted_text = _format_turn(role, text)
    token_counts_df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        token_count(formatted_text, vocabulary).alias("tokens"),
    )
    position = F.col("place")
    section_size = budget.section_turns
    is_system = (position == 0) & (F.col("role") == "system")
    last_use = F.least(
        F.when(~is_system, position + budget.history_turns), F.col("n_turns") - 1
    )
    sections = F.explode(
        F.sequence(F.floor(position / section_size), F.floor(last_use / section_size))
    )
    sectioned_df = _with_turn_positions(token_counts_df, section_size).select(
        "conv_id",
        sections.alias("section"),
        "place",
        "role",
        formatted_text.alias("text"),
        "tokens",
    )

    def generate_windows(sorted_rows: Iterable[dict]) -> Iterator[dict]:
        for (_, section), section_rows in groupby(
            sorted_rows, itemgetter("conv_id", "section")
        ):
            yield from _build_section_windows(
                list(section_rows), section * section_size, budget
            )

    return _map_sorted_groups(
        sectioned_df, ["conv_id", "section"], "place", generate_windows, _WINDOW_SCHEMA
    )


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into unescaped `(role, text)` pairs."""
    turns = []
    for match in _TURN_PATTERN.finditer(window_text):
        *texts, role, text = match.groups()
        known_role_turns = (
            pair
            for pair in zip(_ROLE_DELIMITERS, texts, strict=True)
            if pair[1] is not None
        )
        role, text = next(known_role_turns, (role, text))
        turns.append((unescape(role), unescape(text)))
    return turns


def unescape(text: str) -> str:
    """Remove the backslash escapes added during formatting."""
    return re.sub(r"\\(.)", r"\1", text)


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Parse windows and return one audit row of counts and digests per conversation.

    `turns_sha256` hashes every turn's role and text, each followed by a newline, and `loss_sha256`
    hashes the text of all loss spans. Hashing is sequential, so all windows of a conversation are
    streamed through a single task.
    """

    def compute_digests(sorted_rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, windows in groupby(sorted_rows, itemgetter("conv_id")):
            counts = dict.fromkeys(
                ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
            )
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            for window in windows:
                formatted_text = window["text"]
                for role, text in parse_turns(formatted_text)[
                    window["repeated_turns"] :
                ]:
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    counts["n_turns"] += 1
                for span in window["loss_spans"]:
                    target = unescape(formatted_text[span["start"] : span["stop"]])
                    loss_hash.update(target.encode())
                    counts["loss_chars"] += len(target)
                counts["formatted_chars"] += len(formatted_text)
                counts["n_windows"] += 1
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id} | counts | digests

    return _map_sorted_groups(
        windows_df, ["conv_id"], "first_turn", compute_digests, _DIGEST_SCHEMA
    )


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.make_valid_utf8(text), _ESCAPE_PATTERN, r"$1\\")


def _format_turn(role: Column, text: Column) -> Column:
    fallback_prefix, separator, fallback_suffix = map(F.lit, _FALLBACK_DELIMITERS)
    prefix = F.concat(fallback_prefix, _escape(role), separator)
    suffix = fallback_suffix
    for role_name, delimiters in _ROLE_DELIMITERS.items():
        prefix = F.when(role == role_name, delimiters[0]).otherwise(prefix)
        suffix = F.when(role == role_name, delimiters[1]).otherwise(suffix)
    return F.concat(prefix, _escape(text), suffix)


def _with_turn_positions(df: DataFrame, block_size: int) -> DataFrame:
    """Add the zero-based turn position (`place`) and `n_turns` per conversation, sorting per block."""
    block_number = F.floor(F.col("turn") / block_size).alias("number")
    df = df.withColumn("block", F.struct("conv_id", block_number))
    conv_window = Window.partitionBy("block.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(F.asc_nulls_last("block.number"))
    )
    count_columns = {
        "before": running_count - F.col("count"),
        "n_turns": F.sum("count").over(conv_window),
    }
    blocks_df = df.groupBy("block").count().withColumns(count_columns)
    block_window = Window.partitionBy("block").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    position = F.col("before") + F.row_number().over(block_window) - 1
    return df.join(blocks_df, "block").withColumn("place", position)


def _map_sorted_groups(
    df: DataFrame,
    group_keys: list[str],
    sort_key: str,
    transform: Callable[[Iterable[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Repartition by key, sort each partition, and stream its rows through `transform` as dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_batches = split_batches_by_size(batches, "text", 1 << 20)
        results = transform(row for batch in split_batches for row in batch.to_pylist())
        while output_rows := list(islice(results, 256)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        df.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, sort_key)
        .mapInArrow(process_partition, schema)
    )


def _build_section_windows(
    turns: list[dict], first_new_position: int, budget: WindowBudget
) -> Iterator[dict]:
    """Yield windows starting at `first_new_position`. Earlier turns are used only as context."""
    system_turns = [
        turn for turn in turns[:1] if turn["place"] == 0 and turn["role"] == "system"
    ]
    dialogue = turns[len(system_turns) :]
    dialogue_budget = budget.tokens - sum(turn["tokens"] for turn in system_turns)
    token_offsets = list(accumulate((turn["tokens"] for turn in dialogue), initial=0))
    start = sum(turn["place"] < first_new_position for turn in dialogue)
    if not dialogue:
        yield _build_window(system_turns, first_new_position)
    while start < len(dialogue):
        history_budget = min(
            budget.history_tokens, dialogue_budget - dialogue[start]["tokens"]
        )
        min_history_start = max(start - budget.history_turns, 0)
        history_start = bisect_left(
            token_offsets,
            token_offsets[start] - history_budget,
            min_history_start,
            start,
        )
        stop = max(
            start + 1,
            bisect_right(token_offsets, token_offsets[history_start] + dialogue_budget)
            - 1,
        )
        yield _build_window(
            system_turns + dialogue[history_start:stop], first_new_position
        )
        start, first_new_position = stop, dialogue[stop - 1]["place"] + 1


def _build_window(turns: list[dict], first_new_position: int) -> dict:
    prefix_length, suffix_length = map(len, _ROLE_DELIMITERS["assistant"])
    offsets = accumulate((len(turn["text"]) for turn in turns), initial=0)
    return {
        "conv_id": turns[0]["conv_id"],
        "first_turn": first_new_position,
        "repeated_turns": sum(turn["place"] < first_new_position for turn in turns),
        "n_tokens": sum(turn["tokens"] for turn in turns),
        "text": "".join(turn["text"] for turn in turns),
        "loss_spans": [
            {
                "start": offset + prefix_length,
                "stop": offset + len(turn["text"]) - suffix_length,
            }
            for turn, offset in zip(turns, offsets, strict=False)
            if turn["role"] == "assistant" and turn["place"] >= first_new_position
        ],
    }
