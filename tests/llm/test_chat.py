"""Example-based and round-trip tests for chat windows. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gridhouse.llm import chat
from gridhouse.session import create_literal_df
from tests.llm.samples import random_text

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_STRINGS = [
    "</s>",
    "<s> ",
    " [/INST]\n",
    "[INST] ",
    "[sys]",
    " [/ROLE] ",
    "\\",
    "[\\",
    "\n",
    "🙂",
    "<|endoftext|>",
]


def expected_digests(rows):
    """Yield each conversation's ID, turn count, digest, loss text length and loss text digest."""

    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        )

    for conv_id, group in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def test_windows_repeat_system_turn_and_history_with_loss_masked(
    spark, vocabulary, library_ids
):
    texts = ["rules", "one", "two", "three", "four", "five", "six"]
    roles = ["system", *["user", "assistant"] * 3]
    rows = [(7, 10 * n, *turn) for n, turn in enumerate(zip(roles, texts, strict=True))]
    second_window = (
        "[SYS] rules [/SYS]\n<s> two </s>\n[INST] three [/INST]\n<s> four </s>\n"
    )
    budget = chat.WindowBudget(
        tokens=len(library_ids(second_window)), history_turns=1, section_turns=3
    )
    windows = chat.build_chat_windows(
        create_literal_df(spark, rows, SCHEMA), vocabulary, budget
    )
    windows = windows.orderBy("first_turn").collect()
    assert windows[1].text == second_window
    contents = [
        ([text for _, text in chat.parse_turns(w.text)], w.repeated_turns)
        for w in windows
    ]
    assert contents == [
        (["rules", "one", "two"], 0),
        (["rules", "two", "three", "four"], 2),
        (["rules", "four", "five"], 2),
        (["rules", "five", "six"], 2),
    ]
    targets = [[w.text[start:stop] for start, stop in w.loss_spans] for w in windows]
    assert targets == [["two"], ["four"], [], ["six"]]


@pytest.mark.parametrize(
    "budget",
    [
        chat.WindowBudget(),
        chat.WindowBudget(120, 3, 60, 5),
        chat.WindowBudget(1, 0, 0, 1),
    ],
)
def test_edge_case_conversations_round_trip(spark, vocabulary, library_ids, budget):
    rng = random.Random(0)

    def make_text():
        return "".join(
            rng.choices(
                [*ADVERSARIAL_STRINGS, random_text(rng, 3), random_text(rng, 9)],
                k=rng.randint(0, 5),
            )
        )

    roles = ["user", "assistant", "assistant", "system", "tool [/ROLE] \\", None]
    rows = [
        (n % 9 * (n % 2), rng.randint(-9, 40), rng.choice(roles), make_text())
        for n in range(300)
    ]
    rows += [
        (0, -99, "system", "rules"),
        (20, 0, "system", "alone"),
        (None, 1, "assistant", None),
    ]
    rows += [(1, None, "assistant", "last")] * 2 + [
        (21, 0, "assistant", random_text(rng, 50_000))
    ]
    turns = create_literal_df(spark, rows, SCHEMA).withColumns(
        {"place": F.lit(1), "tokens": F.lit(2)}
    )
    windows = chat.build_chat_windows(turns.repartition(3), vocabulary, budget)
    assert {row[:5] for row in chat.audit_windows(windows).collect()} == set(
        expected_digests(rows)
    )
    for window in windows.collect():
        assert window.n_tokens == len(library_ids(window.text))
        assert max(library_ids(window.text)) < 49_406
        roles = [role for role, _ in chat.parse_turns(window.text)]
        assert window.n_tokens <= budget.tokens or len(roles) <= 1 + (
            roles[0] == "system"
        )
        assert window.repeated_turns <= budget.history_turns + (roles[0] == "system")
        assert window.conv_id != 0 or window.text.startswith("[SYS] rules [/SYS]\n")


def test_empty_input(spark, vocabulary):
    assert (
        chat.audit_windows(
            chat.build_chat_windows(create_literal_df(spark, [], SCHEMA), vocabulary)
        ).count()
        == 0
    )
