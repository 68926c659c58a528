"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from patchmine.llm.conversations import (
    repair_conversations,
    repaired_turns,
    summarise_repairs,
)
from patchmine.llm.turn_edits import END, EditCostModel
from tests.helpers import create_df, rows
from tests.llm.corpus import with_conflicting_columns


def table(spark, data):
    return with_conflicting_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", data)
    )


def reference_repair(
    turns: list[tuple], cost_model: EditCostModel = EditCostModel()
) -> tuple[int, str, tuple]:
    """Search edit scripts for ``(role, text, fault)`` rows in (cost, audit) order until the role sequence is valid."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials, audit[-1:]) in visited
        ):
            continue
        visited.add((position, initials, audit[-1:]))
        edits = [
            (cost_model.insert, "I", 0, [(new, "")]) for new in ("user", "assistant")
        ]
        for role, text, fault in turns[position : position + 1]:
            edits.append((cost_model.delete, "D", 1, []))
            if fault not in ("blank", "duplicate"):
                penalty = cost_model.truncated * (fault == "truncated")
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + cost_model.rerole, "R", 1, [(new, text)])
                    for new in ("user", "assistant")
                ]
        for edit_cost, op, consumed, added in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op,
                    position + consumed,
                    (*repaired, *added),
                ),
            )


def reference_summary(turn_rows: list[tuple]) -> tuple[tuple, tuple]:
    """Return the expected summary and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    sorted_rows = sorted(
        (turn is not None, turn, role or "", text or "")
        for turn, role, text in turn_rows
    )
    turn_numbers = {turn for _, turn, _, _ in sorted_rows} - {None}
    turns = []
    for _, _, role, text in sorted_rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        seen = (role, text) in [turn[:2] for turn in turns]
        turns.append(
            (
                role,
                text,
                (
                    "blank"
                    if not last
                    else "duplicate" if seen else last in ".!?" or "truncated"
                ),
            )
        )
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(turn[2] == name for turn in turns)
        for name in ("blank", "duplicate", "truncated")
    ]
    n_illegal = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in itertools.pairwise(turns)
    )
    cost, audit, repaired = reference_repair(turns)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (gaps, *fault_counts, n_illegal, cost, audit, digest), repaired


@given(
    st.text("suaoSUAOx", max_size=12),
    st.sampled_from(
        [EditCostModel(), EditCostModel(3, 4, 1, 1), EditCostModel(1, 1, 1, 0)]
    ),
)
@settings(database=None, deadline=None, max_examples=600)
def test_repair_minimises_cost_and_breaks_ties_by_audit(kinds, cost_model):
    turns = [
        (
            kind.lower(),
            "",
            "blank" if kind == "x" else "truncated" if kind.isupper() else None,
        )
        for kind in kinds
    ]
    repair = cost_model.repair(kinds + END)
    assert (repair["cost"], repair["audit"]) == reference_repair(turns, cost_model)[:2]


def test_repair_matches_hand_computed_example(spark):
    data = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello! \n"),
        ("user", "And th"),
    ]
    turns = table(
        spark,
        [(7, 2 * turn, *row) for turn, row in enumerate(data)]
        + [(8, 0, "user", "Anyone?")],
    )
    blocks = repair_conversations(turns)
    assert rows(summarise_repairs(blocks).drop("repaired_sha256")) == [
        (7, 4, 0, 1, 1, 3, 5, "KKDRD"),
        (8, 0, 0, 0, 0, 0, 2, "D"),
    ]
    assert rows(repaired_turns(blocks)) == [
        (7, 0, "system", "Be brief.", 0),
        (7, 1, "user", "Hi.", 2),
        (7, 2, "assistant", "Hello! \n", 6),
    ]
    completed = repaired_turns(
        repair_conversations(turns.filter("conv_id = 8"), EditCostModel(insert=1))
    )
    assert rows(completed) == [
        (8, 0, "user", "Anyone?", 0),
        (8, 1, "assistant", "", None),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 1_600])
def test_malformed_conversations_match_reference_for_any_block_size(
    spark, no_broadcasts, block_bytes
):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "", None]
    texts = [
        None,
        "",
        " \t\v",
        " ",
        "cut of",
        "é?\r\n",
        *(f"Line {i}." for i in range(12)),
    ]
    turn_numbers = [None, *range(-2, 12)]
    conversations = {
        conv_id: [
            (rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
            for _ in range(size)
        ]
        for conv_id, size in zip(
            [None, *range(60)], itertools.cycle([14, 1, 2, 3, 5, 8])
        )
    }
    data = [
        (conv_id, *row)
        for conv_id, turn_rows in conversations.items()
        for row in turn_rows
    ]
    blocks = repair_conversations(table(spark, data), block_bytes=block_bytes)
    expected = {
        conv_id: reference_summary(turn_rows)
        for conv_id, turn_rows in conversations.items()
    }
    assert rows(summarise_repairs(blocks)) == [
        (conv_id, *summary) for conv_id, (summary, _) in expected.items()
    ]
    assert rows(repaired_turns(blocks).drop("source_turn")) == [
        (conv_id, i, *turn)
        for conv_id, (_, turns) in expected.items()
        for i, turn in enumerate(turns)
    ]


def test_splits_large_conversation_of_mostly_duplicates_into_small_blocks(spark):
    turn_expr = "least(id, 1000)"
    turns = spark.range(30_000).selectExpr(
        "1L AS conv_id",
        f"{turn_expr} AS turn",
        f"if({turn_expr} % 2 = 0, 'user', 'assistant') AS role",
        f"{turn_expr} || '.' AS text",
    )
    blocks = repair_conversations(turns, block_bytes=250_000)
    assert blocks.agg(F.max(length("audit"))).first()[0] <= 500
    assert rows(summarise_repairs(blocks), "duplicate", "audit") == [
        (28_999, "K" * 1000 + "D" * 29_000)
    ]


def test_handles_long_text_and_empty_input_and_rejects_zero_cost(spark):
    data = [(1, 0, "user", "why " * 2_000_000 + "?"), (1, 1, "assistant", "So.")]
    assert (
        rows(
            repaired_turns(repair_conversations(table(spark, data))).drop("source_turn")
        )
        == data
    )
    assert summarise_repairs(repair_conversations(table(spark, []))).count() == 0
    with pytest.raises(ValueError, match="cost"):
        EditCostModel(insert=0)


def test_short_conversations_are_shuffled_once(spark, capsys):
    summarise_repairs(
        repair_conversations(
            table(spark, [(1, 0, "user", "Hi."), (2, 0, "user", "Ho.")])
        )
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
