"""Test conversation repair against a brute-force reference. All turns are synthetic."""

import hashlib
import itertools
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from tallylake.llm import edit_search
from tallylake.llm.dialogue_repair import repair_conversations, summarize_repairs
from tests.llm.corpus import make_corpus_df


def find_faults(turns):
    for i, (role, text) in enumerate(turns):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        yield (
            "b"
            if not stripped
            else (
                "d"
                if (role, text) in turns[:i]
                else "-" if stripped[-1] in ".!?" else "t"
            )
        )


def brute_force_repair(turns, faults):
    """Return the minimum-cost repair by trying every edit at each position; legal next roles depend only on the previous role, if any."""

    @cache
    def repair_suffix(i, prev_role, n_inserted):
        candidates = [(0, "", ())] if i == len(turns) and prev_role in ("", "a") else []
        edits = [
            (3, "I", (role, ""), 0) for role in ("user", "assistant") if n_inserted < 4
        ]
        if i < len(turns):
            edits.append((4, "D", None, 1))
            if faults[i] in "-t":
                truncation_cost = 3 * (faults[i] == "t")
                edits.append((truncation_cost, "K", turns[i], 1))
                edits += [
                    (3 + truncation_cost, "R", (role, turns[i][1]), 1)
                    for role in ("user", "assistant")
                ]
        for cost, op_code, turn, consumed in edits:
            next_role = turn[0][:1] if turn else prev_role
            if not turn or (prev_role, next_role) in {
                ("", "s"),
                ("", "u"),
                ("s", "u"),
                ("u", "a"),
                ("a", "u"),
            }:
                if suffix := repair_suffix(
                    i + consumed, next_role, 0 if consumed else n_inserted + 1
                ):
                    candidates.append(
                        (
                            cost + suffix[0],
                            op_code + suffix[1],
                            (turn, *suffix[2]) if turn else suffix[2],
                        )
                    )
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def expected_summary(rows):
    filled_rows = [
        (turn, *(" " if value is None else value for value in fields))
        for turn, *fields in rows
    ]
    turns = [
        row[1:]
        for row in sorted(filled_rows, key=lambda row: (row[0] is not None, row))
    ]
    faults = "".join(find_faults(turns))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, repaired = brute_force_repair(turns, faults)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au")
        for a, b in itertools.pairwise(turns)
    )
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return gaps, *map(faults.count, "bdt"), illegal_transitions, cost, audit, digest


def generate_noisy_conversation(conv_id, length):
    rng = random.Random(str(conv_id))
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "",
        None,
        "User",
        "agent",
        "😀",
    ]
    texts = [None, "", " \t", "Again.", "Cut off", "Really? \n", "Ünï!", "No. "]
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Line {n}."] * 10]),
        )
        for n in range(length)
    ]


def test_search_is_optimal_and_lower_bound_is_admissible():
    turn_types = list(itertools.product("sua?", "-bt"))
    for turns in itertools.chain(
        *(itertools.product(turn_types, repeat=length) for length in range(4))
    ):
        steps = [
            *itertools.starmap(edit_search.turn_step, turns),
            edit_search.FINAL_STEP,
        ]
        actual = edit_search.find_min_cost_path(
            steps, edit_search.START, edit_search.DONE
        )
        assert actual == brute_force_repair(turns, [fault for _, fault in turns])[:2]
        assert edit_search.suffix_lower_bounds(steps)[0] <= actual[0]


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be kind."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "user", "Hello."),
        (5, "user", "So"),
    ]
    (actual,) = repair_conversations(
        make_corpus_df(spark, "conversations", [(7, *turn) for turn in turns])
    ).collect()
    assert (
        actual.audit,
        actual.cost,
        actual.gaps,
        actual.duplicate,
        actual.truncated,
    ) == ("KKDRD", 11, 2, 1, 1)
    assert list(map(tuple, actual.turns)) == [
        ("system", "Be kind."),
        ("user", "Hi!"),
        ("assistant", "Hello."),
    ]


@pytest.mark.parametrize("part_turns", [4, 1000])
def test_repairs_match_brute_force_regardless_of_part_size(spark, part_turns):
    lengths = {conv_id: 1 + conv_id % 12 for conv_id in range(200)} | {
        None: 9,
        500: 150,
        501: 64,
    }
    conversations = {
        conv_id: generate_noisy_conversation(conv_id, length)
        for conv_id, length in lengths.items()
    }
    conversations |= {
        502: [(502, 1, "user", "Same.")] * 40,
        503: [(503, 0, "user", "long " * 300_000)],
    }
    turns_df = make_corpus_df(
        spark, "conversations", sum(conversations.values(), [])
    ).repartition(3)
    conflicting_df = turns_df.withColumns(
        {name: F.lit("x") for name in ("part", "count", "seen", "turns", "cost")}
    )
    parts_df = repair_conversations(conflicting_df, part_turns)
    actual = {row[0]: tuple(row[1:]) for row in summarize_repairs(parts_df).collect()}
    assert actual == {
        conv_id: expected_summary([row[1:] for row in rows])
        for conv_id, rows in conversations.items()
    }
    assert parts_df.filter("conv_id = 500").count() == -(-150 // part_turns)


def test_empty_input_returns_no_rows(spark):
    assert summarize_repairs(
        repair_conversations(make_corpus_df(spark, "conversations", []))
    ).isEmpty()
