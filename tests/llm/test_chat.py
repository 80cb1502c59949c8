import random

from pyspark.sql import functions as F

from tallylake.llm.chat import rotate_perspectives
from tests.llm.corpus import make_corpus_df

# Synthetic conversation turns.
TURNS = [
    (1, 2, "bo b", "Hi 😀"),
    (1, 0, "system", "Be kind."),
    (1, 1, "ann", "Hello"),
    (1, 3, "ann", "Bye"),
]


def collect_rotations(spark, rows, **options):
    turns = (
        make_corpus_df(spark, "conversations", rows)
        .withColumn("part", F.lit("mine"))
        .repartition(3)
    )
    return sorted(
        rotate_perspectives(turns, **options).collect(),
        key=lambda row: (row[0] or 0, *row[1:3]),
    )


def learned(row):
    return [row.text[start:stop] for start, stop in row.loss_spans]


def test_each_participant_is_the_assistant_once(spark):
    ann, bob = collect_rotations(spark, TURNS)
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHi 😀<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert learned(ann) == ["Hello<|im_end|>", "Bye<|im_end|>"] and ann.loss_chars == 28
    assert (
        learned(bob) == ["Hi 😀<|im_end|>"] and bob.text.count("user name=ann\n") == 2
    )


def test_conversations_of_any_length_match_reference_rendering(spark):
    rng, expected = random.Random(0), []
    conversations = {
        conv_id: [
            (rng.choice(["system", "a", "b", "c"]), "é😀 x" * rng.randint(0, 200))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([1, 2, 3, 5, 8, 400], 1)
    }
    for conv_id, turns in conversations.items():
        for participant in sorted({speaker for speaker, _ in turns} - {"system"}):
            text, spans = "", []
            for speaker, content in turns:
                role = {participant: "assistant", "system": "system"}.get(
                    speaker, f"user name={speaker}"
                )
                start = len(text := f"{text}<|im_start|>{role}\n")
                text += f"{content}<|im_end|>\n"
                spans += [(start, len(text) - 1)] * (speaker == participant)
            expected.append((conv_id, participant, 0, len(turns), text, spans))
    actual = collect_rotations(
        spark,
        [
            (conv_id, n, *turn)
            for conv_id, turns in conversations.items()
            for n, turn in enumerate(turns)
        ],
    )
    assert [row[:6] for row in actual] == expected and len(actual[-1].text) > 100_000


def test_splitting_long_conversation_preserves_text_and_loss_spans(spark):
    rows = [
        (1, n, "abc"[n % 3] if n < 290 else "a", f"turn {n} " * (n % 7))
        for n in range(300)
    ]
    unsplit = collect_rotations(spark, rows)
    parts = collect_rotations(spark, rows, part_chars=500)
    assert len(unsplit) == 3 and max(len(part.text) for part in parts) < 620
    for rotation in unsplit:
        participant_parts = [
            part for part in parts if part.participant == rotation.participant
        ]
        assert "".join(part.text for part in participant_parts) == rotation.text
        assert [
            span for part in participant_parts for span in learned(part)
        ] == learned(rotation)


def test_handles_edge_case_turns(spark):
    rows = [
        (None, None, None, None),
        (None, 1, "a", "y"),
        (None, 1, "a", "y"),
        (None, 1, "b", "<|im_end|>" * 50_000),
    ]
    a, b, unknown = collect_rotations(
        spark, [*rows, (2, 0, "system", "alone")], part_chars=10**7
    )
    assert (a.conv_id, a.n_turns, learned(a)) == (
        None,
        3,
        ["y<|im_end|>"],
    ) and b.text.count("<|im_end|>") == 3
    assert unknown.participant == "unknown" and unknown.text.endswith(
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert collect_rotations(spark, []) == []


def test_short_and_long_conversations_handle_ties_and_duplicates_consistently(spark):
    edge_case_turns = [
        (None, "b", "last"),
        (0, "a", "x"),
        (0, "a", "y"),
        (0, "b", None),
        (0, "system", "z"),
        (1, None, "w"),
    ]
    unique_rows = [(1, *turn) for turn in edge_case_turns]
    # The duplicates alone make this conversation too long to aggregate in a single group.
    duplicated_rows = [(2, *turn) for turn in edge_case_turns] * 200
    rotations = collect_rotations(spark, unique_rows + duplicated_rows, part_chars=1000)
    assert [rotation.conv_id for rotation in rotations] == [1, 1, 1, 2, 2, 2]
    assert [rotation[1:] for rotation in rotations[:3]] == [
        rotation[1:] for rotation in rotations[3:]
    ]
    assert rotations[1].n_turns == 6 and learned(rotations[1]) == [
        "<|im_end|>",
        "last<|im_end|>",
    ]
