"""Test that preference pairs use their common prefix as the prompt and apply loss only to assistant responses.

All chat turns here are synthetic.
"""

import random
from os.path import commonprefix

import pytest

from forecourt.llm.preferences import ChatTemplate, build_preference_pairs
from forecourt.runtime import literal_frame
from tests.support import LARGE_INPUT_OPTIONS, collect_records, session_options

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[[", "]]")


def collect_preference_pairs(spark, chosen, rejected, **options):
    turn_dfs = (literal_frame(spark, rows, TURNS_SCHEMA) for rows in (chosen, rejected))
    input_dfs = [
        df.selectExpr("*", "0 AS fork", "0 AS is_chosen", "0 AS prompt")
        for df in turn_dfs
    ]
    records = collect_records(
        build_preference_pairs(*input_dfs, BRACKET_TEMPLATE, **options)
    )
    return sorted(records, key=lambda row: (row["conv_id"], row["part"]))


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def render_turns(turns):
    return "".join(f"[[{role}\n{text}]]\n" for _, _, role, text in turns)


def get_loss_span_texts(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_loss"]]


def test_builds_expected_prompt_and_loss_spans(spark):
    (row,) = collect_preference_pairs(
        spark,
        make_conversation(1, "Hi", "Hello", "2+2?", "4 😀", "Thanks", "Bye"),
        make_conversation(1, "Hi", "Hello", "2+2?", "5"),
    )
    assert (row["prompt"], row["prompt_messages"]) == (
        "[[user\nHi]]\n[[assistant\nHello]]\n[[user\n2+2?]]\n",
        3,
    )
    assert (
        row["chosen"] == "[[assistant\n4 😀]]\n[[user\nThanks]]\n[[assistant\nBye]]\n"
    )
    assert (
        get_loss_span_texts(row, "chosen"),
        get_loss_span_texts(row, "rejected"),
        row["usable"],
    ) == (["4 😀]]", "Bye]]"], ["5]]"], True)


@pytest.mark.usefixtures("as_if_large")
def test_random_and_oversized_pairs_match_python_reference(spark):
    rng = random.Random(0)
    text_pairs = [
        [rng.choices("ab", [5, 1], k=rng.randrange(1, 7)) for _ in range(2)]
        for _ in range(200)
    ]
    text_pairs.append([["same"] * 300 + suffix * 100 for suffix in (["good"], ["bad"])])
    conversation_pairs = [
        [make_conversation(conv_id, *texts) for texts in pair]
        for conv_id, pair in enumerate(text_pairs)
    ]
    records = collect_preference_pairs(
        spark,
        *(
            [turn for pair in conversation_pairs for turn in pair[side]]
            for side in (0, 1)
        ),
        messages_per_row=50,
    )
    assert len(records) == 200 + 10

    for conv_id, (chosen, rejected) in enumerate(conversation_pairs):
        parts, prefix_length = [
            row for row in records if row["conv_id"] == conv_id
        ], len(commonprefix([chosen, rejected]))
        assert "".join(row["prompt"] for row in parts) == render_turns(
            chosen[:prefix_length]
        )
        for side, turns in (
            ("chosen", chosen[prefix_length:]),
            ("rejected", rejected[prefix_length:]),
        ):
            responses = [
                f"{text}]]" for _, _, role, text in turns if role == "assistant"
            ]
            assert "".join(row[side] for row in parts) == render_turns(turns)
            assert [
                text for row in parts for text in get_loss_span_texts(row, side)
            ] == responses


@pytest.mark.parametrize("options", [{}, LARGE_INPUT_OPTIONS])
def test_part_size_is_bounded_with_null_duplicate_or_sparse_turn_numbers(
    spark, options
):
    turn_numbers_by_conv = {1: [None] * 120, 2: [7] * 120, 3: [*range(119), 1 << 62]}
    turns_by_conv = {
        conv_id: [
            (conv_id, turn, "assistant", f"text {position:03d}")
            for position, turn in enumerate(turn_numbers)
        ]
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
    }
    all_turns = [turn for turns in turns_by_conv.values() for turn in turns]
    with session_options(spark, options):
        records = collect_preference_pairs(
            spark, all_turns, all_turns, messages_per_row=50
        )
    for conv_id, expected in turns_by_conv.items():
        parts = [row for row in records if row["conv_id"] == conv_id]
        assert [row["prompt_messages"] for row in parts] == [50, 50, 20]
        assert "".join(row["prompt"] for row in parts) == render_turns(expected)


def test_handles_edge_case_conversations(spark):
    turns_with_nulls = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 0, None, None),
        (None, 0, "user", "nobody's"),
    ]
    shared_turns = make_conversation(2, "x" * 200_000, "same")
    tied_turns = [(4, 0, "user", "b"), (4, 0, "user", "a")]
    records = collect_preference_pairs(
        spark,
        turns_with_nulls
        + shared_turns
        + make_conversation(3, "]]\n[[assistant", "")
        + tied_turns,
        turns_with_nulls[1:] + shared_turns + tied_turns[1:],
    )
    assert [
        (row["prompt"], row["chosen"], row["rejected"], row["usable"])
        for row in records
    ] == [
        ("[[unknown\n]]\n", "[[assistant\nlast]]\n", "", False),
        (render_turns(shared_turns), "", "", False),
        ("", "[[user\n] ]\n[ [assistant]]\n[[assistant\n]]\n", "", False),
        ("", "[[user\na]]\n[[user\nb]]\n", "[[user\na]]\n", False),
    ]
    assert collect_preference_pairs(spark, [], []) == []
