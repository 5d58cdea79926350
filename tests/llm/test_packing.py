"""Test that sequence packing includes every token exactly once, respects all limits and adds little padding."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.jobs import packed_documents
from forecourt.llm.packing import (
    DEFAULT_TOKENIZER,
    pack_sequences,
    explode_sequence_pieces,
)
from forecourt.llm.tokens import BatchTokenizer
from forecourt.llm.vector_bins import PackingLimits, fill_sequences
from forecourt.runtime import literal_frame
from tests.llm.support import (
    column_by_id,
    make_documents,
    edge_case_documents,
    random_text,
)
from tests.support import collect_records, sample_tables_path, sorted_tuples

FRAGMENTS = [
    *" \n\t\xa0\x85\x1c",
    "  ",
    "'s",
    "'",
    "the",
    "é",
    "Жук",
    "日本",
    "😀",
    "42",
    "!",
    "<|endoftext|>",
]


def tokenizer_pair(filename):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        BatchTokenizer(tokenizer_json),
        lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
    )


@pytest.fixture(scope="module")
def byte_level():
    return tokenizer_pair(DEFAULT_TOKENIZER)


def assert_same_ids(tokenizers, texts):
    batch_tokenizer, reference_encode = tokenizers
    ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_encode(text) for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_batch_token_ids_match_reference_tokenizer(byte_level, texts):
    assert_same_ids(byte_level, texts)


def test_all_fast_path_characters_match_reference_tokenizer(byte_level):
    assert_same_ids(
        byte_level,
        [f"x a{char}b 1{char}2 !{char}? {char}" for char in map(chr, range(0x800))],
    )


def test_other_tokenizer_types_encode_unsplit_texts():
    assert_same_ids(
        tokenizer_pair("word_bpe_49k.json"), ["Hello  there, World", "", "é\n"]
    )


def test_sample_corpus_is_fully_packed_with_little_padding(spark, byte_level):
    source_dir = sample_tables_path("sf0.01")
    expected = {
        doc_id: [*byte_level[1](text), 1]
        for doc_id, text in column_by_id(source_dir, "documents", "text").items()
    }
    pieces = collect_records(packed_documents(spark, source_dir))
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row["start"]):
        ids, start = expected[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            tokens_per_doc[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[start : start + piece["length"]], "<u4")
        )
        tokens_per_doc[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda row: row["offset"]):
        assert piece["offset"] == tokens_per_sequence[piece["sequence_id"]]
        tokens_per_sequence[piece["sequence_id"]] += piece["length"]
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(tokens_per_sequence.values()) <= 2048 and sum(
        tokens_per_sequence.values()
    ) > 0.995 * 2048 * len(tokens_per_sequence)


def test_instruction_examples_are_packed_unsplit_within_all_limits(spark, byte_level):
    rng = random.Random(0)
    limits = PackingLimits(tokens=300, segments=4, loss_tokens=120)
    rows = [
        (n, random_text(n, rng.randrange(60)), random_text(-n, rng.randrange(30)))
        for n in range(300)
    ]
    examples = literal_frame(
        spark, rows, "doc_id long, question string, text string"
    ).coalesce(1)
    packed_doc_ids = []
    for sequence in collect_records(
        pack_sequences(examples, limits, prompt="question", pad_id=7)
    ):
        ids = np.frombuffer(sequence["input_ids"], "<u4").tolist()
        expected_ids = []
        for piece in sequence["pieces"]:
            question, answer = map(byte_level[1], rows[piece["doc_id"]][1:])
            assert piece["loss_tokens"] == len(answer) + 1
            expected_ids += [*question, *answer, 1]
            packed_doc_ids.append(piece["doc_id"])
        assert ids == expected_ids + [7] * (
            0 if len(expected_ids).bit_count() == 1 else 300 - len(expected_ids)
        )
        assert (
            len(sequence["pieces"]) <= 4
            and sum(piece["loss_tokens"] for piece in sequence["pieces"]) <= 120
        )
    assert sorted(packed_doc_ids) == list(range(300))


def test_dot_product_heuristic_pairs_complementary_examples():
    sequences = fill_sequences(
        [50] * 4, [45, 45, 5, 5], PackingLimits(tokens=100, loss_tokens=50)
    )
    assert [[piece.example for piece in pieces] for pieces in sequences] == [
        [0, 2],
        [1, 3],
    ]


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), max_size=20),
    st.builds(
        PackingLimits,
        st.integers(1, 30),
        st.integers(1, 5),
        st.integers(1, 30),
        st.none() | st.integers(0, 5),
    ),
)
def test_every_token_is_packed_once_within_arbitrary_limits(examples, limits):
    packed_tokens = []
    for pieces in fill_sequences(
        [sum(lengths) for lengths in examples], [loss for _, loss in examples], limits
    ):
        tokens = [
            (piece.example, position)
            for piece in pieces
            for position in range(piece.start, piece.start + piece.length)
        ]
        num_loss_tokens = sum(
            position >= examples[example][0] for example, position in tokens
        )
        assert 0 < len(pieces) <= limits.segments and len(tokens) <= limits.tokens
        assert (
            sum(piece.loss_tokens for piece in pieces)
            == num_loss_tokens
            <= limits.loss_tokens
        )
        packed_tokens += tokens
    assert sorted(packed_tokens) == [
        (example, position)
        for example, lengths in enumerate(examples)
        for position in range(sum(lengths))
    ]


def test_handles_edge_case_rows_and_empty_table(spark, byte_level):
    expected = defaultdict(int)
    for doc_id, text in edge_case_documents():
        expected[doc_id] += len(byte_level[1](text)) + 1
    pieces = explode_sequence_pieces(
        pack_sequences(make_documents(spark, edge_case_documents()))
    )
    assert dict(sorted_tuples(pieces.groupBy("doc_id").sum("length"))) == expected
    assert sorted_tuples(pack_sequences(make_documents(spark, []))) == []


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, random_text(n % 9, 100 * (n % 9))) for n in range(60)]
    forward, backward = (
        pack_sequences(make_documents(spark, ordered_rows).coalesce(1))
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_records(forward) == collect_records(backward)
