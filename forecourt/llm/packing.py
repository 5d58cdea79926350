"""Tokenizes examples and packs them into training sequences under multiple constraints.

A few thousand examples are enough for efficient packing, so each task packs its own partition, one bounded pool at
a time. Token ids are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count, islice
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.corpus import text_or_empty
from forecourt.llm.tokens import BatchTokenizer
from forecourt.llm.vector_bins import PackingLimits, Piece, fill_sequences
from forecourt.llm.words import chunk_by_size, release_memory

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset", "loss_tokens")
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)

_POOL_TOKENS, _POOL_EXAMPLES = 2 << 20, 2048
_SEQUENCE_BATCH_SIZE = 128

# Larger than the batch size of other operators, because bigger batches have a higher share of repeated words.
_ENCODE_BATCH_BYTES = 4 << 20


class _Example(NamedTuple):
    doc_id: int | None
    ids: np.ndarray
    loss_tokens: int


def pack_sequences(
    docs: DataFrame,
    limits: PackingLimits = PackingLimits(),
    *,
    prompt: str | None = None,
    tokenizer_file: str | None = None,
    eos_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences with ``sequence_id``, ``input_ids`` (little-endian 32-bit) and ``pieces``.

    Each example consists of the tokens of the optional ``prompt`` column, which are excluded from the loss, followed
    by the tokens of ``text`` and ``eos_id``, which are included. Every token belongs to exactly one piece. A piece
    records its ``start`` in the example and its ``offset`` in the sequence; its last ``loss_tokens`` tokens count
    towards the loss. A sequence is padded to the token limit unless its length is a power of two. Sequence ids are
    unique but not consecutive.

    Nulls are treated as empty strings, and an empty example contains only ``eos_id``. All rows are packed, including
    duplicates and rows with a null id. Other columns are ignored. The tokenizer defaults to ``byte_bpe_50k.json``
    in ``TOKENIZER_DIR``.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seq_ids = count(TaskContext.get().partitionId() << 32)
        for pool in _iter_example_pools(
            _tokenize_examples(batches, tokenizer_json.value, eos_id)
        ):
            packed = fill_sequences(
                [len(ex.ids) for ex in pool], [ex.loss_tokens for ex in pool], limits
            )
            sequences = (
                _build_sequence_row(next(seq_ids), pieces, pool, limits.tokens, pad_id)
                for pieces in packed
            )
            while rows := list(islice(sequences, _SEQUENCE_BATCH_SIZE)):
                yield pa.RecordBatch.from_pylist(rows, SEQUENCE_SCHEMA)
        release_memory()

    inputs = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty(prompt or F.lit("")),
        text_or_empty(),
    )
    # Sort so that a retried task produces the same sequences.
    sorted_inputs = inputs.toDF("doc_id", "prompt", "text").sortWithinPartitions(
        "doc_id", "prompt", "text"
    )
    return sorted_inputs.mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its token ``ids`` sliced from the sequence and their CRC-32 checksum."""
    ids = F.expr("substring(input_ids, 4 * offset + 1, 4 * length)")
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = sequences.selectExpr(
        "sequence_id", "input_ids", "inline(pieces)"
    ).withColumn("ids", ids)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def _tokenize_examples(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[_Example]:
    tokenizer, eos = None, np.uint32([eos_id])
    for batch in batches:
        tokenizer = tokenizer or BatchTokenizer(tokenizer_json)
        row_bytes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in ("prompt", "text")
        )
        for chunk in chunk_by_size(row_bytes, _ENCODE_BATCH_BYTES):
            encoded = (
                tokenizer.encode(batch[name][chunk]) for name in ("prompt", "text")
            )
            prompts, texts = (np.split(ids, offsets[1:-1]) for ids, offsets in encoded)
            for doc_id, prompt, text in zip(
                batch["doc_id"][chunk].to_pylist(), prompts, texts, strict=True
            ):
                yield _Example(
                    doc_id, np.concatenate([prompt, text, eos]), len(text) + 1
                )


def _iter_example_pools(examples: Iterator[_Example]) -> Iterator[list[_Example]]:
    pool, num_tokens = [], 0
    for example in examples:
        pool.append(example)
        num_tokens += len(example.ids)
        if num_tokens >= _POOL_TOKENS or len(pool) >= _POOL_EXAMPLES:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _build_sequence_row(
    seq_id: int, pieces: list[Piece], pool: list[_Example], max_len: int, pad_id: int
) -> dict[str, Any]:
    ids = np.full(max_len, pad_id, "<u4")
    piece_rows = []
    offset = 0
    for piece in pieces:
        example = pool[piece.example]
        ids[offset : offset + piece.length] = example.ids[
            piece.start : piece.start + piece.length
        ]
        piece_rows.append(
            (
                example.doc_id,
                piece.start,
                piece.length,
                len(example.ids),
                offset,
                piece.loss_tokens,
            )
        )
        offset += piece.length
    seq_len = offset if offset.bit_count() == 1 else max_len
    return {
        "sequence_id": seq_id,
        "input_ids": ids[:seq_len].tobytes(),
        "pieces": piece_rows,
    }
