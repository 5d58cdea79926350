"""NumPy and Arrow helpers for vectorized text processing in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text that a task processes at a time, independent of Spark's batch size.
CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size, excluding the last row, is less than ``target_size``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(sizes)]
    ):
        yield slice(int(start), int(stop))


def text_chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that group whole texts into chunks of roughly ``target_bytes``."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def release_memory() -> None:
    """Release unused memory to the OS. Spark's long-lived Python processes would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = word_lists.flatten().dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy()
    bounds = lengths_to_bounds(pc.list_value_length(word_lists).to_numpy())
    empty_id = pc.index(dict_encoded.dictionary, "").as_py()
    if empty_id < 0:
        return Words(dict_encoded.dictionary, word_ids, bounds)
    bounds -= np.searchsorted(np.flatnonzero(word_ids == empty_id), bounds)
    word_ids = word_ids[word_ids != empty_id]
    return Words(
        dict_encoded.dictionary.filter(pc.not_equal(dict_encoded.dictionary, "")),
        word_ids - (word_ids > empty_id),
        bounds,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` into one binary value, so Spark can move it without per-element processing."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat values and offsets. The array must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
