"""Extracts a fixed-size vector of ratio and length features per text, for any whitespace-delimited language."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.words import Words, from_binary, splitmix64, segment_ids, split_words

# Each class yields one feature, based on the fraction of a text's bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    **{f"mark {char}": char.encode() for char in string.punctuation},
}

WORD_FEATURES = (
    "log_words",
    "few_words",
    "word_length",
    "short_words",
    "long_words",
    "words_without_letters",
    "same_as_last_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_runs_of_four",
)

FEATURES = (*BYTE_CLASSES, *WORD_FEATURES)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with values from 0 to about 1. ``texts`` must not contain nulls."""
    return np.hstack([_byte_class_features(texts), _word_features(split_words(texts))])


def _byte_class_features(texts: pa.Array) -> np.ndarray:
    """Return the square root of each byte class's fraction, so letters do not dominate rare punctuation."""
    data, offsets = from_binary(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in pairwise(offsets)
        ]
    )
    class_counts = np.column_stack(
        [byte_counts[:, list(members)].sum(axis=1) for members in BYTE_CLASSES.values()]
    )
    return np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)[:, None])


def _word_features(words: Words) -> np.ndarray:
    word_counts = np.diff(words.bounds)
    text_ids = segment_ids(words.bounds)
    positions = np.arange(len(text_ids)) - words.bounds[text_ids]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(word_counts)) / np.maximum(
            word_counts, 1
        )

    def lag(values: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(values, offset) * (positions >= offset)

    def duplicate_fraction(hashes: np.ndarray) -> np.ndarray:
        sorted_hashes = hashes.copy()
        for start, stop in pairwise(words.bounds):
            sorted_hashes[start:stop].sort()
        return mean_per_text(sorted_hashes == lag(sorted_hashes, 1))

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    unigram_hashes = splitmix64(words.codes.astype(np.uint64) + 1)
    bigram_hashes = splitmix64(unigram_hashes) + lag(unigram_hashes, 1)
    return np.column_stack(
        [
            np.log1p(word_counts) / 10,
            1 / np.sqrt(1 + word_counts),
            np.log1p(mean_per_text(word_lengths)) / 3,
            mean_per_text(word_lengths <= 3),
            mean_per_text(word_lengths > 20),
            mean_per_text(~has_letter),
            mean_per_text(unigram_hashes == lag(unigram_hashes, 1)),
            duplicate_fraction(unigram_hashes),
            duplicate_fraction(bigram_hashes),
            duplicate_fraction(splitmix64(bigram_hashes) + lag(bigram_hashes, 2)),
        ]
    )
