"""Batch tokenization from a ``tokenizers`` definition file, encoding each distinct word only once."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from forecourt.llm.words import lengths_to_bounds, from_binary

# Split regex used by the byte-level pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 and up, in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Matches words of Latin, Greek and Cyrillic characters, whose categories are the same in all Unicode versions in use.
_PLAIN_WORD = r"^ [\t\n\r -~\x{C0}-\x{4FF}]*[!-~\x{C0}-\x{4FF}]$"
_MAX_PLAIN_BYTES = 256


class BatchTokenizer:
    """Batch tokenizer that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE never merges across word boundaries, so texts are split into words and eligible words take
    a fast path through ``tiktoken`` with the same vocabulary. This is about ten times faster overall.
    All other tokenizer types encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        self._fast = None
        if self._is_plain_byte_level():
            ranks = _byte_ranks(self._tokenizer.get_vocab(with_added_tokens=False))
            self._fast = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them. ``texts`` must not contain nulls."""
        words, word_offsets = (
            _split_at_word_ends(texts)
            if self._fast
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = words.dictionary_encode()
        is_plain = self._is_plain(dict_encoded.dictionary)
        unique_word_tokens = pa.concat_arrays(
            [
                self._encode_any(dict_encoded.dictionary.filter(~is_plain)),
                self._encode_plain(dict_encoded.dictionary.filter(is_plain)),
            ]
        )
        positions = (
            np.where(
                is_plain, np.sum(~is_plain) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        word_tokens = unique_word_tokens.take(
            positions[dict_encoded.indices.to_numpy()]
        )
        return (
            word_tokens.values.to_numpy(),
            word_tokens.offsets.to_numpy()[word_offsets],
        )

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(self._tokenizer.model, models.BPE)
            and self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in self._added
            )
        )

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        if not self._fast:
            return np.zeros(len(words), bool)
        is_short = pc.less_equal(pc.binary_length(words), _MAX_PLAIN_BYTES)
        is_plain = pc.and_(is_short, pc.match_substring_regex(words, _PLAIN_WORD))
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token.content))
        return is_plain.to_numpy(zero_copy_only=False)

    def _encode_any(self, words: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.large_list(pa.uint32()))

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode the concatenated words in one call, then recover word boundaries from token byte lengths."""
        if not len(words):
            return self._encode_any(words)
        data, bounds = from_binary(words)
        ids = self._fast.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds), ids
        )


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    codepoint_to_byte = dict(
        chain(zip(_VISIBLE_BYTES, _VISIBLE_BYTES), enumerate(remapped_bytes, 256))
    )
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }


def _split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a visible character. Return the words and each text's word offsets."""
    data, bounds = from_binary(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    is_boundary[bounds] = True
    byte_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(byte_offsets, bounds)
