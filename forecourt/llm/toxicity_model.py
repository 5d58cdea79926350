"""The toxicity network: what it reads, how it scores overlapping windows and how it learns from document labels.

Each word enters as its own embedding beside the pooled embeddings of its character n-grams, so unseen spellings
and compounds are still understood. A document is as toxic as its most toxic window. Training follows that rule:
it learns from the worst window of each toxic document, and from the worst and some other windows of clean ones.
"""

from __future__ import annotations

import io
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.minmax import build_shingle_sets
from forecourt.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    initial_weights,
    sigmoid,
)
from forecourt.llm.words import (
    Words,
    lengths_to_bounds,
    chunk_by_size,
    from_binary,
    segment_ids,
    concat_ranges,
    split_words,
    text_chunks,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

# Lengths of character n-grams in UTF-8 bytes, counting a space on either side of the word. At most 8.
GRAM_BYTES = (6, 8)

_GRAM_WEIGHT = 0.5
_EMBEDDING_RATE = 0.02
_WEAK_EVIDENCE, _CLEAR_EVIDENCE = 0.02, 0.6
_NO_EVIDENCE_TARGET = 0.3

_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…–—"
_WINDOW_BATCH_SIZE = 512
_WORD_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Sizes of the network and of its training run.

    The network is fitted on at most ``documents_per_class`` whole documents and ``bytes_per_class`` of text for
    each label. It has embeddings for the ``telling_inputs`` words, and as many n-grams, that best mark toxic
    documents, and for the ``common_inputs`` most frequent ones. Windows are chosen anew in each of the ``epochs``.
    A share of ``word_dropout`` of the words is shown by its characters alone, so that those are learnt too.
    """

    documents_per_class: int = 2000
    bytes_per_class: int = 8 << 20
    telling_inputs: int = 4096
    common_inputs: int = 256
    embedding_size: int = 4
    hidden_size: int = 8
    epochs: int = 3
    steps_per_epoch: int = 100
    batch_size: int = 64
    learning_rate: float = 0.02
    word_dropout: float = 0.1
    seed: int = 0


class _Ngrams(NamedTuple):
    """The n-grams of a vocabulary. Word ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray


class _Windows:
    """All windows of some texts. Word number ``len(vocabulary)`` pads those of short texts."""

    def __init__(self, words: Words) -> None:
        overhang = np.maximum(np.diff(words.bounds) - WINDOW_WORDS, 0)
        self.bounds = lengths_to_bounds(-(-overhang // WINDOW_STRIDE) + 1)
        self.texts = segment_ids(self.bounds)
        within = (np.arange(len(self.texts)) - self.bounds[self.texts]) * WINDOW_STRIDE
        self._starts = words.bounds[self.texts] + np.minimum(
            within, overhang[self.texts]
        )
        self._ends = words.bounds[self.texts + 1]
        self._codes = np.append(words.codes, np.int32(len(words.vocabulary)))

    def codes(self, chosen: np.ndarray | slice) -> np.ndarray:
        """Word numbers, one row per step and one column per chosen window."""
        at = self._starts[chosen] + np.arange(WINDOW_WORDS)[:, None]
        return self._codes[np.where(at < self._ends[chosen], at, -1)]

    def blocks(self) -> list[slice]:
        """All windows, in blocks that stay within the processor's cache."""
        return [
            slice(start, start + _WINDOW_BATCH_SIZE)
            for start in range(0, len(self.texts), _WINDOW_BATCH_SIZE)
        ]

    def worst(self, values: np.ndarray) -> np.ndarray:
        """For each text, its window with the highest value."""
        return np.lexsort((values, self.texts))[self.bounds[1:] - 1]


@dataclass(frozen=True)
class ToxicityModel:
    """The ``words`` and ``grams`` that have embeddings, and all weights. Other words share the last embedding."""

    words: list[str]
    grams: np.ndarray
    weights: Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability that its most toxic window is toxic. An empty text is one blank window."""
        words = _read(texts)
        windows = _Windows(words)
        logits = _window_logits(
            self.weights, _embed(self.weights, *self.inputs(words)), windows
        )
        return sigmoid(
            np.maximum.reduceat(logits, windows.bounds[:-1]).astype(np.float64)
        )

    def inputs(self, words: Words) -> tuple[np.ndarray, _Ngrams]:
        """For each word of a vocabulary and for padding, the rows of its word and n-gram embeddings."""
        known = pa.array(self.words, words.vocabulary.type)
        word_rows = (
            pc.index_in(words.vocabulary, known).fill_null(len(known)).to_numpy()
        )
        grams = _extract_ngrams(words.vocabulary)
        gram_rows = (
            pc.index_in(grams.values, pa.array(self.grams)).fill_null(-1).to_numpy()
        )
        found = np.flatnonzero(gram_rows >= 0)
        bounds = np.append(np.searchsorted(found, grams.bounds), len(found))
        return np.append(word_rows, len(known)), _Ngrams(gram_rows[found], bounds)

    def to_bytes(self) -> bytes:
        """The model as an ``.npz`` archive."""
        archive = io.BytesIO()
        words = " ".join([*self.words, ""]).encode()
        np.savez(
            archive,
            words=np.frombuffer(words, np.uint8),
            grams=self.grams,
            **self.weights,
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> ToxicityModel:
        """The model that ``to_bytes`` stored."""
        arrays = dict(np.load(io.BytesIO(archive)))
        return cls(
            arrays.pop("words").tobytes().decode().split(" ")[:-1],
            arrays.pop("grams"),
            arrays,
        )


def train(
    texts: pa.Array, toxic: np.ndarray, training: TrainingConfig
) -> ToxicityModel:
    """Fit the network to labelled texts. Without examples of both labels, it calls nothing toxic."""
    random = np.random.default_rng(training.seed)
    distinct = _deduplicate_texts(texts, toxic)
    words = _read(texts.take(distinct))
    toxic = toxic[distinct]
    model = _init_model(words, toxic, training, random)
    weights = model.weights
    if toxic.all() or not toxic.any():
        weights["output"][:], weights["output_bias"][:] = 0, -10
        return model

    windows, (word_rows, grams) = _Windows(words), model.inputs(words)
    evidence = _embed(weights, word_rows, grams)[:, :: training.embedding_size].sum(
        axis=1
    )
    suspicion = np.concatenate(
        [evidence[windows.codes(block)].max(axis=0) for block in windows.blocks()]
    )
    # Where nothing stands out in a toxic document, a full target would teach the network to blame innocent words.
    explained = toxic & (suspicion[windows.worst(suspicion)] >= _CLEAR_EVIDENCE)
    targets = np.where(
        explained | (not explained.any()), toxic, _NO_EVIDENCE_TARGET * toxic
    ).astype(np.float32)
    optimiser = Adam(training.learning_rate)
    quarter = max(training.batch_size // 4, 1)
    for epoch in range(training.epochs):
        if epoch:
            suspicion = _window_logits(
                weights, _embed(weights, word_rows, grams), windows
            )
        worst = windows.worst(suspicion)
        hardest = worst[~toxic][
            np.argsort(-suspicion[worst[~toxic]])[: max(np.sum(~toxic) // 8, 1)]
        ]
        pools = (
            worst[toxic],
            hardest,
            worst[~toxic],
            np.flatnonzero(~toxic[windows.texts]),
        )
        for _ in range(training.steps_per_epoch):
            chosen = np.concatenate([random.choice(pool, quarter) for pool in pools])
            codes = windows.codes(chosen).ravel()
            shown = np.where(
                random.random(len(codes)) < training.word_dropout,
                len(model.words),
                word_rows[codes],
            )
            _train_step(
                weights,
                optimiser,
                shown,
                _take_ngrams(grams, codes),
                targets[windows.texts[chosen]],
            )
    return model


def _train_step(
    weights: Weights,
    optimiser: Adam,
    word_rows: np.ndarray,
    grams: _Ngrams,
    targets: np.ndarray,
) -> None:
    """One step on the logistic loss of a batch of windows."""
    run = forward(
        weights,
        _embed(weights, word_rows, grams).reshape(WINDOW_WORDS, len(targets), -1),
        training=True,
    )
    gradients, d_inputs = backward(
        weights, run, (sigmoid(run.logits) - targets) / len(targets)
    )
    optimiser.step(weights, gradients)
    # Embeddings take plain gradient steps. Adaptive ones would move a word seen once as far as a common one.
    d_words, d_grams = np.hsplit(
        _EMBEDDING_RATE * d_inputs.reshape(len(word_rows), -1), 2
    )
    np.subtract.at(weights["word_embedding"], word_rows, d_words)
    np.subtract.at(
        weights["gram_embedding"],
        grams.values,
        _GRAM_WEIGHT * d_grams[segment_ids(grams.bounds)],
    )


def _read(texts: pa.Array) -> Words:
    words = split_words(texts)
    return words._replace(
        vocabulary=pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    )


def _extract_ngrams(vocabulary: pa.Array) -> _Ngrams:
    """The n-grams of each word, each as one number. Those that run past the word's end are filled with spaces."""
    longest = max(GRAM_BYTES)
    ending = " " * (1 + longest - min(GRAM_BYTES))
    data, bounds = from_binary(
        pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), ending, "")
    )
    counts = np.maximum(np.diff(bounds) - longest + 1, 0)
    at_every_byte = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in GRAM_BYTES], np.uint64)
    return _Ngrams(
        (at_every_byte[concat_ranges(bounds[:-1], counts), None] & masks).ravel(),
        lengths_to_bounds(counts) * len(masks),
    )


def _index_ngrams(grams: _Ngrams) -> tuple[np.ndarray, _Ngrams]:
    """The distinct n-grams, and each word's as positions among them."""
    coded = pa.array(grams.values).dictionary_encode()
    return coded.dictionary.to_numpy(), _Ngrams(coded.indices.to_numpy(), grams.bounds)


def _take_ngrams(grams: _Ngrams, codes: np.ndarray) -> _Ngrams:
    counts = grams.bounds[codes + 1] - grams.bounds[codes]
    return _Ngrams(
        grams.values[concat_ranges(grams.bounds[codes], counts)],
        lengths_to_bounds(counts),
    )


def _embed(weights: Weights, word_rows: np.ndarray, grams: _Ngrams) -> np.ndarray:
    words = segment_ids(grams.bounds)
    pooled = [
        np.bincount(words, column[grams.values], len(word_rows))
        for column in weights["gram_embedding"].T
    ]
    return np.hstack(
        [weights["word_embedding"][word_rows], _GRAM_WEIGHT * np.column_stack(pooled)],
        dtype=np.float32,
    )


def _window_logits(
    weights: Weights, vectors: np.ndarray, windows: _Windows
) -> np.ndarray:
    inputs = (vectors.take(windows.codes(block), axis=0) for block in windows.blocks())
    return np.concatenate([forward(weights, block).logits for block in inputs])


def _init_model(
    words: Words,
    toxic: np.ndarray,
    training: TrainingConfig,
    random: np.random.Generator,
) -> ToxicityModel:
    """Choose the inputs. The first value of each embedding starts as the evidence that it marks toxic documents."""

    def embedded(counts: np.ndarray, spare_rows: int) -> tuple[np.ndarray, np.ndarray]:
        evidence = _toxicity_evidence(*counts)
        telling = np.argsort(-evidence, kind="stable")[
            : min(training.telling_inputs, np.count_nonzero(evidence))
        ]
        chosen = np.union1d(
            telling,
            np.argsort(-counts.sum(axis=0), kind="stable")[: training.common_inputs],
        )
        table = random.normal(
            0, 0.01, (len(chosen) + spare_rows, training.embedding_size)
        ).astype(np.float32)
        table[: len(chosen), 0] = evidence[chosen]
        return chosen, table

    spellings = words.vocabulary.dictionary_encode()
    gram_keys, grams = _index_ngrams(_extract_ngrams(spellings.dictionary))
    word_counts = np.zeros((2, len(spellings.dictionary)))
    gram_counts = np.zeros((2, len(gram_keys)))
    for rows in chunk_by_size(np.diff(words.bounds), _WORD_BATCH_SIZE):
        bounds = words.bounds[rows.start : rows.stop + 1]
        texts = segment_ids(bounds)
        codes = spellings.indices.to_numpy()[words.codes[bounds[0] : bounds[-1]]]
        inside = _take_ngrams(grams, codes)
        word_counts += _document_counts(codes, texts, toxic[rows], word_counts.shape[1])
        gram_counts += _document_counts(
            inside.values,
            texts[segment_ids(inside.bounds)],
            toxic[rows],
            len(gram_keys),
        )

    (chosen_words, word_table), (chosen_grams, gram_table) = embedded(
        word_counts, 1
    ), embedded(gram_counts, 0)
    weights = initial_weights(random, 2 * training.embedding_size, training.hidden_size)
    weights |= {"word_embedding": word_table, "gram_embedding": gram_table}
    return ToxicityModel(
        spellings.dictionary.take(chosen_words).to_pylist(),
        gram_keys[chosen_grams],
        weights,
    )


def _document_counts(
    inputs: np.ndarray, texts: np.ndarray, toxic: np.ndarray, size: int
) -> np.ndarray:
    """In how many clean texts, and in how many toxic ones, each input occurs."""
    pairs = np.sort(inputs.astype(np.int64) * len(toxic) + texts)
    inputs, texts = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(toxic))
    return np.bincount(inputs + size * toxic[texts], minlength=2 * size).reshape(
        2, size
    )


def _deduplicate_texts(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """One text per label and smallest shingle. Every rare word of a much-copied text would otherwise look telling."""
    smallest = [np.empty(0, np.uint64)]
    for rows in text_chunks(texts):
        values, bounds = build_shingle_sets(texts[rows], 3)
        smallest.append(
            np.append(values, np.uint64(0))[bounds[:-1]] * (np.diff(bounds) > 0)
        )
    return np.sort(np.unique(np.concatenate(smallest) ^ toxic, return_index=True)[1])


def _toxicity_evidence(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """From 0 to 1, how far beyond chance an input's documents are toxic, times the belief that this is no accident.

    The belief weighs the likelihood ratio against the number of inputs that were seen at least as often.
    """
    seen = clean + toxic
    chance = (toxic.sum() + 1) / (seen.sum() + 2)
    rate = (toxic + 0.1) / (seen + 0.2)
    log_ratio = toxic * np.log(rate / chance) + clean * np.log(
        (1 - rate) / (1 - chance)
    )
    rivals = len(seen) - np.searchsorted(np.sort(seen), seen)
    evidence = np.maximum((rate - chance) / (1 - chance), 0) ** 2 * sigmoid(
        log_ratio - np.log(rivals)
    )
    return evidence * (evidence >= _WEAK_EVIDENCE)
