"""Corpus-scale training and scoring of a hidden Markov language model.

Tokens are ASCII-lowercased words, plus one end token per text. Latent states emit symbols: each frequent word has a
dedicated symbol, and other words are hashed to shared symbols by their first and last letters. Within a symbol, a
word's probability is derived from its exact count. The part of the model sent to tasks therefore has a fixed size,
while the full vocabulary stays in a table that grows with the corpus and is never pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import text_or_empty
from forecourt.llm.hidden_markov import (
    HmmParameters,
    expected_counts,
    log10_likelihoods,
)
from forecourt.llm.words import (
    Words,
    from_binary,
    splitmix64,
    segment_ids,
    split_words,
    text_chunks,
    to_binary,
)
from forecourt.operators.skew import salted_join
from forecourt.runtime import materialize_as_table

# Words are never empty, so this cannot collide with one.
END_TOKEN = ""

# Additive smoothing: added to the count of every known word, and used as the count of an unknown word.
SMOOTHING = 0.5

_MAX_CACHED_WORD_BYTES = 64
_TEXT_BATCH_BYTES = 6 << 20
_SYMBOL_BATCH_BYTES = 3 << 19


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model dimensions and the number of Baum-Welch ``iterations`` over all training texts.

    Counts of the ``held_words`` most frequent words are broadcast and the rest are looked up with a join, so that
    setting affects performance but not results.
    """

    states: int = 8
    word_symbols: int = 4096
    shared_symbols: int = 2048
    iterations: int = 5
    held_words: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.states, self.word_symbols, self.shared_symbols) < 1
            or self.held_words < self.word_symbols
        ):
            raise ValueError(
                "states and symbols must be positive, and held_words at least word_symbols"
            )
        if self.word_symbols + self.shared_symbols > 1 << 16:
            raise ValueError("symbols are stored in 16 bits")


@dataclass(frozen=True)
class Vocabulary:
    """Training word ``counts``, the top words sorted by frequency (``held``), and per-symbol token and word totals."""

    shape: LanguageModelConfig
    counts: DataFrame
    held: pa.Table
    symbol_tokens: np.ndarray
    symbol_words: np.ndarray

    @property
    def symbol_mass(self) -> np.ndarray:
        """The total smoothed count per symbol. Each shared symbol also reserves mass for one unknown word."""
        is_shared = np.arange(len(self.symbol_words)) >= self.shape.word_symbols
        return self.symbol_tokens + SMOOTHING * (self.symbol_words + is_shared)


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the HMM parameters over its symbols."""

    vocabulary: Vocabulary
    parameters: HmmParameters


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train on the full text of every row. Null text is treated as empty, and rows are not deduplicated."""
    rows = _prepare_rows(docs, F.lit(False))
    vocabulary = _build_vocabulary(rows, config)
    return _baum_welch(_encode(rows, vocabulary), vocabulary)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's exact log10 probability of the text, and ``base_score`` that of a smoothed unigram
    model. A null or empty text contains only the end token. Rows are scored independently, including duplicates and
    rows with a null id. Other columns are ignored. Scores are finite even if the training set was empty.
    """
    return _score_encoded(
        _encode(_prepare_rows(docs, F.lit(True)), model.vocabulary), model
    ).drop("held_out")


def fit_and_score(
    docs: DataFrame,
    held_out: Column,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows as ``score_texts`` does, encoding them once."""
    rows = _prepare_rows(docs, held_out)
    vocabulary = _build_vocabulary(rows.filter("NOT held_out"), config)
    encoded = _encode(rows, vocabulary)
    return _score_encoded(
        encoded, _baum_welch(encoded.filter("NOT held_out"), vocabulary)
    )


def _prepare_rows(docs: DataFrame, held_out: Column) -> DataFrame:
    rows = docs.select(
        F.col("doc_id").cast("long"), held_out.eqNullSafe(True), text_or_empty()
    )
    return rows.toDF("doc_id", "held_out", "text")


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.vocabulary.cast(pa.string()), pa.array([END_TOKEN])]),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        words.bounds + np.arange(len(words.bounds)),
    )


def hash_to_shared_symbol(words: pa.Array, config: LanguageModelConfig) -> np.ndarray:
    """Hash each word's first two and last two bytes to a shared symbol, used if it has no dedicated one."""
    data, bounds = from_binary(pc.binary_join_element_wise("  ", words, "  ", ""))
    offsets = (bounds[:-1] + 2, bounds[:-1] + 3, bounds[1:] - 4, bounds[1:] - 3)
    affix_keys = (
        np.column_stack([data[offset] for offset in offsets]).view(np.uint32).ravel()
    )
    return (
        config.word_symbols
        + splitmix64(affix_keys.astype(np.uint64)) % config.shared_symbols
    ).astype(np.int32)


def _build_vocabulary(rows: DataFrame, config: LanguageModelConfig) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"], _TEXT_BATCH_BYTES):
                words, codes, _ = _tokenize(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "word": words,
                        "symbol": hash_to_shared_symbol(words, config),
                        "n": np.bincount(codes),
                    }
                )

    partial_counts = rows.select("text").mapInArrow(
        count_words, "word string, symbol int, n long"
    )
    counts = materialize_as_table(
        partial_counts.groupBy("word", "symbol").agg(F.sum("n").alias("count"))
    )
    short_words = counts.filter(F.octet_length("word") <= _MAX_CACHED_WORD_BYTES)
    frequent_words = short_words.filter(
        F.col("count") >= _get_count_at_rank(short_words, config.held_words)
    )
    top_words = (
        frequent_words.orderBy(F.desc("count"), "word")
        .limit(config.held_words)
        .toArrow()
        .combine_chunks()
    )

    totals = (
        counts.groupBy("symbol")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .toArrow()
    )
    dedicated = top_words.slice(0, config.word_symbols)
    n_symbols = config.word_symbols + config.shared_symbols

    def sum_by_symbol(column: str, dedicated_counts: np.ndarray) -> np.ndarray:
        symbol_counts = np.zeros(n_symbols)
        symbol_counts[totals["symbol"].to_numpy()] = totals[column].to_numpy()
        symbol_counts[: len(dedicated)] = dedicated_counts
        return symbol_counts - np.bincount(
            dedicated["symbol"].to_numpy(), dedicated_counts, n_symbols
        )

    tokens = sum_by_symbol("tokens", dedicated["count"].to_numpy())
    words = sum_by_symbol("words", np.ones(len(dedicated)))
    return Vocabulary(
        config, counts.drop("symbol"), top_words.drop_columns("symbol"), tokens, words
    )


def _get_count_at_rank(counts: DataFrame, rank: int) -> int:
    """Return the word count at ``rank``. N tokens have under sqrt(2N) distinct counts, so collecting them is safe."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    index = np.searchsorted(np.cumsum(histogram["words"].to_numpy()), rank)
    return histogram["count"][index].as_py() if index < len(histogram) else 0


def _encode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each row's ``symbols``, totals over its broadcast words, and the ``other_words`` to join later."""
    config = vocabulary.shape
    broadcast_words = rows.sparkSession.sparkContext.broadcast(vocabulary.held)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_words = broadcast_words.value["word"].combine_chunks().cast(pa.string())
        log_counts = np.append(
            np.log10(broadcast_words.value["count"].to_numpy() + SMOOTHING), 0
        )
        for batch in batches:
            for chunk in text_chunks(batch["text"], _TEXT_BATCH_BYTES):
                words, codes, bounds = _tokenize(batch["text"][chunk])
                ranks = pc.index_in(words, top_words).fill_null(-1).to_numpy()
                symbols = np.where(
                    (ranks >= 0) & (ranks < config.word_symbols),
                    ranks,
                    hash_to_shared_symbol(words, config),
                )
                miss_positions = np.flatnonzero((ranks < 0)[codes])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "held_out": batch["held_out"][chunk],
                        "symbols": to_binary(symbols.astype(np.uint16)[codes], bounds),
                        "n_held": np.diff(
                            bounds - np.searchsorted(miss_positions, bounds)
                        ),
                        "held_log_counts": np.add.reduceat(
                            log_counts[ranks][codes], bounds[:-1]
                        ),
                        "other_words": pa.ListArray.from_arrays(
                            np.searchsorted(miss_positions, bounds),
                            words.take(codes[miss_positions]),
                        ),
                    }
                )

    base_schema = "doc_id long, held_out boolean, symbols binary, n_held long, held_log_counts double"
    encoded = rows.mapInArrow(encode, f"{base_schema}, other_words array<string>")
    return materialize_as_table(
        encoded.withColumn("row", F.monotonically_increasing_id())
    )


def _baum_welch(encoded: DataFrame, vocabulary: Vocabulary) -> LanguageModel:
    # Start with strong self-transitions and perturbed emissions, so states tend to specialise by language and topic.
    config = vocabulary.shape
    mass = vocabulary.symbol_mass
    emission = mass[:, None] * np.random.default_rng(config.seed).lognormal(
        0, 0.5, (len(mass), config.states)
    )
    start = np.full(config.states, 1 / config.states)
    parameters = HmmParameters(
        start,
        0.98 * np.eye(config.states) + 0.02 * start,
        emission / emission.sum(axis=0),
    )
    for _ in range(config.iterations):
        parameters = _maximisation_step(
            _aggregate_expected_counts(encoded, parameters), mass
        )
    return LanguageModel(vocabulary, parameters)


def _aggregate_expected_counts(
    encoded: DataFrame, parameters: HmmParameters
) -> HmmParameters:
    """Sum the expected counts within each partition, then element-wise across partitions."""

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(parameters.flat())
        for batch in _rebatch_by_length(batches):
            total += expected_counts(
                parameters, *from_binary(batch["symbols"], np.uint16)
            ).flat()
        yield pa.record_batch({"cell": np.arange(len(total)), "n": total})

    cells = (
        encoded.select("symbols")
        .mapInArrow(sum_partition_counts, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros_like(parameters.flat())
    totals[cells["cell"].to_numpy()] = cells["sum(n)"].to_numpy()
    return HmmParameters.from_flat(totals, len(parameters.start))


def _maximisation_step(counts: HmmParameters, symbol_mass: np.ndarray) -> HmmParameters:
    """Compute smoothed relative frequencies, splitting each symbol's mass across states by its expected counts."""

    def normalise(values: np.ndarray, axis: int = -1) -> np.ndarray:
        return values / values.sum(axis=axis, keepdims=True)

    state_weights = normalise(
        counts.emission + SMOOTHING * normalise(counts.emission.sum(axis=0) + SMOOTHING)
    )
    emission = normalise(symbol_mass[:, None] * state_weights, axis=0)
    return HmmParameters(
        normalise(counts.start + SMOOTHING),
        normalise(counts.transition + SMOOTHING),
        emission,
    )


def _rebatch_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batch texts of similar length. They run in lockstep, so one long outlier would leave most steps nearly empty."""
    for batch in batches:
        sorted_batch = batch.take(pc.sort_indices(pc.binary_length(batch["symbols"])))
        yield from (
            sorted_batch[chunk]
            for chunk in text_chunks(sorted_batch["symbols"], _SYMBOL_BATCH_BYTES)
        )


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    parameters = model.parameters
    vocabulary = model.vocabulary
    log_mass = np.log10(np.maximum(vocabulary.symbol_mass, SMOOTHING))

    def score_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_length(batches):
            symbols, bounds = from_binary(batch["symbols"], np.uint16)
            log_scores = log10_likelihoods(parameters, symbols, bounds) - np.bincount(
                segment_ids(bounds), log_mass[symbols]
            )
            scored = batch.drop_columns("symbols").append_column(
                "n_tokens", pa.array(np.diff(bounds))
            )
            yield scored.append_column("chain", pa.array(log_scores))

    base_schema = (
        "doc_id long, held_out boolean, n_held long, held_log_counts double, row long"
    )
    hmm_scores = encoded.drop("other_words").mapInArrow(
        score_sequences, f"{base_schema}, n_tokens long, chain double"
    )
    other_word_stats = (
        salted_join(
            encoded.selectExpr("row", "explode(other_words) AS word"),
            vocabulary.counts,
            ["word"],
            "left",
        )
        .groupBy("row")
        .agg(
            F.count("count").alias("n_other"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("log_counts"),
        )
    )
    train_tokens = int(vocabulary.symbol_tokens.sum())
    vocab_size = int(vocabulary.symbol_words.sum())
    log_counts = F.col("held_log_counts") + F.zeroifnull("log_counts")
    return hmm_scores.join(other_word_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_held") + F.zeroifnull("n_other")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - F.col("n_tokens")
            * math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
        ).alias("base_score"),
        (log_counts + F.col("chain")).alias("score"),
    )
