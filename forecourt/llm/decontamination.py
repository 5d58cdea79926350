"""Detects benchmark contamination in training documents by searching the corpus's positional index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import exclude_documents
from forecourt.llm.phrase_index import (
    build_index,
    document_lengths,
    find_phrases,
    extract_words,
)


@dataclass(frozen=True)
class OverlapConfig:
    """N-gram overlap thresholds for contamination.

    A document is contaminated if benchmark n-grams of ``window`` words cover at least ``percent`` of its words.
    ``slack`` also allows matches in which words were inserted or swapped; see ``find_phrases``.
    """

    window: int = 13
    percent: int = 5
    slack: int = 0

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window needs at least one word")


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct word n-grams of each ``(item_id, text)`` as phrases.

    An item shorter than ``ngram_size`` yields a single phrase.
    """
    items = benchmark.select(
        F.col("item_id").alias("phrase_id"), extract_words("text").alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    windows = items.withColumn("start", F.explode(starts))
    return windows.select(
        "phrase_id", F.slice("words", "start", ngram_size).alias("words")
    ).distinct()


def compute_contamination(
    index: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``n_words``, ``n_hit`` (matched words), sorted ``items`` and ``contaminated`` per indexed document.

    Null and empty texts have no words and match nothing, on either side. Duplicate rows count once. An item with
    a null id contributes to ``n_hit`` but is omitted from ``items``. Other benchmark columns are ignored.
    """
    hits = (
        find_phrases(
            index, build_benchmark_ngrams(benchmark, config.window), config.slack
        )
        .withColumn(
            "position", F.explode(F.sequence("first_position", "last_position"))
        )
        .groupBy("doc_id")
        .agg(
            F.size(F.collect_set("position")).alias("n_hit"),
            F.collect_set("phrase_id").alias("items"),
        )
    )
    return (
        document_lengths(index)
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").cast("long").alias("n_hit"),
            F.coalesce(F.sort_array("items"), F.array()).alias("items"),
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {config.percent} * n_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove contaminated documents, preserving all columns. Rows with a null id are kept."""
    return exclude_documents(
        docs,
        compute_contamination(build_index(docs), benchmark, config).filter(
            "contaminated"
        ),
    )
