"""Turns raw documents into packed training sequences: filter, deduplicate, decontaminate, scrub and pack.

Each stage takes a session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.corpus import read_table
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.jobs import DOCUMENT_LIMITS, get_surrogate_key, read_training_labels
from forecourt.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from forecourt.llm.packing import pack_sequences, explode_sequence_pieces
from forecourt.llm.surrogates import replace_personal_data
from forecourt.llm.toxicity import drop_toxic, fit_toxicity
from forecourt.runtime import materialize_as_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

ARROW_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a size. This does not affect results.

    With Spark's default 64 MB batches, executors retain the off-heap buffers through all subsequent stages.
    """
    if not spark.conf.get(ARROW_BATCH_OPTION, None):
        spark.conf.set(ARROW_BATCH_OPTION, "4m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a neural classifier on the labelled documents in ``sf_dir`` and drop documents it flags as toxic."""
    prepare_session(spark)
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir, "toxic"),
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and an 80% similarity threshold."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogate values."""
    return replace_personal_data(docs, get_surrogate_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed 2048-token sequence."""
    return explode_sequence_pieces(pack_sequences(docs, DOCUMENT_LIMITS))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", scrub),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
