"""Toxicity scoring and filtering with a recurrent network trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.corpus import sample_labels, select_texts, text_or_empty
from forecourt.llm.toxicity_model import ToxicityModel, TrainingConfig, train
from forecourt.llm.words import release_memory, text_chunks
from forecourt.operators.skew import lookup_join
from forecourt.runtime import materialize_as_table

THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the model on a sample of the documents marked toxic or clean in ``labels`` (``doc_id``, ``label``).

    ``config`` caps the sample by document count and by bytes. Training is deterministic regardless of input
    partitioning. Null labels are ignored. If either class is missing, the model classifies everything as clean.
    """
    labelled_docs = select_texts(docs).join(
        F.broadcast(sample_labels(docs, labels, config.documents_per_class)), "doc_id"
    )
    sampled_docs = materialize_as_table(
        labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    doc_sizes = sampled_docs.select(
        "doc_id", "label", F.octet_length("text").alias("size")
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    ) - F.col("size")
    within_budget = doc_sizes.withColumn("drawn", preceding_bytes).filter(
        F.col("drawn") < config.bytes_per_class
    )
    train_table = lookup_join(
        sampled_docs, within_budget, "doc_id", "label", how="left_semi"
    ).toArrow()
    train_table = train_table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    model = train(
        train_table["text"].combine_chunks(),
        train_table["label"].to_numpy() == 1,
        config,
    )
    release_memory()
    return model


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return a column with each text's maximum window score, in [0, 1]. The windows cover every word.

    Null is treated as empty text, which is scored as a single all-padding window.
    """
    model_bytes = model.to_bytes()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        worker_model = ToxicityModel.from_bytes(model_bytes)
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(
                        worker_model.scores(texts[chunk])
                        for chunk in text_chunks(texts)
                    ),
                ]
            )
        )

    # Round because the last digits of float32 products depend on a window's position in its batch.
    return F.round(score(text_or_empty(text)), 5)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, including duplicates. The score depends only on the text."""
    return select_texts(docs).select("doc_id", toxicity_score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)
