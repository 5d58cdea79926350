"""Activation model training, batch scoring, evaluation and campaign targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.models.propensity import ActivationModel, model_terms
from forecourt.operators.facts import union_by_name
from forecourt.operators.ranking import area_under_roc, with_running_total
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, materialize, resolve_output_folder
from forecourt.sources import Source, StoredTable, export


def train_activation_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS, *, output: str
) -> None:
    """Train the activation model on the training set and save it, with its feature pipeline, to ``output``."""
    _train_activation_model(Programme(spark, source, settings)).save(
        spark, output, **_provenance(settings)
    )


def score_with_stored_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    model: str,
    output: str | None = None,
) -> DataFrame:
    """Apply the model saved in the folder ``model`` to the scoring set and write the scores."""
    scoring_df = Programme(spark, source, settings).scoring_set()
    return _store_scores(
        scoring_df, model, resolve_output_folder(spark, output, "scores")
    )


def activation_scores(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
) -> DataFrame:
    """Train the model and return an activation propensity from 0 to 1 for each user in the scoring set.

    The model is saved to ``<output>/model`` and reloaded to compute the scores, which are written to
    ``<output>/scores``. Scores rank users; they are not probabilities of activating within a given time.
    """
    programme = Programme(spark, source, settings)
    programme.sources.check()
    folder = resolve_output_folder(spark, output, "activation")

    def train_and_save() -> None:
        _train_activation_model(programme).save(
            spark, f"{folder}/model", **_provenance(settings)
        )

    _, scoring_df = run_in_parallel(
        spark, [train_and_save, lambda: materialize(programme.scoring_set())]
    )
    return _store_scores(scoring_df, f"{folder}/model", f"{folder}/scores")


def activation_model_evaluation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
) -> DataFrame:
    """Run out-of-time validation against observed activations and return a decile gains table with the AUC.

    Each user's score, decile and outcome are written to ``output``.
    """
    programme = Programme(spark, source, settings)
    ranked_df = _rank_scores(programme.with_outcome(_compute_scores(programme)))
    table = StoredTable(spark, resolve_output_folder(spark, output, "evaluation"))
    table.replace(
        ranked_df.selectExpr(
            "as_of",
            "user_id",
            "score",
            "int(10 * before div total) + 1 AS decile",
            "outcome",
        )
    )
    return gains_table(table.read())


def campaign_target_list(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    table: str | None = None,
    percent: int = 10,
) -> DataFrame:
    """Export the top ``percent`` of contactable users by score, with their available channels.

    Overwrites ``output``, a plain Parquet folder. If ``table`` is set, also registers the list in the catalog.
    """
    programme = Programme(spark, source, settings)
    channels_df = (
        union_by_name(
            programme.contact_links.selectExpr(
                "user_id", "1 AS by_email", "0 AS by_push"
            ),
            programme.device_links.selectExpr(
                "user_id", "0 AS by_email", "1 AS by_push"
            ),
        )
        .groupBy("user_id")
        .agg(F.max("by_email").alias("by_email"), F.max("by_push").alias("by_push"))
    )
    top_df = _rank_scores(
        _compute_scores(programme).join(channels_df, "user_id")
    ).filter(f"100 * before < {percent} * total")
    targets_df = top_df.selectExpr(
        "user_id", "before + 1 AS target_rank", "score", "by_email", "by_push"
    )
    return export(
        targets_df,
        resolve_output_folder(spark, output, "campaign"),
        table,
        as_of=settings.scoring.as_of,
    )


def gains_table(scores_df: DataFrame) -> DataFrame:
    """Compute lift and cumulative gains per decile from ``(as_of, score, decile, outcome)`` rows with one ``as_of``."""
    deciles_df = scores_df.groupBy("as_of", "decile").agg(
        F.count("*").alias("user_count"),
        F.sum("outcome").alias("positives"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    overall_df = area_under_roc(scores_df, ["as_of"], "outcome").selectExpr(
        "as_of",
        "positives AS total_positives",
        "positives / user_count AS base_rate",
        "auc",
    )
    cumulative_positives = F.sum("positives").over(
        Window.partitionBy("as_of").orderBy("decile")
    )
    return deciles_df.join(overall_df, "as_of").select(
        "decile",
        "user_count",
        "positives",
        "total_positives",
        "min_score",
        "max_score",
        F.try_divide(F.col("positives") / F.col("user_count"), "base_rate").alias(
            "lift"
        ),
        F.try_divide(cumulative_positives, "total_positives").alias("captured_share"),
        "auc",
    )


def _train_activation_model(programme: Programme) -> ActivationModel:
    return ActivationModel.fit(
        materialize(programme.training_set()), model_terms(programme.settings)
    )


def _provenance(settings: Settings) -> dict[str, object]:
    return {
        "features": settings.features,
        "parameters": settings.describe("codes", "rules", "training"),
    }


def _store_scores(scoring_df: DataFrame, model: str, folder: str) -> DataFrame:
    spark = scoring_df.sparkSession
    table = StoredTable(spark, folder)
    table.replace(
        ActivationModel.load(spark, model).score(scoring_df).select("user_id", "score"),
        model=model,
    )
    return table.read()


def _compute_scores(programme: Programme) -> DataFrame:
    programme.sources.check()
    model, scoring_df = run_in_parallel(
        programme.spark,
        [
            lambda: _train_activation_model(programme),
            lambda: materialize(programme.scoring_set()),
        ],
    )
    return model.score(scoring_df).select(
        F.lit(programme.settings.scoring.as_of).alias("as_of"), "user_id", "score"
    )


def _rank_scores(scores_df: DataFrame) -> DataFrame:
    """Add ``before``, the zero-based rank by descending score then ascending user id, and ``total``, the row count."""
    return with_running_total(
        scores_df, ["as_of"], [F.desc("score"), "user_id"], F.lit(1)
    )
