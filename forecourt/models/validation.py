"""K-fold cross-validation and model selection on the training set."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.functions.arithmetic import flag
from forecourt.models.propensity import (
    ActivationModel,
    fit_classifier,
    logistic,
    model_terms,
    build_feature_pipeline,
    with_score,
)
from forecourt.operators.facts import union_by_name
from forecourt.operators.ranking import area_under_roc
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, materialize, resolve_output_folder
from forecourt.sources import Source

Candidates = Mapping[str, Callable[[], Estimator]]

CANDIDATES: Candidates = {
    "forest_depth_4": partial(
        RandomForestClassifier, numTrees=30, maxDepth=4, minInstancesPerNode=5, seed=1
    ),
    "forest_depth_7": partial(
        RandomForestClassifier, numTrees=30, maxDepth=7, minInstancesPerNode=5, seed=1
    ),
    "logistic_penalty_0.01": partial(logistic, 0.01),
    "logistic_penalty_0.1": partial(logistic, 0.1),
}


def activation_cross_validation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    folds: int = 5,
) -> DataFrame:
    """Return an out-of-fold score for every user in the training set."""
    training_df = Programme(spark, source, settings).training_set()
    return held_out_scores(training_df, settings, {"default": logistic}, folds).drop(
        "candidate"
    )


def activation_model_selection(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    output: str | None = None,
    folds: int = 5,
    candidates: Candidates = CANDIDATES,
) -> DataFrame:
    """Compare candidate models by their held-out AUC per fold, then refit the best on all rows and save it.

    Selects the highest mean AUC, breaking ties by ascending name. ``score_with_stored_model`` can load the model.
    """
    training_df = materialize(Programme(spark, source, settings).training_set())
    scores_df = held_out_scores(training_df, settings, candidates, folds)
    metrics_df = materialize(area_under_roc(scores_df, ["candidate", "fold"], "label"))
    # fmean does not depend on fold order, so candidates with the same AUCs tie exactly.
    fold_aucs = (
        metrics_df.dropna().groupBy("candidate").agg(F.collect_list("auc")).collect()
    )
    mean_auc = {name: fmean(aucs) for name, aucs in fold_aucs}
    best_candidate = max(sorted(candidates), key=lambda name: mean_auc.get(name, -1))

    model = ActivationModel.fit(
        training_df, model_terms(settings), candidates[best_candidate]()
    )
    model.save(
        spark,
        resolve_output_folder(spark, output, "best_model"),
        candidate=best_candidate,
        mean_auc=mean_auc,
    )
    return metrics_df.withColumn("chosen", flag(F.col("candidate") == best_candidate))


def held_out_scores(
    training_df: DataFrame, settings: Settings, candidates: Candidates, folds: int
) -> DataFrame:
    """Return out-of-fold scores as ``(candidate, user_id, fold, label, score)``, assigning folds by user id."""
    features_df = materialize(
        build_feature_pipeline(model_terms(settings))
        .transform(training_df)
        .select(
            "user_id",
            F.pmod("user_id", F.lit(folds)).cast("int").alias("fold"),
            "label",
            "features",
        )
    )

    def score_fold(candidate: str, fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        classifier = fit_classifier(
            features_df.filter(~is_held_out), candidates[candidate]()
        )
        scored_df = with_score(classifier, features_df.filter(is_held_out))
        return scored_df.select(
            F.lit(candidate).alias("candidate"), "user_id", "fold", "label", "score"
        )

    jobs = [
        partial(score_fold, candidate, fold)
        for candidate in candidates
        for fold in range(folds)
    ]
    return union_by_name(*run_in_parallel(training_df.sparkSession, jobs))
