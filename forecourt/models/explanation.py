"""Global and per-user explanations of activation propensity."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, Settings
from forecourt.models.newton import fit_ridge_logistic
from forecourt.models.propensity import ActivationModel, model_terms, base_terms
from forecourt.models.scaling import standardised
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, literal_frame, materialize
from forecourt.sources import Source

WEIGHT_PENALTY = 0.005


def activation_drivers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the activation odds ratio for an increase of one standard deviation in each term.

    The model is a logistic regression that minimises mean log loss plus ``WEIGHT_PENALTY`` times the sum of
    squared weights, with an unpenalised intercept. The result is empty unless both classes are present.
    """
    training_df = materialize(Programme(spark, source, settings).training_set())
    terms = base_terms(settings)
    weights = {}
    if training_df.select("label").distinct().count() == 2:
        features = F.array_append(
            standardised(
                training_df, [F.expr(term.expression) for term in terms.values()]
            ),
            1.0,
        )
        penalties = np.array([2 * WEIGHT_PENALTY] * len(terms) + [0])
        coefficients = fit_ridge_logistic(
            materialize(training_df.select("label", features.alias("point"))), penalties
        )
        weights = dict(zip([*terms, "intercept"], coefficients))
    odds_ratios = [(term, math.exp(weight)) for term, weight in weights.items()]
    return literal_frame(spark, odds_ratios, "term string, odds_ratio double")


def activation_score_reasons(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    reasons: int = 3,
) -> DataFrame:
    """Return each scored user's top positive and negative feature contributions, up to ``reasons`` of each.

    ``contribution`` is a feature's effect on the user's log odds relative to the training set mean.
    The model is linear, so the contributions of all features sum exactly to the total difference.
    """
    programme = Programme(spark, source, settings)
    programme.sources.check()
    training_df, scoring_df = run_in_parallel(
        spark,
        [
            lambda: materialize(programme.training_set()),
            lambda: materialize(programme.scoring_set()),
        ],
    )
    scored_df = with_contributions(training_df, scoring_df, settings)
    top_positive = f"slice(sort_array(filter(contributions, c -> c.contribution > 0), false), 1, {reasons})"
    top_negative = f"slice(sort_array(filter(contributions, c -> c.contribution < 0)), 1, {reasons})"
    return (
        scored_df.selectExpr(
            "user_id",
            "score",
            f"stack(2, 'raised', {top_positive}, 'lowered', {top_negative}) AS (effect, top)",
        )
        .selectExpr(
            "user_id", "score", "effect", "posexplode(top) AS (position, reason)"
        )
        .selectExpr(
            "user_id",
            "score",
            "effect",
            "position + 1 AS reason_rank",
            "reason.feature",
            "reason.feature_value",
            "reason.contribution",
        )
    )


def with_contributions(
    training_df: DataFrame, scoring_df: DataFrame, settings: Settings
) -> DataFrame:
    """Fit the activation model and add ``score`` and per-feature ``contributions`` to ``scoring_df``."""
    terms = model_terms(settings)
    model = ActivationModel.fit(training_df, terms)
    is_linear = isinstance(model.classifier, LogisticRegressionModel)
    weights = (
        model.classifier.coefficients.toArray().tolist()
        if is_linear
        else [0.0] * len(terms)
    )
    means = training_df.selectExpr(
        *(f"coalesce(avg({term.expression}), 0)" for term in terms.values())
    ).first()

    contributions_by_feature = defaultdict(list)
    for term, weight, mean in zip(terms.values(), weights, means):
        contributions_by_feature[term.feature].append(
            (F.expr(term.expression) - mean) * weight
        )
    contributions = [
        F.struct(
            sum(term_contributions[1:], term_contributions[0]).alias("contribution"),
            F.lit(feature).alias("feature"),
            F.col(feature).cast("string").alias("feature_value"),
        )
        for feature, term_contributions in contributions_by_feature.items()
    ]
    return model.score(scoring_df).withColumn("contributions", F.array(*contributions))
