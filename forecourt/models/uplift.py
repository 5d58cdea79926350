"""Uplift modelling: estimate the effect of an email on activation probability from past mailings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import DEFAULTS, ONE_DAY, Settings
from forecourt.functions.arithmetic import flag
from forecourt.models.propensity import ActivationModel, Term, logistic, model_terms
from forecourt.operators.cohorts import ANCHOR, Cohort
from forecourt.operators.facts import filter_date_range
from forecourt.operators.identity import resolve_totals
from forecourt.programme import Programme
from forecourt.runtime import run_in_parallel, materialize
from forecourt.sources import Source

# Differencing two models doubles the variance, so each is regularised more strongly than the activation model.
ARM_PENALTY = 0.05


def email_activation_uplift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    response_days: int = 28,
    mailings: int = 8,
    history_days: int = 365,
) -> DataFrame:
    """Estimate activation probability with and without an email for every registered, unactivated user.

    The models are trained on the largest ``mailings`` of the last ``history_days``. For each mailing, users not
    activated by the start of that day are split into treatment (emailed) and control arms. Features predate that
    day, and labels cover the ``response_days`` starting on it. Users are censored at their next email, so that
    later mailings neither inflate the treatment response nor contaminate the comparison.

    Mailings were not randomised, so ``uplift`` is causal only as far as the features explain treatment assignment.
    It is least reliable where ``email_propensity`` is near 0 or 1. Confirm it with a holdout campaign.
    """
    programme = Programme(spark, source, settings)
    as_of = settings.scoring.as_of
    response_window = timedelta(days=response_days)
    sends_df = filter_date_range(
        programme.sends,
        "event_at",
        as_of - timedelta(days=history_days),
        as_of - response_window + ONE_DAY,
    )
    top_mailings = (
        sends_df.groupBy("event_on")
        .count()
        .orderBy(F.desc("count"), F.desc("event_on"))
        .take(mailings)
    )
    mailing_dates = [day for day, _ in top_mailings]
    users_df = materialize(
        programme.features(
            _build_unactivated_cohort(programme, mailing_dates), "activated_on"
        )
        .join(
            _compute_email_exposure(programme, [*mailing_dates, as_of], response_days),
            ANCHOR,
            "left",
        )
        .fillna({"emailed": 0, "emailed_lately": 0, "followed_days": response_days})
    )
    training_df = materialize(with_responses(users_df.filter(F.col("t0") < as_of)))
    terms = model_terms(settings) | {
        "emailed_lately": Term("emails_sent", "double(emailed_lately)")
    }
    uplift_df = with_uplift(
        training_df, users_df.filter(F.col("t0") == as_of), terms, F.col("stands_for")
    )
    return uplift_df.select(
        "user_id", "email_propensity", "p_if_emailed", "p_if_not_emailed", "uplift"
    )


def with_responses(users_df: DataFrame) -> DataFrame:
    """Return users with an observed response, adding its ``label`` and the censoring weight ``stands_for``.

    Simply dropping users censored by another email would over-represent early activations. Instead, their weight
    is redistributed to users in the same mailing and arm with longer follow-up, as in a Kaplan-Meier estimate.
    If there are no such users, the censored users are kept and labelled as not activated.
    """
    duration = F.datediff("activated_on", "t0")
    arm_keys = ["t0", "emailed"]
    responded = duration < F.col("followed_days")
    # Add half a day so that an activation sorts after emails sent on the same day.
    labelled_df = users_df.withColumns(
        {"label": flag(responded), "exit": F.least(duration + 0.5, "followed_days")}
    )
    exit_window = Window.partitionBy(*arm_keys).orderBy("exit")
    remaining_at_risk = F.sum("count").over(
        exit_window.rowsBetween(1, Window.unboundedFollowing)
    )
    log_weight_factor = F.when(
        F.col("label") == 0, F.log1p(F.col("count") / remaining_at_risk)
    )
    weights_df = (
        labelled_df.groupBy(*arm_keys, "exit", "label")
        .count()
        .withColumn("passed_on", log_weight_factor)
        .withColumn(
            "stands_for", F.exp(F.zeroifnull(F.sum("passed_on").over(exit_window)))
        )
        .filter("passed_on IS NULL")
    )
    # The weights are safe to broadcast: at most two rows per mailing, arm and response day.
    return labelled_df.join(
        F.broadcast(weights_df.select(*arm_keys, "exit", "stands_for")),
        [*arm_keys, "exit"],
    )


def with_uplift(
    training_df: DataFrame,
    scoring_df: DataFrame,
    terms: Mapping[str, Term],
    weight: Column | int = 1,
) -> DataFrame:
    """Fit one ``label`` model per ``emailed`` arm (a T-learner) and add the uplift estimates to ``scoring_df``.

    Each row's ``weight`` is multiplied by its probability of being in the opposite arm (overlap weighting), which
    balances the features between arms. If either arm is empty, one model is used for both and the uplift is 0.
    """
    propensity_model = ActivationModel.fit(
        training_df.withColumn("label", F.col("emailed")), terms
    )
    arms = [arm for (arm,) in training_df.select("emailed").distinct().collect()]
    if len(arms) < 2:
        treatment_model = control_model = ActivationModel.fit(
            training_df, terms, logistic(ARM_PENALTY)
        )
    else:
        scored_df = propensity_model.score(training_df, "chance")
        weighted_df = materialize(
            scored_df.withColumn("weight", F.expr("abs(emailed - chance)") * weight)
        )

        def fit_arm(arm: int) -> ActivationModel:
            arm_df = weighted_df.filter(F.col("emailed") == arm)
            return ActivationModel.fit(
                arm_df, terms, logistic(ARM_PENALTY, weightCol="weight")
            )

        treatment_model, control_model = run_in_parallel(
            training_df.sparkSession, [partial(fit_arm, 1), partial(fit_arm, 0)]
        )

    for name, model in {
        "email_propensity": propensity_model,
        "p_if_emailed": treatment_model,
        "p_if_not_emailed": control_model,
    }.items():
        scoring_df = model.score(scoring_df, name)
    return scoring_df.withColumn(
        "uplift", F.col("p_if_emailed") - F.col("p_if_not_emailed")
    )


def _build_unactivated_cohort(
    programme: Programme, mailing_dates: Sequence[date]
) -> Cohort:
    """Build a cohort of users not yet activated at the start of each mailing date or the end of the as-of date."""
    period = programme.settings.scoring
    cohort = programme.scoring_cohort(
        [*(day - ONE_DAY for day in mailing_dates), period.as_of], recent_only=False
    )
    members_df = cohort.members.withColumn(
        "t0", F.least(F.date_add("t0", 1), F.lit(period.as_of))
    )
    return replace(cohort, members=members_df).with_lookback(period.lookback_months)


def _compute_email_exposure(
    programme: Programme, dates: Sequence[date], window_days: int
) -> DataFrame:
    """Compute same-day and recent email flags, and the days until the next email, per ``(user_id, t0)``."""
    days_from_t0 = F.datediff("event_on", "t0")
    aggregations = [F.max("emailed"), F.max("emailed_lately"), F.min("followed_days")]
    exposure_cols = {
        "emailed": flag(days_from_t0 == 0),
        "emailed_lately": flag(days_from_t0 < 0),
        "followed_days": F.when(days_from_t0 > 0, days_from_t0),
    }
    contact_exposure_df = (
        filter_date_range(
            programme.sends,
            "event_at",
            min(dates) - timedelta(days=window_days),
            max(dates),
        )
        .withColumn("t0", F.explode(F.lit(list(dates))))
        .filter(F.abs(days_from_t0) < window_days)
        .withColumns(exposure_cols)
        .groupBy("contact_key", "t0")
        .agg(*aggregations)
        .toDF("contact_key", "t0", *exposure_cols)
    )
    user_exposure_df = resolve_totals(
        contact_exposure_df, programme.contact_links, "contact_key"
    )
    return (
        user_exposure_df.groupBy(*ANCHOR)
        .agg(*aggregations)
        .toDF(*ANCHOR, *exposure_cols)
    )
