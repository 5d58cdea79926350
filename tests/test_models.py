"""Model tests covering holdout accuracy, brute-force reference checks, data leakage and small inputs."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt import DEFAULTS, StoredTable, models
from forecourt.models.propensity import Term
from forecourt.models.uplift import with_uplift
from forecourt.sources import DATE_COLUMNS, FACT_TABLES, SCHEMAS, Sources
from tests.support import (
    assert_same_rows,
    format_user_key,
    pairwise_auc,
    make_purchase,
    sample_tables_path,
    run_job_sql,
    write_sources,
)

AS_OF = DEFAULTS.scoring.as_of


@pytest.fixture(scope="module")
def medium():
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="module")
def large():
    """Return the path to a sample with enough scored users to measure out-of-time accuracy."""
    return sample_tables_path("sf0.1")


@pytest.fixture(scope="module")
def training(spark, medium):
    return spark.createDataFrame(run_job_sql(medium, "training_set")).coalesce(1)


def table(result):
    """Convert a Spark or Arrow result to a pandas DataFrame, indexed by user_id if present."""
    pdf = (result.toArrow() if hasattr(result, "toArrow") else result).to_pandas()
    return pdf.set_index("user_id").sort_index() if "user_id" in pdf else pdf


def activated_within(source_dir, users, days, of=AS_OF):
    activated_on = table(
        run_job_sql(source_dir, "first_activation")
    ).activated_on.to_dict()
    return np.array(
        [
            user in activated_on and 1 <= (activated_on[user] - of).days <= days
            for user in users
        ]
    )


def build_purchase_profile(pdf):
    log_spend = np.log1p(pdf.spend.astype(float).clip(lower=0))
    columns = [
        np.log(pdf.tx_count),
        log_spend,
        pdf.tx_fuel / pdf.tx_count,
        pdf.weekend_share,
        pdf.peak_share,
    ]
    return pd.concat(columns, axis=1, ignore_index=True)


def sources_as_of(spark, source_dir, as_of):
    """Return the source tables, excluding fact rows dated after the as-of date."""
    tables = {name: Sources(spark, source_dir)[name] for name in SCHEMAS}
    return tables | {
        name: tables[name].where(
            f"(date({DATE_COLUMNS[name]}) > DATE '{as_of}') IS NOT TRUE"
        )
        for name in FACT_TABLES
    }


def test_stored_model_reproduces_scores_without_future_data(spark, awkward, tmp_path):
    scores = models.activation_scores(spark, awkward, output=tmp_path)
    assert table(scores).index.equals(table(run_job_sql(awkward, "scoring_set")).index)
    assert table(scores).score.between(0, 1).all()
    assert_same_rows(StoredTable(spark, tmp_path / "scores").read(), scores)

    as_of_sources = sources_as_of(spark, awkward, AS_OF)
    models.train_activation_model(spark, as_of_sources, output=tmp_path / "again")
    assert_same_rows(
        models.score_with_stored_model(spark, as_of_sources, model=tmp_path / "again"),
        scores,
    )


def test_gains_table_matches_stored_scores_and_beats_random_baseline(
    spark, large, tmp_path
):
    gains = (
        table(models.activation_model_evaluation(spark, large, output=tmp_path))
        .set_index("decile")
        .sort_index()
    )
    users = table(StoredTable(spark, tmp_path).read()).sort_values(
        ["score", "user_id"], ascending=[False, True]
    )
    assert list(users.outcome) == list(activated_within(large, users.index, 7))
    assert list(users.decile) == [
        10 * position // len(users) + 1 for position in range(len(users))
    ]

    deciles = users.groupby("decile")
    expected = {
        "user_count": deciles.size(),
        "positives": deciles.outcome.sum(),
        "total_positives": users.outcome.sum(),
        "min_score": deciles.score.min(),
        "max_score": deciles.score.max(),
        "lift": deciles.outcome.mean() / users.outcome.mean(),
        "captured_share": deciles.outcome.sum().cumsum() / users.outcome.sum(),
        "auc": pairwise_auc(users.score, users.outcome),
    }
    pd.testing.assert_frame_equal(gains, pd.DataFrame(expected), check_dtype=False)
    assert gains.auc.min() >= 0.55


def test_campaign_list_selects_top_scoring_reachable_users(spark, medium, tmp_path):
    scores = table(models.activation_scores(spark, medium))
    for channel, links in (("by_email", "contact_links"), ("by_push", "device_links")):
        scores[channel] = scores.index.isin(
            table(run_job_sql(medium, links)).index
        ).astype(int)
    reachable = scores.query("by_email + by_push > 0").sort_values(
        ["score", "user_id"], ascending=[False, True]
    )
    expected = reachable.head(math.ceil(len(reachable) / 10))

    for percent in (50, 10):
        models.campaign_target_list(spark, medium, output=tmp_path, percent=percent)
    targets = table(spark.read.parquet(str(tmp_path))).sort_values("target_rank")
    assert list(targets.pop("target_rank")) == list(range(1, len(expected) + 1))
    pd.testing.assert_frame_equal(targets, expected, check_dtype=False)


def test_targeted_users_have_above_average_activation_rate(spark, large):
    reachable = table(models.campaign_target_list(spark, large, percent=100))
    activated = pd.Series(
        reachable.index.isin(table(run_job_sql(large, "outcome_labels")).index),
        reachable.index,
    )
    assert len(reachable) >= 1000
    assert (
        activated[reachable.target_rank <= math.ceil(len(reachable) / 10)].mean()
        > activated.mean()
    )


def test_walk_forward_scores_beat_random_baseline(spark, large):
    scores = table(models.walk_forward_scores(spark, large))
    snapshots = table(run_job_sql(large, "scoring_snapshot_backfill"))
    assert sorted(set(scores.as_of)) == [date(2025, 7, 31), date(2025, 8, 31), AS_OF]
    for as_of, rows in scores.groupby("as_of"):
        assert rows.index.equals(snapshots[snapshots.as_of == as_of].index)
        assert list(rows.outcome) == list(
            activated_within(large, rows.index, 7, of=as_of)
        )
        assert pairwise_auc(rows.score, rows.outcome) >= 0.55


def test_walk_forward_scores_do_not_leak_future_data(spark, medium):
    july_as_of = date(2025, 7, 31)
    full_history_scores, as_of_scores = (
        models.walk_forward_scores(spark, source)
        .where(F.col("as_of") == july_as_of)
        .drop("outcome")
        for source in (medium, sources_as_of(spark, medium, july_as_of))
    )
    assert_same_rows(full_history_scores, as_of_scores)


def test_activation_probabilities_are_monotonic_in_horizon_and_calibrated(spark, large):
    predictions = table(models.time_to_activation_model(spark, large))
    assert predictions.index.equals(table(run_job_sql(large, "scoring_set")).index)
    assert predictions.eval("0 <= p_7d <= p_30d <= p_90d <= 1").all()
    assert (
        pairwise_auc(predictions.p_30d, activated_within(large, predictions.index, 30))
        >= 0.55
    )
    snapshots = table(run_job_sql(large, "scoring_snapshot_backfill"))
    may_as_of = date(2025, 5, 31)
    observed_rate = activated_within(
        large, snapshots[snapshots.as_of == may_as_of].index, 90, of=may_as_of
    ).mean()
    assert predictions.p_90d.mean() == pytest.approx(observed_rate, abs=0.05)


def test_uplift_recovers_simulated_effect_despite_confounding(spark):
    rng = np.random.default_rng(7)
    history = pd.DataFrame(
        {"keen": rng.integers(0, 2, 20_000), "persuadable": rng.integers(0, 2, 20_000)}
    )
    history["emailed"] = (rng.random(len(history)) < 0.15 + 0.7 * history.keen).astype(
        int
    )
    true_rate = 0.1 + 0.4 * history.keen + 0.3 * history.emailed * history.persuadable
    history["label"] = (rng.random(len(history)) < true_rate).astype(int)
    assert history.groupby("emailed").label.mean().diff().iloc[-1] > 0.4

    df = spark.createDataFrame(history).coalesce(1)
    terms = {name: Term(name, f"double({name})") for name in ("keen", "persuadable")}
    uplift = (
        table(with_uplift(df, df.select(*terms).distinct(), terms))
        .groupby("persuadable")
        .uplift.mean()
    )
    assert list(uplift) == pytest.approx([0, 0.3], abs=0.06)


@pytest.mark.parametrize(
    ("effect", "lag", "send_days"), [(0.4, 2, 1), (0.4, 12, 1), (0.4, 0, 5), (0, 2, 5)]
)
def test_uplift_recovers_simulated_effect_from_raw_tables(
    spark, tmp_path, effect, lag, send_days
):
    rng = np.random.default_rng(3)
    users = range(4000)
    first_send = date(2025, 7, 1)
    send_dates = {
        user: first_send + timedelta(days=user // 2 % send_days)
        for user in users
        if user % 2
    }
    email_activations = [
        (format_user_key(user), day + timedelta(days=lag))
        for user, day in send_dates.items()
        if rng.random() < effect
    ]
    organic_activations = [
        (
            format_user_key(user),
            first_send + timedelta(days=int(rng.integers(-30, 300))),
        )
        for user in users
    ]
    source_dir = write_sources(
        tmp_path,
        users=[(user, "2025-01-01") for user in users],
        contacts=[(f"c{user}", str(user)) for user in users],
        email_sends=[
            (f"c{user}", str(day), "Sent") for user, day in send_dates.items()
        ],
        app_activity=[
            (user, str(day)) for user, day in email_activations + organic_activations
        ],
    )
    expected_uplift = effect * (1 - 28 / 300)
    assert table(
        models.email_activation_uplift(spark, source_dir)
    ).uplift.mean() == pytest.approx(expected_uplift, abs=0.05)


def test_uplift_scores_all_users_not_yet_activated(spark, awkward):
    result = table(models.email_activation_uplift(spark, awkward))
    users = table(run_job_sql(awkward, "user_milestones"))
    eligible = users[
        (users.registered_on.fillna(date.max) <= AS_OF)
        & (users.activated_on.fillna(date.max) > AS_OF)
    ]
    assert result.index.equals(eligible.index) and result.uplift.between(-1, 1).all()


def test_segment_count_is_capped_at_distinct_user_profiles(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        users=[(user, "2024-06-01") for user in range(9)],
        app_activity=[(format_user_key(0), "2025-01-01")],
        purchases=[
            make_purchase(user, tx_id, "2024-07-01", amount=user % 3)
            for user in range(9)
            for tx_id in "ab"
        ],
    )
    result = table(models.behaviour_segments(spark, source_dir))
    assert list(result.segment) == [0, 1, 2] * 3 and result.distance.max() < 1e-9
