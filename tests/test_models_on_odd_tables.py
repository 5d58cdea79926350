"""Test that model jobs return non-null, finite results on empty, tiny and edge-case inputs."""

import math

import pytest

from forecourt import models
from tests.support import run_selected_jobs

pytestmark = pytest.mark.parametrize(
    "job",
    [
        models.activation_model_selection,
        models.activated_lookalikes,
        models.activation_cross_validation,
        models.activation_drivers,
        models.activation_model_evaluation,
        models.activation_score_reasons,
        models.activation_scores,
        models.behaviour_segments,
        models.campaign_target_list,
        models.email_activation_uplift,
        models.time_to_activation_model,
        models.walk_forward_scores,
    ],
)

NULLABLE_COLUMNS = {"auc", "feature_value"}


@pytest.fixture(scope="module")
def with_no_users(request, spark, empty):
    return run_selected_jobs(request, spark, empty)


@pytest.fixture(scope="module")
def with_six_users(request, spark, worked_example):
    return run_selected_jobs(request, spark, worked_example)


@pytest.fixture(scope="module")
def with_awkward_users(request, spark, awkward):
    return run_selected_jobs(request, spark, awkward)


def assert_no_missing_values(result):
    assert result.num_rows > 0
    for column in set(result.column_names) - NULLABLE_COLUMNS:
        for value in result[column].to_pylist():
            assert (
                math.isfinite(value) if isinstance(value, float) else value is not None
            ), column


def test_empty_input_returns_no_rows_with_same_schema(
    with_no_users, with_six_users, job
):
    empty_result = with_no_users[job].result()
    populated_result = with_six_users[job].result()
    assert empty_result.num_rows == 0
    assert (empty_result.schema.names, empty_result.schema.types) == (
        populated_result.schema.names,
        populated_result.schema.types,
    )


def test_tiny_input_produces_no_missing_values(with_six_users, job):
    assert_no_missing_values(with_six_users[job].result())


def test_edge_case_input_produces_no_missing_values(with_awkward_users, job):
    assert_no_missing_values(with_awkward_users[job].result())
