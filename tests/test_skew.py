"""Tests that skewed keys are detected and spread across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from forecourt.operators.history import join_per_user
from forecourt.operators.skew import (
    MAX_HEAVY_KEYS,
    find_heavy_keys,
    is_heavy,
    transform_by_key,
    repeat_rows,
    salted_join,
)
from forecourt.runtime import literal_frame, materialize
from tests.support import assert_same_rows, session_options, sorted_tuples


@pytest.fixture(autouse=True)
def separate_tasks(spark, as_if_large):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where user_id is 0 in 50% of rows and null in 10%."""
    user_id_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id END AS user_id"
    )
    return spark.range(6000, numPartitions=8).selectExpr(user_id_expr, "id AS fact")


def largest_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_heavy_keys_returns_only_skewed_keys(facts):
    heavy_keys = find_heavy_keys(facts, "user_id")
    assert sorted_tuples(
        facts.filter(is_heavy(heavy_keys, "user_id")).select("user_id").distinct()
    ) == [(None,), (0,)]
    assert sorted(heavy_keys.values()) == [4, 16]
    assert (
        find_heavy_keys(facts, "fact")
        == find_heavy_keys(facts.limit(0), "user_id")
        == {}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_df = literal_frame(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (-1, "e")],
        "user_id bigint, tag string",
    )
    assert_same_rows(
        salted_join(facts, lookup_df, ["user_id"], how),
        facts.join(lookup_df, "user_id", how),
    )


def test_salted_join_handles_skew_on_both_sides(spark, facts):
    links_df = spark.range(200).selectExpr(
        "CASE WHEN id < 30 THEN 0 WHEN id < 130 THEN 3 ELSE id END AS user_id", "id"
    )
    joined_df = salted_join(
        facts, links_df, ["user_id"], right_heavy=find_heavy_keys(links_df, "user_id")
    )
    assert_same_rows(joined_df, facts.join(links_df, "user_id"))


def test_salted_join_handles_max_heavy_keys(spark):
    users_df = spark.range(5000).toDF("user_id")
    hashes = users_df.limit(MAX_HEAVY_KEYS).select(F.xxhash64("user_id")).collect()
    assert_same_rows(
        salted_join(
            users_df,
            users_df,
            ["user_id"],
            left_heavy={key_hash: 3 for (key_hash,) in hashes},
        ),
        users_df,
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(facts):
    with pytest.raises(ValueError, match="would repeat"):
        salted_join(facts, facts, ["user_id"], "full")
    with pytest.raises(ValueError, match="same type"):
        salted_join(facts, facts.selectExpr("int(user_id) AS user_id"), ["user_id"])


def test_heavy_keys_are_split_across_partitions(spark, facts):
    users_df = spark.range(6000).toDF("user_id")

    def count_by_fact(df):
        return df.groupBy("user_id", "fact").count()

    assert largest_task_share(facts.join(users_df, "user_id")) > 0.5
    assert largest_task_share(salted_join(facts, users_df, ["user_id"])) < 0.3
    assert largest_task_share(transform_by_key(facts, "user_id", count_by_fact)) < 0.15
    assert largest_task_share(join_per_user(facts, users_df, count_by_fact)) < 0.15


def test_salting_is_deterministic_when_retry_reorders_rows(spark, facts):
    heavy_keys = find_heavy_keys(facts, "user_id")
    users_df = spark.range(6000).toDF("user_id")
    first_attempt_df, retry_df = (
        salted_join(df, users_df, ["user_id"], left_heavy=heavy_keys).withColumn(
            "task", F.spark_partition_id()
        )
        for df in (facts, materialize(facts.sortWithinPartitions(F.desc("fact"))))
    )
    assert_same_rows(first_attempt_df, retry_df)


def test_repeat_rows_produces_exact_counts_and_balanced_partitions(spark):
    counts = {"none": 0, "one": 1, "full chunk": 20, "one over": 21, "many": 5000}
    repeated_df = repeat_rows(
        literal_frame(spark, counts.items(), "name string, times bigint"), "times"
    )
    assert dict(sorted_tuples(repeated_df.groupBy("name").count())) == {
        name: n for name, n in counts.items() if n
    }
    assert largest_task_share(repeated_df) < 0.25
