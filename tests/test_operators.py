"""Test ranking, sequence, graph and nearest-neighbour operators against brute-force results."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import neighbours
from forecourt.operators.components import connected_components
from forecourt.operators.ranking import area_under_roc, with_running_total
from forecourt.operators.sequences import with_next_events
from forecourt.runtime import literal_frame
from tests.support import pairwise_auc, session_options, sorted_tuples


@pytest.fixture
def many_tasks(spark, as_if_large):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaab"), position, rng.randrange(4)) for position in range(500)
    ] + [("c", 0, 0)]
    df = literal_frame(spark, rows, "name string, position int, weight int")
    result = with_running_total(df, ["name"], [F.desc("position")], F.col("weight"))
    totals = Counter()
    expected = []
    for name, position, weight in reversed(rows):
        expected.append((name, position, weight, totals[name]))
        totals[name] += weight
    assert sorted_tuples(result.select(*df.columns, "before", "total")) == sorted(
        (*row, totals[row[0]]) for row in expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_area_under_roc_gives_ties_half_weight(spark):
    rng = random.Random(3)
    mixed_rows = [(rng.randrange(20) / 20, rng.randrange(2)) for _ in range(300)]
    rows = [("mixed", *row) for row in mixed_rows] + [
        ("all positive", 0.5, 1),
        ("all negative", 0.5, 0),
    ]
    result = area_under_roc(
        literal_frame(spark, rows, "name string, score double, label int"),
        ["name"],
        "label",
    )
    expected = {
        "mixed": pytest.approx(pairwise_auc(*zip(*mixed_rows))),
        "all positive": None,
        "all negative": None,
    }
    assert dict(sorted_tuples(result.select("name", "auc"))) == expected


@pytest.mark.usefixtures("many_tasks")
def test_next_events_handles_regular_and_skewed_keys(spark):
    rng = random.Random(4)
    start = datetime(2025, 3, 8)
    events = [
        (
            rng.choice([0, rng.randrange(40)]),
            start + timedelta(minutes=20 * rng.randrange(300)),
            kind,
        )
        for kind in rng.choices("ab", [9, 1], k=600)
    ]
    rows_with_nulls = [(0, None, "a"), (None, start, "b")]
    df = literal_frame(
        spark, events + rows_with_nulls, "key int, event_at timestamp_ntz, kind string"
    )

    def find_next_time(key, after, kind):
        return min(
            (
                ts
                for event_key, ts, event_kind in events
                if (event_key, event_kind) == (key, kind) and ts > after
            ),
            default=None,
        )

    expected = {
        (
            key,
            ts,
            (key, ts, "a") in events,
            find_next_time(key, ts, "a"),
            find_next_time(key, ts, "b"),
        )
        for key, ts, _ in events
    }
    result = with_next_events(df, "key", ["a", "b"]).select(
        "key", "event_at", "is_a", "next_a", "next_b"
    )
    assert Counter(sorted_tuples(result)) == Counter(expected)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(5).sample(range(-100, 100), 200)
    star = range(1000, 1300)
    cycle = [2000, 2002, 2001, 2000]
    pairs = [
        *pairwise(chain),
        *((node, star[-1]) for node in star[:-1]),
        *pairwise(cycle),
        *pairwise(cycle),
    ]
    edges = literal_frame(
        spark, [(max(pair), min(pair)) for pair in pairs], "high bigint, low bigint"
    )
    expected = {
        (node, min(nodes))
        for nodes in (chain, star, cycle)
        for node in nodes
        if node != min(nodes)
    }
    assert sorted_tuples(connected_components(edges)) == sorted(expected)


@pytest.mark.parametrize("candidate_count", [0, 3, 1500])
def test_nearest_neighbours_are_exact_across_cells_and_blocks(
    spark, monkeypatch, candidate_count
):
    monkeypatch.setattr(neighbours, "CELL_CANDIDATES", 64)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(6)

    def generate_points(count):
        """Generate 3D points: a third are identical, and the rest lie on a coarse grid in two dimensions."""
        points = np.column_stack(
            [rng.normal(size=count), rng.integers(0, 3, (count, 2))]
        )
        points[: count // 3] = [0.5, 1, 1]
        return points

    def to_dataframe(points):
        return literal_frame(
            spark, enumerate(points.tolist()), "id bigint, point array<double>"
        )

    queries = np.vstack([generate_points(200), [[50, -50, 9]]])
    candidates = generate_points(candidate_count)
    expected = []
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm(candidates - query, axis=1)
        for rank, match_id in enumerate(
            np.argsort(distances, kind="stable")[:5], start=1
        ):
            expected.append(
                (query_id, rank, match_id, pytest.approx(distances[match_id]))
            )
    result = neighbours.nearest_neighbours(
        to_dataframe(queries), to_dataframe(candidates), 5
    )
    assert (
        sorted_tuples(result.select("id", "match_rank", "match_id", "distance"))
        == expected
    )
