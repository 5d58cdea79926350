"""Exact k-nearest-neighbour join for low-dimensional points.

A k-d tree partitions the space into cells with similar candidate counts. Each query first searches its own cell
to get an upper bound on the search radius, then searches only the other cells within that radius.
Queries and candidates are shuffled into blocks of bounded size, and each block returns only its top matches per query.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.runtime import materialize

# Pickle this module by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_CANDIDATES = 512

# The tree is fitted on a sample of at most about MAX_CELLS * SAMPLE_PER_CELL points.
MAX_CELLS = 16_384
SAMPLE_PER_CELL = 32

# A cell with more queries or candidates than this is split into multiple blocks.
BLOCK_ROWS = 16_384

# Number of pairwise distances a task holds in memory at a time.
DISTANCE_BATCH_SIZE = 1_000_000


class KDTree(NamedTuple):
    """An array-backed k-d tree. An internal node's children are ``child`` and ``child + 1``; a leaf has child -1."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: int, min_size: int) -> KDTree:
        """Build a tree by splitting nodes larger than ``leaf_size``, never creating a leaf below ``min_size``."""
        nodes, node_points = [], [sample]
        while len(nodes) < len(node_points):
            points, node_points[len(nodes)] = node_points[len(nodes)], None
            split = (
                _find_best_split(points, min_size) if len(points) > leaf_size else None
            )
            nodes.append((0, 0.0, -1) if split is None else (*split, len(node_points)))
            if split is not None:
                left_mask = points[:, split[0]] <= split[1]
                node_points += [points[left_mask], points[~left_mask]]
        return cls(*(np.array(column) for column in zip(*nodes)))

    def within(self, points: np.ndarray, radii: np.ndarray) -> list[np.ndarray]:
        """Return the leaves that may hold a neighbour within each point's radius. Radius 0 gives its own leaf."""
        point_indices = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=int)
        matched_indices, matched_leaves = [], []
        while len(point_indices):
            is_leaf = self.child[nodes] < 0
            matched_indices.append(point_indices[is_leaf])
            matched_leaves.append(nodes[is_leaf])
            point_indices = point_indices[~is_leaf]
            nodes = nodes[~is_leaf]
            offset = points[point_indices, self.axis[nodes]] - self.cut[nodes]
            left_mask = offset <= radii[point_indices]
            right_mask = offset > -radii[point_indices]
            point_indices = np.concatenate(
                [point_indices[left_mask], point_indices[right_mask]]
            )
            nodes = np.concatenate(
                [self.child[nodes[left_mask]], self.child[nodes[right_mask]] + 1]
            )
        point_indices = np.concatenate(matched_indices)
        leaves = np.concatenate(matched_leaves)
        return np.split(
            leaves[np.argsort(point_indices)],
            np.cumsum(np.bincount(point_indices))[:-1],
        )


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``(id, match_id, distance, match_rank)`` for each query's ``k`` nearest candidates, breaking ties by id.

    Both DataFrames must have a unique bigint ``id`` and a ``point`` array of finite doubles.
    """
    # Among candidates with identical coordinates, only the k smallest ids can ever be selected.
    duplicate_rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    candidates = materialize(
        candidates.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k)
        .drop("copy")
    )
    broadcast_tree = queries.sparkSession.sparkContext.broadcast(
        tuple(_build_kd_tree(candidates, k))
    )
    own_cell = _cells_within_radius(broadcast_tree, F.lit(0.0))[0]
    candidates = materialize(candidates.withColumn("cell", own_cell))
    queries = materialize(queries.withColumn("cell", own_cell))

    own_cell_matches = materialize(
        _top_k_matches(_search_cells(queries, candidates, k), k)
    )
    radii = own_cell_matches.groupBy("id").agg(
        (F.max("distance") * (1 + 1e-9)).alias("radius")
    )
    cross_cell_queries = materialize(
        queries.join(radii, "id")
        .withColumn(
            "visited", F.explode(_cells_within_radius(broadcast_tree, F.col("radius")))
        )
        .where("visited != cell")
        .selectExpr("id", "point", "radius", "visited AS cell")
    )
    return _top_k_matches(
        own_cell_matches.drop("match_rank").union(
            _search_cells(cross_cell_queries, candidates, k)
        ),
        k,
    )


def _build_kd_tree(candidates: DataFrame, k: int) -> KDTree:
    """Fit a k-d tree with at least ``k`` sampled candidates per cell, unless it has only one cell."""
    candidate_count = max(candidates.count(), 1)
    target_cell_count = min(MAX_CELLS, -(-candidate_count // CELL_CANDIDATES))
    fraction = min(1.0, target_cell_count * SAMPLE_PER_CELL / candidate_count)
    sample = (
        candidates.sample(fraction, seed=0)
        .select("point")
        .toArrow()["point"]
        .to_pylist()
    )
    return KDTree.fit(np.array(sample), SAMPLE_PER_CELL, k)


def _find_best_split(points: np.ndarray, min_size: int) -> tuple[int, float] | None:
    """Return the most balanced ``(axis, threshold)`` split on the highest-variance splittable axis, or None.

    The threshold separates two adjacent distinct values.
    """
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])
        split_indices = np.flatnonzero(np.diff(values)) + 1
        split_indices = split_indices[
            (split_indices >= min_size) & (split_indices <= len(values) - min_size)
        ]
        if len(split_indices):
            best_index = split_indices[
                np.argmin(np.abs(split_indices - len(values) / 2))
            ]
            midpoint = (values[best_index - 1] + values[best_index]) / 2
            return int(axis), float(
                midpoint if midpoint < values[best_index] else values[best_index - 1]
            )
    return None


def _cells_within_radius(broadcast_tree: Broadcast[tuple], radius: Column) -> Column:
    @F.pandas_udf("array<int>")
    def find_cells(points: pd.Series, radii: pd.Series) -> pd.Series:
        return pd.Series(
            KDTree(*broadcast_tree.value).within(np.stack(points), radii.to_numpy())
        )

    return find_cells("point", radius)


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find each query's nearest candidates in its assigned cell, limited to its ``radius`` if present."""

    def count_parts_per_cell(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(output_col)
        )

    part_counts = F.broadcast(
        count_parts_per_cell(queries, "query_parts").join(
            count_parts_per_cell(candidates, "candidate_parts"), "cell"
        )
    )

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(part_counts, "cell").select(
            F.col("cell").alias("block_cell"),
            F.pmod(F.hash("id"), F.col(f"{side}_parts")).alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
            *df.drop("cell").columns,
        )

    def search_block(
        queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return _find_nearest_in_cell(queries_pdf, candidates_pdf, k)

    block_keys = ["block_cell", "query_part", "candidate_part"]
    return (
        assign_blocks(queries, "query", "candidate")
        .groupBy(*block_keys)
        .cogroup(assign_blocks(candidates, "candidate", "query").groupBy(*block_keys))
        .applyInPandas(search_block, "id bigint, match_id bigint, distance double")
    )


def _find_nearest_in_cell(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidate_points = np.stack(candidates["point"])
    candidate_ids = candidates["id"].to_numpy()
    batch_size = max(1, DISTANCE_BATCH_SIZE // len(candidate_points))
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries.iloc[start : start + batch_size]
        query_points = np.stack(batch["point"])
        distances = np.sqrt(
            sum(
                (query_points[:, [axis]] - candidate_points[:, axis]) ** 2
                for axis in range(candidate_points.shape[1])
            )
        )
        kth_index = min(k, len(candidate_points)) - 1
        max_distances = np.minimum(
            np.partition(distances, kth_index, axis=1)[:, kth_index],
            np.asarray(batch.get("radius", np.inf)),
        )
        query_indices, match_indices = np.nonzero(distances <= max_distances[:, None])
        query_ids = batch["id"].to_numpy()[query_indices]
        results.append(
            pd.DataFrame(
                {
                    "id": query_ids,
                    "match_id": candidate_ids[match_indices],
                    "distance": distances[query_indices, match_indices],
                }
            )
        )
    return pd.concat(results)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "match_id"))
    return matches.withColumn("match_rank", rank).where(F.col("match_rank") <= k)
