"""Groups near-duplicate documents by LSH banding of min-max signatures, verifying links on the full shingle sets.

No step enumerates all pairs in a bucket:

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Each candidate is compared with its hub, the most central document that shares a bucket with it. This connects a
   cluster of near duplicates of any size in linear time.
3. If a bucket still contains documents not known to be connected, those outside its largest component are
   compared with all its members. No documents that share a bucket are left unchecked.

Comparisons run in tiles of bounded size, and each tile returns one link per document instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import select_texts, exclude_documents
from forecourt.llm.minmax import (
    ShingleSets,
    band_keys,
    find_component_roots,
    min_max_signatures,
    build_shingle_sets,
)
from forecourt.llm.words import from_binary, text_chunks, to_binary
from forecourt.operators.components import connected_components
from forecourt.operators.skew import lookup_join, salted_join
from forecourt.runtime import materialize_as_table


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard threshold for linking documents, and the LSH settings for candidate generation.

    With the defaults, a pair at exactly 80 percent similarity has a false negative rate of about one in two million.
    ``block_documents`` is the number of short documents per side of a tile; long documents count as several.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6
    block_documents: int = 128

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.block_documents)
            < 1
        ):
            raise ValueError("shingles, bands and blocks need a size of at least 1")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")
        if self.bands * self.band_rows % 2:
            raise ValueError(
                "each permutation gives two values, so bands * band_rows must be even"
            )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    A null or blank text has no shingles and matches nothing. Texts are compared in full, regardless of length.
    Rows with the same id are treated as one document and each gets its result. Rows with a null id are dropped,
    and other columns are ignored.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    signatures = _with_canonical_node(
        materialize_as_table(_compute_signatures(texts, config))
    )
    candidates = _find_candidates(signatures.filter("node = doc_id AND n_shingles > 0"))
    candidate_texts = lookup_join(
        texts, candidates.select("doc_id"), "doc_id", how="left_semi"
    )
    sets = materialize_as_table(_compute_shingle_sets(candidate_texts, config))

    links = _verify_candidate_links(_group_by_hub_document(candidates), sets, config)
    unresolved = _group_unresolved_buckets(candidates, links)
    if not unresolved.isEmpty():
        links = links.union(
            _verify_candidate_links(
                _prune_unmatchable_members(unresolved, sets, config), sets, config
            )
        )

    edges = links.select(
        F.greatest("doc_id", "root").alias("high"),
        F.least("doc_id", "root").alias("low"),
    )
    component = F.coalesce("root", "node")
    return lookup_join(
        signatures, connected_components(edges), "node", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share a retained id, the one that sorts first is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, config)
    doc_status = groups.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    excluded = materialize_as_table(doc_status.filter("NOT kept OR rows > 1"))
    remaining = exclude_documents(docs, excluded)
    duplicate_ids = excluded.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return remaining
    rows = lookup_join(
        docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row")),
        duplicate_ids,
        "doc_id",
    )
    return remaining.union(
        rows.groupBy("doc_id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                sets = build_shingle_sets(batch["text"][chunk], config.shingle_words)
                signatures = min_max_signatures(
                    sets, config.bands * config.band_rows // 2
                )
                keys = band_keys(signatures, config.bands).ravel()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_shingles": np.diff(sets.bounds),
                        "digest": [
                            xxhash.xxh3_128_digest(sets.values[a:b])
                            for a, b in pairwise(sets.bounds)
                        ],
                        "buckets": pa.ListArray.from_arrays(
                            np.arange(0, len(keys) + 1, config.bands), keys
                        ),
                    }
                )

    return texts.mapInArrow(
        hash_batches, "doc_id long, n_shingles long, digest binary, buckets array<long>"
    )


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                sets = build_shingle_sets(batch["text"][chunk], config.shingle_words)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "shingles": to_binary(*sets)}
                )

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles binary").distinct()


def _with_canonical_node(signatures: DataFrame) -> DataFrame:
    """Add ``node``: the smallest id among the documents with the same non-empty shingle set."""
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    digest_stats = by_digest.agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    canonical_ids = materialize_as_table(digest_stats.filter("n > 1").drop("n"))
    return lookup_join(signatures, canonical_ids, "digest", how="left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )


def _explode_buckets(docs: DataFrame) -> DataFrame:
    return docs.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with their shared ``buckets`` and those buckets' total size (``reach``)."""
    members = _explode_buckets(nodes.select("doc_id", "n_shingles", "buckets"))
    shared_buckets = materialize_as_table(
        members.groupBy("bucket").count().filter("count > 1")
    )
    return materialize_as_table(
        lookup_join(members, shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.sum("count").alias("reach"),
            F.collect_set("bucket").alias("buckets"),
        )
    )


def _group_by_hub_document(candidates: DataFrame) -> DataFrame:
    """Group candidates by hub, the document with the highest ``reach`` in their buckets. The hub is the only probe."""
    members = _explode_buckets(candidates)
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "doc_id")).alias("best")
    )
    hubs = materialize_as_table(
        hubs.selectExpr("bucket", "best.reach AS weight", "best.doc_id AS leader")
    )
    assignments = (
        lookup_join(members, hubs, "bucket")
        .groupBy("doc_id", "n_shingles")
        .agg(F.max(F.struct("weight", "leader"))["leader"].alias("group"))
        .filter("group != doc_id")
    )
    group_members = assignments.selectExpr(
        "group",
        "inline(array((doc_id AS doc_id, n_shingles AS n_shingles), (group AS doc_id, 0L AS n_shingles)))",
    )
    return materialize_as_table(
        group_members.distinct().withColumn("probe", F.col("doc_id") == F.col("group"))
    )


def _group_unresolved_buckets(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Build comparison groups from multi-component buckets, merging those with the same largest component."""
    roots = materialize_as_table(
        links.groupBy("doc_id").agg(F.min("root").alias("root"))
    )
    members = _explode_buckets(
        lookup_join(candidates, roots, "doc_id", how="left").withColumn(
            "root", F.coalesce("root", "doc_id")
        )
    )
    unresolved_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("group"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    group_members = lookup_join(
        members, materialize_as_table(unresolved_buckets.drop("classes")), "bucket"
    )
    is_probe = (F.col("root") != F.col("group")).alias("probe")
    return materialize_as_table(
        group_members.select("group", "doc_id", "n_shingles", is_probe).distinct()
    )


def _prune_unmatchable_members(
    groups: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune groups with many probes, typically caused by shared passages or edited copies, without losing any links.

    A shingle unique to one member cannot be in any intersection. This gives an upper bound on a member's similarity
    to the best partner of each set size. Members whose bound is below the threshold for every size are dropped.
    """

    def decode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = from_binary(batch["shingles"], np.int64)
            yield batch.drop_columns("shingles").append_column(
                "shingles", pa.ListArray.from_arrays(bounds, values)
            )

    large_groups = materialize_as_table(
        _block_counts(groups, config).filter("probe_blocks > 1").select("group")
    )
    if large_groups.isEmpty():
        return groups
    members = (
        lookup_join(groups, large_groups, "group")
        .join(sets, "doc_id")
        .select("group", "doc_id", "shingles")
    )
    # Append a null sentinel shingle to each member, so that it keeps a row even if it has no unique shingles.
    overlap_stats = materialize_as_table(
        members.mapInArrow(
            decode_shingles, "group long, doc_id long, shingles array<long>"
        )
        .selectExpr(
            "group",
            "doc_id",
            "size(shingles) AS size",
            "explode(array_append(shingles, NULL)) AS shingle",
        )
        .groupBy("group", "shingle", F.expr("if(shingle IS NULL, doc_id, NULL)"))
        .agg(
            F.count("shingle").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter("holders <= 1")
        .groupBy("group", "doc_id", "size")
        .agg(F.expr("size - sum(holders)").alias("shared"))
    )
    by_size = overlap_stats.groupBy("group", "size").agg(
        F.max("shared").alias("shared")
    )
    partners = by_size.groupBy("group").agg(
        F.collect_list(F.struct("size", "shared")).alias("partners")
    )
    percent = config.percent
    can_match = f"exists(partners, p -> {100 + percent} * least(shared, p.shared) >= {percent}L * (size + p.size))"
    unmatchable = salted_join(overlap_stats, partners, ["group"]).filter(
        f"NOT {can_match}"
    )
    return materialize_as_table(
        groups.join(unmatchable, ["group", "doc_id"], "left_anti")
    )


def _block_counts(groups: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the number of probe blocks and non-probe blocks for each group."""

    def count_blocks(condition: Column) -> Column:
        load = F.sum(F.when(condition, 1 + F.col("n_shingles") / 2048).otherwise(0))
        return F.least(F.ceil(load / config.block_documents), F.count_if(condition))

    is_probe = F.col("probe")
    return groups.groupBy("group").agg(
        count_blocks(is_probe).alias("probe_blocks"),
        count_blocks(~is_probe).alias("other_blocks"),
    )


def _verify_candidate_links(
    groups: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each group's probes with all its members. Returns ``(doc_id, root)`` for connected documents."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        members = tile.sort_by([("probe", "descending"), ("doc_id", "ascending")])
        ids = members["doc_id"].to_numpy()
        shingles = members["shingles"].combine_chunks()
        roots = ids[
            find_component_roots(
                ShingleSets(*from_binary(shingles, np.uint64)), config.percent
            )
        ]
        return pa.table({"doc_id": ids[roots != ids], "root": roots[roots != ids]})

    # Probe blocks are numbered first. A tile pairs a probe block with any block.
    block_expr = "if(probe, pmod(xxhash64(doc_id), probe_blocks), probe_blocks + pmod(xxhash64(doc_id), other_blocks))"
    partners_expr = (
        "sequence(0, if(probe, probe_blocks + other_blocks, probe_blocks) - 1)"
    )
    tile_assignments = (
        lookup_join(
            groups,
            materialize_as_table(
                _block_counts(groups, config).filter("probe_blocks > 0")
            ),
            "group",
        )
        .selectExpr(
            "group",
            "doc_id",
            "probe",
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
        .selectExpr(
            "group",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "doc_id",
            "probe",
        )
    )
    # Unlike hash partitioning, range partitioning balances rows across tasks even when tile sizes differ by 100x.
    tile_keys = ["group", "low", "high"]
    tiles = (
        salted_join(tile_assignments, sets, ["doc_id"])
        .repartitionByRange(*tile_keys)
        .groupBy(*tile_keys)
    )
    return materialize_as_table(
        tiles.applyInArrow(find_tile_links, "doc_id long, root long")
    )
