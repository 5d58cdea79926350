"""Resolves prefixed keys, email contacts and devices to one numeric ``user_id``.

Links are never deduplicated: a duplicate link counts its events again, and the events of a shared key are
attributed to every linked user.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.config import SourceCodes
from forecourt.functions.codes import parse_numeric_id, user_id_of
from forecourt.operators.shuffles import estimate_task_count
from forecourt.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    find_heavy_keys_in_sample,
    salted_join,
    sample_fraction,
)
from forecourt.runtime import materialize, has_small_input

log = logging.getLogger(__name__)

_MALFORMED_KEY_CONDITION = "user_key IS NOT NULL AND user_id IS NULL"


class MalformedKeyError(ValueError):
    """Raised in strict mode when a user key cannot be parsed into a user id."""


class KeyProfile(NamedTuple):
    """Result of profiling a table's keys: a superset of the rows with malformed keys, and the heavy user ids."""

    suspects: DataFrame
    heavy: HeavyKeys


def profile_keys(facts: DataFrame) -> KeyProfile:
    """Detect malformed keys and heavy (skewed) users in a single scan. The scan is skipped for small tables."""
    if has_small_input(facts):
        return KeyProfile(facts, {})
    keys_df = facts.select(
        "user_key",
        "user_id",
        (F.rand(0) < sample_fraction(facts.sparkSession)).alias("sampled"),
    )
    sampled_or_malformed_df = materialize(
        keys_df.filter(f"sampled OR {_MALFORMED_KEY_CONDITION}")
    )
    sample_df = sampled_or_malformed_df.filter("sampled AND user_id IS NOT NULL")
    return KeyProfile(
        sampled_or_malformed_df,
        find_heavy_keys_in_sample(
            sample_df, "user_id", tasks=estimate_task_count(facts)
        ),
    )


def with_user_id(facts: DataFrame, codes: SourceCodes) -> DataFrame:
    """Add ``user_id``, parsed from ``user_key``. It is null if the key is null or malformed."""
    # Explode a single-element array so each key is parsed once. With a plain column, Spark would inline the
    # parsing into every downstream filter on the id, including the filters it infers from joins.
    return facts.withColumn(
        "user_id", F.explode(F.array(user_id_of(F.col("user_key"), codes)))
    )


def report_malformed_keys(
    tables: Mapping[str, DataFrame], strict: bool = False
) -> dict[str, int]:
    """Count each table's rows that have a ``user_key`` but no ``user_id``. Warn about any, or raise if ``strict``.

    For a pre-aggregated table, the ``rows`` column gives the number of source rows that each row represents.
    """
    malformed_dfs = []
    for name, facts in tables.items():
        weight = F.col("rows") if "rows" in facts.columns else F.lit(1)
        malformed_dfs.append(
            facts.filter(_MALFORMED_KEY_CONDITION).select(
                F.lit(name).alias("table"), "user_key", weight.alias("rows")
            )
        )
    summary_df = (
        reduce(DataFrame.union, malformed_dfs)
        .groupBy("table")
        .agg(F.sum("rows"), F.max("user_key"))
    )
    summary_rows = sorted(summary_df.collect())
    if summary_rows:
        details = "; ".join(
            f"{row_count} in {table}, such as {example!r}"
            for table, row_count, example in summary_rows
        )
        if strict:
            raise MalformedKeyError(f"rows with a malformed user key: {details}")
        log.warning("rows with a malformed user key count for nobody: %s", details)
    return dict.fromkeys(tables, 0) | {
        table: row_count for table, row_count, _ in summary_rows
    }


def contact_links(contacts: DataFrame) -> DataFrame:
    """Return the non-null ``(contact_key, user_id)`` links. Keys are lower-cased but not trimmed."""
    user_id = parse_numeric_id(F.col("user_ref"))
    links = contacts.select(
        F.lower("contact_key").alias("contact_key"), user_id.alias("user_id")
    )
    return links.filter("contact_key IS NOT NULL AND user_id IS NOT NULL")


def device_links(devices: DataFrame) -> DataFrame:
    """Return the non-null ``(device_id, user_id)`` links."""
    return devices.select("device_id", "user_id").filter(
        "device_id IS NOT NULL AND user_id IS NOT NULL"
    )


def resolve_user_ids(events: DataFrame, links: DataFrame, join_key: str) -> DataFrame:
    """Add ``user_id`` to raw events, producing one row per matching link. Handles skew on either side."""
    return salted_join(
        events, links, [join_key], right_heavy=find_heavy_keys(links, join_key)
    )


def resolve_totals(
    totals: DataFrame,
    links: DataFrame,
    join_key: str,
    users: DataFrame | None = None,
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Like ``resolve_user_ids``, but for events pre-aggregated to a few rows per key, such as one per day.

    If ``users`` is given, only their links are used and their columns are added. Users are joined to the
    links first, so the events are never shuffled by user. ``tasks`` is as in ``salted_join``.
    """
    user_links = links if users is None else salted_join(links, users, ["user_id"])
    return salted_join(
        user_links,
        totals,
        [join_key],
        left_heavy=find_heavy_keys(links, join_key, tasks=tasks),
        tasks=tasks,
    )
