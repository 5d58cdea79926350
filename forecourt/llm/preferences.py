"""Formats pairs of chosen and rejected conversations for preference training, using the DataFrame API."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.corpus import text_or_empty
from forecourt.operators.ranking import with_running_total
from forecourt.operators.skew import transform_by_key

UNKNOWN_ROLE = "unknown"

_UNNUMBERED_TURN = (1 << 63) - 1
_MESSAGE_SORT_COLUMNS = ("turn", "role", "beginning", "text_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a message as ``opening``, role, newline, text, ``closing``, newline.

    Loss is computed on the text and ``closing`` marker of messages from ``trained_roles``. Defaults to ChatML markers.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)


def build_preference_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    messages_per_row: int = 2048,
) -> DataFrame:
    """Render each conversation pair as a shared ``prompt`` plus ``chosen`` and ``rejected`` completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The prompt is the longest
    common prefix of turns. It contains ``prompt_messages`` messages and is excluded from the loss. ``chosen_loss``
    and ``rejected_loss`` list the ``(start, end)`` code point ranges of each completion that count towards the loss.
    ``usable`` is true if both lists are non-empty, so it is false for identical conversations or a missing side.

    Rows are deduplicated. Distinct messages with the same turn number are ordered by role, first 32 characters and
    hash, and are part of the prompt only if all of them are shared. Null turns sort last, null roles become
    ``unknown``, null texts become empty, and rows with a null ``conv_id`` are dropped. Template markers inside a
    message are escaped by inserting a space, so message content cannot inject a turn.

    Each pair normally produces one row with ``part`` 0. A pair with more than ``messages_per_row`` messages is split
    into multiple parts rather than truncated. Their texts concatenate in order; ranges and flags are per part.
    Parts are split by message count, so the limit holds regardless of turn numbering.
    """
    if messages_per_row < 1:
        raise ValueError("a row needs room for at least one message")
    messages = _normalize_messages(chosen, True).unionByName(
        _normalize_messages(rejected, False)
    )
    first_diff_turn = F.min(F.when(F.expr("in_chosen != in_rejected"), F.col("turn")))

    def group_regular_keys(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("conv_id").orderBy(*_MESSAGE_SORT_COLUMNS)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_columns = {
            "before": F.row_number().over(window) - 1,
            "fork": first_diff_turn.over(full_window),
        }
        return _group_into_parts(
            _align_messages(df).withColumns(window_columns), messages_per_row
        )

    def group_skewed_keys(df: DataFrame) -> DataFrame:
        numbered = with_running_total(
            _align_messages(df), ["conv_id"], _MESSAGE_SORT_COLUMNS, F.lit(1)
        )
        # Safe to broadcast: one row per skewed key, and there are at most a few thousand of those.
        first_diffs = numbered.groupBy("conv_id").agg(first_diff_turn.alias("fork"))
        return _group_into_parts(
            numbered.join(F.broadcast(first_diffs), "conv_id"), messages_per_row
        )

    grouped = transform_by_key(
        messages, "conv_id", group_regular_keys, group_skewed_keys
    )
    rendered = grouped.withColumn(
        "messages", F.transform("messages", lambda msg: _render_message(msg, template))
    )
    pairs = rendered.selectExpr(
        "conv_id",
        "part",
        "filter(messages, m -> m.shared) AS prompt",
        "filter(messages, m -> m.in_chosen AND NOT m.shared) AS chosen",
        "filter(messages, m -> m.in_rejected AND NOT m.shared) AS rejected",
    )
    return pairs.select(
        "conv_id",
        "part",
        F.size("prompt").cast("long").alias("prompt_messages"),
        *(
            F.array_join(f"{name}.rendered", "").alias(name)
            for name in ("prompt", "chosen", "rejected")
        ),
        *(_loss_ranges(name).alias(f"{name}_loss") for name in ("chosen", "rejected")),
    ).withColumn("usable", F.expr("size(chosen_loss) > 0 AND size(rejected_loss) > 0"))


def _normalize_messages(turns: DataFrame, is_chosen: bool) -> DataFrame:
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_UNNUMBERED_TURN)).alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty().alias("text"),
        F.lit(is_chosen).alias("is_chosen"),
    )


def _align_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, flag which sides contain each, and add a compact key to sort by instead of the text."""
    return (
        messages.groupBy("conv_id", "turn", "role", "text")
        .agg(
            F.bool_or("is_chosen").alias("in_chosen"),
            F.bool_or(~F.col("is_chosen")).alias("in_rejected"),
        )
        .withColumns(
            {"beginning": F.substring("text", 1, 32), "text_hash": F.xxhash64("text")}
        )
    )


def _group_into_parts(numbered: DataFrame, messages_per_row: int) -> DataFrame:
    """Collect the sorted ``messages`` of each part, flagging those before the first differing turn as ``shared``."""
    is_shared = F.expr("(turn < fork) IS NOT FALSE").alias("shared")
    message = F.struct(
        *_MESSAGE_SORT_COLUMNS, "text", "in_chosen", "in_rejected", is_shared
    )
    part = F.floor(F.col("before") / messages_per_row).alias("part")
    return numbered.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    def escape(text: Column) -> Column:
        for marker in (template.opening, template.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    header = F.concat(F.lit(template.opening), escape(message["role"]), F.lit("\n"))
    return (
        message.withField(
            "rendered",
            F.concat(header, escape(message["text"]), F.lit(f"{template.closing}\n")),
        )
        .withField("header_length", F.length(header))
        .withField("trained", message["role"].isin(*template.trained_roles))
        .dropFields("text")
    )


def _loss_ranges(messages_column: str) -> Column:
    def accumulate_ranges(acc: Column, message: Column) -> Column:
        start = acc["length"]
        end = acc["length"] + F.length(message["rendered"])
        loss_range = F.struct(
            (start + message["header_length"]).alias("start"), (end - 1).alias("end")
        )
        ranges = F.when(
            message["trained"], F.array_append(acc["ranges"], loss_range)
        ).otherwise(acc["ranges"])
        return F.struct(end.alias("length"), ranges.alias("ranges"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start:int,end:int>>").alias("ranges"),
    )
    return F.aggregate(messages_column, initial, accumulate_ranges)["ranges"]
