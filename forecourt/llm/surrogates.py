"""Replaces PII and credentials with realistic surrogates that are consistent across a corpus.

All formatting variants of an entity map to the same surrogate in every document, and no two entities share one. A
surrogate never matches a real value elsewhere in the corpus, except for given names, which are permuted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecourt.llm.corpus import text_or_empty
from forecourt.llm.entities import GIVEN_NAMES, PiiDetector
from forecourt.llm.surrogate_values import SurrogateGenerator, match_formatting
from forecourt.operators.skew import lookup_join
from forecourt.runtime import materialize_as_table

_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)
_MENTIONS_TYPE = pa.list_(pa.struct([*_SPANS_TYPE.value_type, ("value", pa.string())]))
_REWRITTEN_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})

_ENTITY_KEY = ("kind", "value")

# Join key that identifies a text even if ids are null or duplicated. The id spreads identical texts across partitions.
_TEXT_KEY = ["id", "text_hash"]


def replace_personal_data(
    docs: DataFrame,
    key: bytes | None = None,
    *,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
    spans_column: str | None = None,
    length_column: str = "n_chars",
) -> DataFrame:
    """Replace PII throughout ``text`` with surrogates, preserving all rows and columns of ``docs``.

    If set, ``spans_column`` is added or overwritten with the ``(start, end, kind)`` of each surrogate, as code point
    offsets into the new text. If ``length_column`` exists, it is updated for each rewritten text. Texts without
    entities, including null and empty ones, are unchanged. Duplicate rows and rows with a null id are rewritten like
    any other.

    If ``key`` is omitted, it is derived from all detected entities, so reruns on the same corpus are deterministic.
    Pass an explicit key to keep surrogates stable as the corpus grows, or to protect a corpus with few entities.
    """
    detector = PiiDetector(given_names)
    keyed_docs = docs.select(
        F.zeroifnull(F.col("doc_id").cast("long")).alias("id"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    mentions = materialize_as_table(_detect_mentions(keyed_docs, detector))
    entities = materialize_as_table(mentions.select(*_ENTITY_KEY).distinct())
    surrogates = assign_surrogates(
        entities, SurrogateGenerator(key or _derive_secret_key(entities), given_names)
    )
    edit = F.struct("start", "end", "kind", "surrogate")
    edits = (
        lookup_join(mentions, surrogates, *_ENTITY_KEY)
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_set(edit).alias("edits"))
    )

    rewritten = _rewrite_texts(keyed_docs, materialize_as_table(edits), detector)
    row = F.col("row").withField("text", F.col("new.text"))
    if length_column in docs.columns:
        old_len = F.col("row")[length_column]
        new_len = F.length("new.text").cast(docs.schema[length_column].dataType)
        row = row.withField(
            f"`{length_column}`",
            F.when(F.size("new.spans") > 0, new_len).otherwise(old_len),
        )
    if spans_column:
        row = row.withField(f"`{spans_column}`", F.col("new.spans"))
    return rewritten.select(row.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Return a collision-free ``(kind, value, surrogate)`` mapping for distinct entities.

    Each round generates a candidate for every pending entity. Candidates that match a real value or an assigned
    surrogate are rejected. If several entities get the same candidate, it goes to the one with the smallest value.
    Any remaining entities, usually none, are retried in the next round.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                generator.propose,
                kinds.to_pylist(),
                values.to_pylist(),
                attempts.to_pylist(),
            ),
            pa.string(),
        )

    reserved = entities.where("kind != 'given_name'").withColumnRenamed(
        "value", "surrogate"
    )
    pending = entities
    assigned = entities.withColumn("surrogate", F.col("value")).limit(0)
    for attempt in count():
        candidates = pending.withColumn(
            "surrogate", generate_candidates(*_ENTITY_KEY, F.lit(attempt))
        )
        combined = candidates.unionByName(
            reserved.unionByName(assigned.drop("value")), allowMissingColumns=True
        )
        accepted = materialize_as_table(
            combined.groupBy("kind", "surrogate")
            .agg(
                F.min("value").alias("value"),
                F.bool_and(F.col("value").isNotNull()).alias("free"),
            )
            .where("free")
            .drop("free")
        )
        assigned = assigned.unionByName(accepted)
        if accepted.count() == pending.count():
            return assigned
        pending = materialize_as_table(
            pending.join(accepted, list(_ENTITY_KEY), "left_anti")
        )


def _detect_mentions(keyed_docs: DataFrame, detector: PiiDetector) -> DataFrame:
    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = batch.filter(
                pc.match_substring_regex(batch["text"], "|".join(detector.cues))
            )
            cue_matches = np.column_stack(
                [
                    pc.match_substring_regex(candidates["text"], cue)
                    for cue in detector.cues
                ]
            )
            mentions = [
                detector.mentions(text.as_py(), cues)
                for text, cues in zip(candidates["text"], cue_matches)
            ]
            yield candidates.drop_columns("text").append_column(
                "mentions", pa.array(mentions, _MENTIONS_TYPE)
            )

    texts = keyed_docs.select(*_TEXT_KEY, text_or_empty("row.text").alias("text"))
    schema = f"id long, text_hash long, mentions {from_arrow_type(_MENTIONS_TYPE).simpleString()}"
    return texts.mapInArrow(detect, schema).select(*_TEXT_KEY, F.inline("mentions"))


def _derive_secret_key(entities: DataFrame) -> bytes:
    digest = F.sha2(F.concat_ws(":", *_ENTITY_KEY), 256)
    parts = (
        F.bit_xor(F.conv(F.substring(digest, start, 15), 16, 10).cast("long"))
        for start in (1, 16, 31, 46)
    )
    return repr(tuple(entities.select(*parts).first())).encode()


def _rewrite_texts(
    keyed_docs: DataFrame, edits: DataFrame, detector: PiiDetector
) -> DataFrame:
    """Apply edits and return ``(row, new)``. Most texts match no cue pattern and bypass the join and its shuffle."""

    @F.arrow_udf("boolean")
    def has_cue(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, "|".join(detector.cues)).fill_null(False)

    @F.arrow_udf(from_arrow_type(_REWRITTEN_TYPE))
    def rewrite(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, edit_lists, strict=True)
        return pa.array(
            [
                _apply_edits(text.as_py(), row_edits.as_py() or [])
                for text, row_edits in pairs
            ],
            _REWRITTEN_TYPE,
        )

    unchanged = F.struct(
        "row.text", F.array().cast(from_arrow_type(_SPANS_TYPE)).alias("spans")
    )
    # Use a sort-merge join because edits grow with the corpus. Avoiding a broadcast also means each task needs one
    # Python worker instead of two.
    candidates = keyed_docs.where(has_cue("row.text")).join(
        edits.hint("merge"), _TEXT_KEY, "left"
    )
    return candidates.select(
        "row", rewrite("row.text", F.sort_array("edits")).alias("new")
    ).union(keyed_docs.where(~has_cue("row.text")).select("row", unchanged))


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for edit in edits:
        start = edit["start"]
        end = edit["end"]
        kind = edit["kind"]
        replacement = match_formatting(text[start:end], kind, edit["surrogate"])
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
