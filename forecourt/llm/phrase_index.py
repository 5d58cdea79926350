"""A positional inverted index with exact phrase and proximity search, built on the DataFrame API.

As in search engines, the index is sharded by document: each input split becomes one Parquet file sorted by term.
Building it requires no shuffle, and no task ever holds an entire posting list, even for very frequent terms.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.corpus import select_texts, text_or_empty
from forecourt.operators.skew import lookup_join
from forecourt.runtime import materialize_as_table

# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[a-z\x80-\x{10FFFF}A-Z0-9]+"

POSTINGS_SCHEMA = "term long, doc_id long, position int"

# Number of a phrase's rarest terms whose posting lists are intersected before any other list is read.
SEED_TERMS = 2

# Large enough to dictionary-encode all terms in a shard, so the term column takes only a few bits per posting.
_WRITE_OPTIONS = {"parquet.dictionary.page.size": str(32 << 20)}


def extract_words(text: Column | str) -> Column:
    """Split text into words, preserving case. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def hash_term(word: Column) -> Column:
    """Hash a word to a 64-bit term id, lowercasing ASCII letters only."""
    ascii_lower = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(
        F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
            ascii_lower
        )
    )


def build_index(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a ``(term, doc_id, position)`` posting for every word of every document and return the postings.

    Pass a new directory as ``output_dir`` to keep the index after the application exits. Positions are zero-based,
    and a document without words gets one posting with a null position. Rows with a null id are dropped, rows that
    share an id are treated as one document, and other columns are ignored.
    """
    words = (
        select_texts(docs)
        .dropna()
        .select(
            "doc_id",
            F.posexplode_outer(extract_words("text")).alias("position", "word"),
        )
    )
    postings = words.select(
        hash_term(F.col("word")).alias("term"), "doc_id", "position"
    )
    sorted_postings = postings.sortWithinPartitions("term")
    if output_dir is None:
        return materialize_as_table(sorted_postings, **_WRITE_OPTIONS)
    sorted_postings.write.options(**_WRITE_OPTIONS).parquet(str(output_dir))
    return read_index(docs.sparkSession, str(output_dir))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the postings written by ``build_index``."""
    return spark.read.schema(POSTINGS_SCHEMA).parquet(path)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_words)`` for every indexed document."""
    return index.groupBy("doc_id").agg(
        F.zeroifnull(F.max("position") + 1).cast("long").alias("n_words")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Return ``(phrase_id, doc_id, first_position, last_position, exact)`` for every phrase match.

    ``phrases`` has a scalar ``phrase_id``, which need not be unique, and an array of ``words``. Each word may be up
    to ``slack`` positions from its expected position relative to the phrase's rarest word; the nearest occurrence
    is used. Empty phrases never match.
    """
    if slack < 0:
        raise ValueError("slack cannot be negative")
    terms = _rank_terms_by_rarity(index, phrases)
    shift = F.explode(
        F.when(F.col("rarity") == 1, F.array(F.lit(0))).otherwise(
            F.lit([*range(-slack, slack + 1)])
        )
    )
    match_keys = ["phrase", "phrase_id", "length", "doc_id", "start"]

    # Subtracting a term's offset from its positions gives the candidate start positions of the phrase.
    candidates = materialize_as_table(
        lookup_join(index, terms.filter(F.col("rarity") <= SEED_TERMS), "term")
        .withColumn("shift", shift)
        .groupBy(
            "phrase",
            "length",
            "doc_id",
            F.expr("position - offset - shift").alias("start"),
        )
        .agg(F.expr("bit_count(bit_or(shiftleft(1, rarity)))").alias("lists"))
        .filter(F.col("lists") == F.least("length", F.lit(SEED_TERMS)))
        .select("phrase", "doc_id", "start")
    )

    # Restrict the long posting lists of the remaining terms to the candidate documents.
    postings = lookup_join(
        index, terms.select("term").distinct(), "term", how="left_semi"
    )
    pruned = lookup_join(
        postings,
        materialize_as_table(candidates.select("doc_id").distinct()),
        "doc_id",
        how="left_semi",
    )
    expected_terms = lookup_join(candidates, terms, "phrase").withColumn("shift", shift)
    return (
        expected_terms.withColumn("position", F.expr("start + offset + shift"))
        .join(pruned, ["doc_id", "position", "term"], "left_semi")
        .groupBy(*match_keys, "offset")
        .agg(F.expr("min_by(position, abs(shift + 0.25))").alias("position"))
        .groupBy(*match_keys)
        .agg(
            F.count("*").alias("found"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            F.expr("bool_and(position = start + offset)").alias("exact"),
        )
        .filter("found = length")
        .select("phrase_id", "doc_id", "first_position", "last_position", "exact")
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each phrase's terms with ``offset`` and ``rarity`` (1 = rarest), dropping phrases with unindexed terms."""
    with_ids = phrases.select(
        "phrase_id", "words", F.monotonically_increasing_id().alias("phrase")
    )
    words = with_ids.select(
        "*",
        F.size("words").alias("length"),
        F.posexplode("words").alias("offset", "word"),
    )
    terms = materialize_as_table(
        words.withColumn("term", hash_term(F.col("word"))).drop("words", "word")
    )
    postings = lookup_join(
        index.select("term"), terms.select("term").distinct(), "term", how="left_semi"
    )
    frequencies = materialize_as_table(postings.groupBy("term").count())
    rarity_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return materialize_as_table(
        lookup_join(terms, frequencies, "term", how="left")
        .withColumns(
            {
                "rarity": F.row_number().over(rarity_window),
                "fewest": F.first("count").over(rarity_window),
            }
        )
        .filter("fewest > 0")
        .drop("count", "fewest")
    )
