"""Jobs that run the corpus operators on a directory of tables.

``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``
for some documents; ``benchmark`` has ``item_id`` and ``text``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import quality, toxicity, warc
from forecourt.llm.corpus import in_fold, read_table
from forecourt.llm.decontamination import compute_contamination
from forecourt.llm.language_model import fit_and_score
from forecourt.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from forecourt.llm.packing import pack_sequences, explode_sequence_pieces
from forecourt.llm.phrase_index import build_index
from forecourt.llm.surrogates import replace_personal_data
from forecourt.llm.vector_bins import PackingLimits

# Folds held out from training and used to evaluate the classifiers and the language model.
CLASSIFIER_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

# Plain documents contribute loss on every token and can be split anywhere, so gaps over 1% of a sequence are filled.
DOCUMENT_LIMITS = PackingLimits(
    tokens=2048, segments=256, loss_tokens=2048, max_padding=20
)

# Session config for the secret used to generate surrogates. Spark redacts options named "secret" from its logs.
SURROGATE_KEY_OPTION = "spark.forecourt.surrogate.secret"


def read_training_labels(spark: SparkSession, source: str, column: str) -> DataFrame:
    """Read ``(doc_id, label)`` from one column of ``labels``, excluding the test fold."""
    labels = read_table(spark, source, "labels").filter(~in_fold(CLASSIFIER_TEST_FOLD))
    return labels.select("doc_id", F.col(column).alias("label"))


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the session's secret key for generating surrogates, or None if it is not set."""
    return spark.conf.get(SURROGATE_KEY_OPTION, "").encode() or None


def near_duplicate_report(
    spark: SparkSession, source: str, *, shingle_words: int = 2
) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(
        read_table(spark, source, "documents"), SimilarityConfig(shingle_words)
    )


def contamination_report(
    spark: SparkSession, source: str, *, index_folder: str | None = None
) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    index = build_index(read_table(spark, source, "documents"), index_folder)
    item_list = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return compute_contamination(index, read_table(spark, source, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def archive_pages(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read the files back and list their records."""
    records = warc.read_archives(
        warc.write_archives(read_table(spark, source, "pages"), output)
    )
    page_id = warc.parse_page_id("record_id").alias("page_id")
    refers_to = warc.parse_page_id("refers_to").alias("refers_to")
    return records.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def packed_documents(
    spark: SparkSession, source: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return the position of each document piece."""
    docs = read_table(spark, source, "documents")
    return explode_sequence_pieces(
        pack_sequences(docs, DOCUMENT_LIMITS, tokenizer_file=tokenizer_file)
    ).drop("ids")


def quality_report(
    spark: SparkSession, source: str, *, quantile: float | None = None
) -> DataFrame:
    """Rank all documents by quality and reject the bottom ``quantile`` (default: the best fit to the labels)."""
    docs = read_table(spark, source, "documents")
    labels = read_training_labels(spark, source, "quality")
    strengths = quality.document_strengths(
        docs, quality.fit_ranker(docs, quality.pairs_from_labels(docs, labels))
    )
    cutoff_quantile = (
        quality.find_best_cutoff_quantile(strengths, labels)
        if quantile is None
        else quantile
    )
    return _select_predictions(
        quality.quality_scores(strengths, cutoff_quantile), quality.PASS_SCORE
    )


def toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    """Fit the toxicity network on the labelled documents and score all documents."""
    docs = read_table(spark, source, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, source, "toxic"))
    return _select_predictions(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def likelihood_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's log probability under a hidden Markov language model and a unigram baseline."""
    return fit_and_score(
        read_table(spark, source, "documents"), in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )


def scrubbed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace PII and credentials in all documents with surrogates, and record the spans of the replacements."""
    docs = read_table(spark, source, "documents")
    return replace_personal_data(
        docs, get_surrogate_key(spark), spans_column="surrogates"
    )


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(CLASSIFIER_TEST_FOLD).alias("held_out"), "score", predicted
    )
