"""Queries that run each operator on a full table in a data directory, one result per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from boxtally.llm.corpus import read_corpus_table
from boxtally.llm.decontamination import index_benchmark
from boxtally.llm.fingerprints import OrderMinHash
from boxtally.llm.html_extraction import extract_main_text
from boxtally.llm.languages import train_language_filters
from boxtally.llm.licenses import scan_licenses
from boxtally.llm.mixing import plan_mix
from boxtally.llm.near_duplicates import JaccardJoin
from boxtally.llm.pii import find_personal_data
from boxtally.llm.pii_seeds import SEED_PATTERNS
from boxtally.llm.toxicity import train_toxicity_model
from boxtally.llm.url_filter import ALLOW, BLOCK, classify_urls

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)

# URL filter rules as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses detected by name or by notice text.

    The `base` columns and word positions cover only phrases that explicitly name a license.
    """
    scan = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scan.documents.select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and count the documents similar to it."""
    return JaccardJoin().classes(read_corpus_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    prediction = train_language_filters(docs.filter(~is_held_out)).identify("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL and URL aliases."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII spans and list them as `kind:start:end`, by kind and start.

    The counts and `base_sha256` cover only seed pattern matches; `spans` includes all detections.
    """
    kinds = lit(list(SEED_PATTERNS))
    seed_spans = F.filter("spans", lambda span: span["is_seed"])

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            text = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "text"
            )
            return struct(array_position(kinds, span["kind"]), span["start"], text)

        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    def count_seed_spans(kind: str) -> Column:
        return size(F.filter(seed_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_personal_data(docs).select(
        "doc_id",
        *(count_seed_spans(kind).alias(f"n_{kind}") for kind in SEED_PATTERNS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix the size of the corpus."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", sampled_words)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    index = index_benchmark(read_corpus_table(spark, data_dir, "benchmark"), docs)
    return index.with_leaks(docs).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_join(sort_array("leaks.item_id"), ",").alias("items"),
        zeroifnull(array_max("leaks.overlap")).alias("overlap"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels")
    score = train_toxicity_model(
        docs.filter(~is_held_out), labels.filter(~is_held_out)
    ).score("text")
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint for similarity comparison."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", OrderMinHash().fingerprint("text").alias("fingerprint")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, given `of` folds. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
