"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a Spark session, the previous stage's output and the data directory, which also
contains the `labels` and `benchmark` tables. All stages preserve the input columns, including any
beyond `doc_id`, `text` and `source`. The last stage adds a `copy` column.

Empty input produces empty output. Null and empty texts pass the filters, are deduplicated to a
single row, and are dropped during mixing because they have no words. Repeated rows also count as
duplicates. Null IDs and sources are treated as ordinary values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxtally.llm.corpus import read_corpus_table
from boxtally.llm.decontamination import drop_contaminated, index_benchmark
from boxtally.llm.mixing import mix_documents, plan_mix
from boxtally.llm.near_duplicates import JaccardJoin
from boxtally.llm.pii import redact_personal_data
from boxtally.llm.queries import SOURCE_WEIGHTS
from boxtally.llm.toxicity import drop_toxic, train_toxicity_model
from boxtally.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or paraphrased."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, index_benchmark(benchmark_df, docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to reach each source's target share of words."""
    return mix_documents(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the cleaned training mix.

    Each stage's output is materialized as Parquet on shared storage and read by the next stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
