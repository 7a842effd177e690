"""Find near-duplicate cliques using a Jaccard lower bound instead of pairwise comparisons.

The centre C of a cluster is the set of n-grams found in a majority of its members. Two sets that
contain a and b n-grams of C share at least a + b - |C|, so all sets close enough to one centre are
linked to each other. They form a clique, at one comparison per member regardless of its size.

The bound holds for any set C. A poor centre can shrink a clique but never causes false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode_outer,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from boxtally.llm.minhash import ngram_sets
from boxtally.operators.joins import splittable_join
from boxtally.workspace import materialize

# Approximate number of members sampled per cluster to compute its centre by majority vote.
_MAX_VOTERS = 32


def find_cliques(
    clusters_df: DataFrame, texts_df: DataFrame, ngram_size: int, threshold: float
) -> DataFrame:
    """Return `vertex`, `copies` and `clique` for each cluster member that belongs to a clique.

    `clusters_df` has one row per `vertex`, with its `copies`, the `size` of its set of word
    n-grams, the `anchor` identifying its cluster and that cluster's number of `members`.
    `texts_df` provides each vertex's `text`. The clique ID is a hash of the centre, so clusters
    with the same centre share a clique.
    """

    @arrow_udf("bigint")
    def count_shared_ngrams(texts: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = zip(ngram_sets(texts, ngram_size), centres, strict=True)
        masks = (
            np.isin(ngrams.view(np.int64), centre.values, True)
            for ngrams, centre in pairs
        )
        return pa.array(map(np.count_nonzero, masks), pa.int64())

    joined_df = splittable_join(
        clusters_df.join(texts_df, "vertex"),
        _compute_centres(clusters_df, texts_df, ngram_size),
        ["anchor"],
    )
    # Bound each member's similarity to another set with the same size and overlap with the centre.
    # Any two members that pass this check also meet the threshold with each other.
    min_shared = 2 * count_shared_ngrams("text", "centre") - size("centre")
    members_df = joined_df.filter(
        min_shared / (2 * col("size") - min_shared) >= threshold
    )
    return materialize(members_df.select("vertex", "copies", "clique"), "cliques")


def count_clique_links(cliques_df: DataFrame) -> DataFrame:
    """Return each `vertex`, its clique's `root` and its `links` to other members' documents."""
    totals_df = cliques_df.groupBy("clique").agg(F.min("vertex"), F.sum("copies"))
    joined_df = splittable_join(
        cliques_df, totals_df.toDF("clique", "root", "total"), ["clique"]
    )
    return joined_df.select(
        "vertex", "root", (col("total") - col("copies")).alias("links")
    )


def _compute_centres(
    clusters_df: DataFrame, texts_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Compute `centre` and `clique` for each `anchor` whose sample has majority n-grams."""

    @arrow_udf("array<bigint>")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        hash_sets = [ngrams.view(np.int64) for ngrams in ngram_sets(texts, ngram_size)]
        return pa.array(hash_sets, pa.list_(pa.int64()))

    sample_df = clusters_df.filter(pmod(xxhash64("vertex"), "members") < _MAX_VOTERS)
    sample_df = materialize(sample_df.select("vertex", "anchor"), "voters")
    centres_df = (
        sample_df.join(texts_df, "vertex")
        .select("anchor", explode_outer(extract_ngrams("text")).alias("ngram"))
        .groupBy("anchor", "ngram")
        .agg(count("*").alias("votes"))
        .join(sample_df.groupBy("anchor").agg(count("*").alias("turnout")), "anchor")
        .filter("2 * votes > turnout")
        .groupBy("anchor")
        .agg(sort_array(collect_list("ngram")).alias("centre"))
    )
    return materialize(centres_df.withColumn("clique", xxhash64("centre")), "centres")
