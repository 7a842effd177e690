"""Exact edit-distance joins that avoid an all-pairs comparison."""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from boxtally.operators.shaping import spread, with_pushdown_barrier
from boxtally.workspace import materialize, materialize_with_metric

Pairs = list[tuple[int, int]]

# Strings are split into this many segments. A single edit affects only one segment.
NUM_SEGMENTS = 6

# Keyed by number of edits: the segment pairs that may be edited, and the possible length change of
# each segment. Index NUM_SEGMENTS refers to an empty segment past the end of the string.
_MASKED_SEGMENTS = {
    1: [(segment, NUM_SEGMENTS) for segment in range(NUM_SEGMENTS)],
    2: list(combinations(range(NUM_SEGMENTS), 2)),
}
_LENGTH_DELTAS = {
    1: [(-1, 0), (0, 0), (1, 0)],
    2: [
        (d1, d2) for d1, d2 in product(range(-2, 3), repeat=2) if abs(d1) + abs(d2) <= 2
    ],
}

# Buckets with more candidates than this are split further before any comparison.
HOT_BUCKET_SIZE = 256


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) connecting exactly the distinct strings reachable by single edits.

    Two strings are within one edit if both match prefix + at most one character + suffix. Each
    string is indexed by all of its patterns. Strings that share a pattern are within one edit of
    each other, so linking each to the minimum string connects them without enumerating all pairs.
    """
    patterns = (
        spread(texts.toDF("text"))
        .withColumn("cut", explode(sequence(lit(0), 2 * length("text"))))
        .select(
            "text",
            left("text", shiftright("cut", 1)).alias("prefix"),
            substr("text", shiftright(col("cut") + 3, 1)).alias("suffix"),
        )
        .withColumn("pattern", xxhash64("prefix", "suffix"))
    )
    # Most patterns are unique to one string, so shuffle only the hashes to find the shared ones.
    shared_hashes = (
        patterns.groupBy("pattern").count().filter(col("count") > 1).select("pattern")
    )
    matches = materialize(
        patterns.join(materialize(shared_hashes, "patterns"), "pattern"), "sharing"
    )
    representatives = matches.groupBy("prefix", "suffix").agg(F.min("text").alias("a"))
    return (
        matches.join(representatives, ["prefix", "suffix"])
        .select("a", col("text").alias("b"))
        .filter(col("a") != col("b"))
    )


def edit_distance_join(
    probes: DataFrame,
    candidates: DataFrame,
    max_edits: int,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return all (`probe`, `candidate`) pairs with an edit `distance` up to `max_edits` (1 or 2).

    Both inputs are a single column of distinct strings. Each candidate is indexed by every way of
    masking `max_edits` of its segments. Each probe generates the join keys of all candidates it
    could match by editing only the masked segments (the pigeonhole filter of Li et al., Pass-Join,
    2011). The number of keys is independent of string length.

    Strings built from the same template skew the buckets that mask their differences. These hot
    buckets are split by recursively applying the method to the masked segments until they are small.
    """
    masks = _MASKED_SEGMENTS[max_edits]
    deltas = _LENGTH_DELTAS[max_edits]
    probes, candidates = (
        df.toDF(name).select(name, col(name).alias("rest"), lit(0).alias("bucket"))
        for df, name in ((probes, "probe"), (candidates, "candidate"))
    )
    matches = []
    while True:
        probe_keys = materialize(
            _mask_segments(probes, "probe", masks, deltas), "probes"
        )
        index = _mask_segments(candidates, "candidate", masks, [(0, 0)])
        index = materialize(index.join(probe_keys, "bucket", "left_semi"), "candidates")
        # Splitting cannot prune any more pairs once at most `max_edits` characters are masked.
        is_hot = (count("*") > hot_bucket_size) & (F.max(length("rest")) > max_edits)
        hot_buckets, num_hot_buckets = materialize_with_metric(
            index.groupBy("bucket").agg(is_hot.alias("crowded")).filter("crowded"),
            "buckets",
            count("*"),
        )
        small_buckets = (
            index.join(hot_buckets, "bucket", "left_anti") if num_hot_buckets else index
        )
        # All edits must fall within the masked segments, which are much cheaper to compare.
        matches.append(
            small_buckets.join(
                probe_keys.withColumnRenamed("rest", "probe_rest"), "bucket"
            )
            .filter(levenshtein("rest", "probe_rest", max_edits) >= 0)
            .select("probe", "candidate")
        )
        if not num_hot_buckets:
            break
        probes, candidates = (
            df.join(hot_buckets, "bucket", "left_semi").distinct()
            for df in (probe_keys, index)
        )

    pairs = reduce(DataFrame.union, matches).distinct()
    distance = {"distance": levenshtein("probe", "candidate", max_edits)}
    return with_pushdown_barrier(pairs, distance).filter(col("distance") >= 0)


def _mask_segments(
    rows: DataFrame, text_col: str, masks: Pairs, deltas: Pairs
) -> DataFrame:
    """Hash the unmasked part of `rest` into `bucket`, and replace `rest` with the masked part."""
    first_delta = col("first_growth")
    second_delta = col("second_growth")

    def segment_offset(index: Column) -> Column:
        return floor(
            least(index, lit(NUM_SEGMENTS)) * col("length") / NUM_SEGMENTS
        ).cast("int")

    def substring(start: str, end: str) -> Column:
        return substr("rest", col(start) + 1, col(end) - col(start))

    # `length` is the candidate's length. The masked segments span [a, b) and [c, d).
    segmented = (
        spread(rows)
        .select("*", _explode_pairs(deltas).alias("first_growth", "second_growth"))
        .withColumn("length", length("rest") - first_delta - second_delta)
        .select("*", _explode_pairs(masks).alias("first", "second"))
        .withColumns(
            {
                "a": segment_offset(col("first")),
                "b": segment_offset(col("first") + 1) + first_delta,
                "c": segment_offset(col("second")) + first_delta,
                "d": segment_offset(col("second") + 1) + first_delta + second_delta,
            }
        )
        .filter("length >= 0 AND a <= b AND c <= d")
    )
    unmasked = left("rest", "a"), substring("b", "c"), substr("rest", col("d") + 1)
    return segmented.select(
        text_col,
        concat(substring("a", "b"), substring("c", "d")).alias("rest"),
        xxhash64("bucket", "length", "first", "second", *unmasked).alias("bucket"),
    )


def _explode_pairs(pairs: Pairs) -> Column:
    return inline(expr(f"array({', '.join(f'struct{pair}' for pair in pairs)})"))
