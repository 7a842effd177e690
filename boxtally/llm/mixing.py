"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source sampled at a rate of 1.4 includes each document once, and again with probability 0.4.
Independent Bernoulli sampling would only match the target in expectation. Instead, probability mass
is randomly shifted between two documents with fractional copy counts, preserving the expected word
count, until one count is an integer. The other document is then paired with the next one. Each node
of a reduction tree rounds all but one of its documents this way and passes that one to its parent.
Inclusion probabilities are preserved, and every source ends up within one document of its target.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from boxtally.llm.corpus import sanitize_text
from boxtally.operators.joins import splittable_join
from boxtally.operators.slices import SlicedWindow, total
from boxtally.workspace import materialize, materialize_with_metric

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"\S+"

# A reduction tree node is keyed by its source's index and its own index within the level.
_NODE_KEY = ("place", "node")
_UNIT_SCHEMA = pa.schema(
    [
        *(
            pa.field(name, pa.int64())
            for name in ("place", "node", "doc_id", "text_hash", "size")
        ),
        pa.field("copies", pa.float64()),
    ]
)


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    node_size: int = 512,
) -> DataFrame:
    """Compute how many `copies` of each row to sample. `docs` must have a `source` column.

    `weights` is a DataFrame of `source` and `weight`, or a list that is cycled over the sources in
    code point order, nulls last. `budget` times the total word count is allocated by weight. Each
    target is capped at `max_copies` times the source's size, and the excess is redistributed.

    The result also has `doc_id`, `text_hash`, `source`, `size`, `source_size` and `target`. It
    depends on `seed`, but not on the input partitioning. Null is treated as a regular source. Texts
    with no words (size 0) and sources with no weight get no copies. Duplicate rows are counted
    separately. Each reduction tree node holds about `node_size` documents.
    """
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = materialize(docs.select(*_identity_columns(), size), "sizes")
    sources, max_source_docs = _weighted_sources(doc_sizes, weights)
    capacity = col("source_size").cast("double") * max_copies
    target = least(
        capacity, col("weight") * _words_per_weight(sources, capacity, budget)
    )
    sources = sources.withColumn("target", target)

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    leaf = pmod(_sampling_hash(seed), ceil(col("documents") / node_size))
    units = splittable_join(doc_sizes, sources, ["source"]).withColumns(
        {"copies": rate, "node": leaf}
    )
    rounded = _round_in_tree(
        units, math.ceil(max_source_docs / node_size), node_size, seed
    )
    return rounded.join(sources, "place").select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of `docs` according to `plan`, adding a 1-based `copy` index.

    An existing `copy` column is overwritten. Rows with the same id, text and source share a join
    key in the plan, so their copies are split evenly.
    """
    copies_by_key = plan.groupBy(
        struct("doc_id", "text_hash", "source").alias("key")
    ).agg(F.sum("copies").alias("copies"), count("*").alias("rows"))
    sampled, num_duplicate_keys = materialize_with_metric(
        copies_by_key.filter("copies > 0"), "taken", count_if(col("rows") > 1)
    )
    # Use a sort-merge join: the plan has one row per document and should never be broadcast.
    sampled = sampled.hint("merge")
    keyed = docs.select(struct(*_identity_columns()), struct("*")).toDF("key", "row")
    joined = keyed.join(sampled.filter("rows = 1"), "key").select("row", "copies")
    if num_duplicate_keys:
        joined = joined.union(
            _distribute_copies(keyed.join(sampled.filter("rows > 1"), "key"))
        )
    copy_index = explode(sequence(lit(1), col("copies").cast("int"))).alias("copy")
    exploded = joined.filter("copies > 0").select("row", copy_index)
    return exploded.select(
        col("row").withField("copy", col("copy")).alias("row")
    ).select("row.*")


def _distribute_copies(duplicates: DataFrame) -> DataFrame:
    """Split the `copies` of each `key` evenly across its rows, which may not fit in one task."""
    numbered = materialize(
        duplicates.withColumn("number", monotonically_increasing_id()), "twins"
    )
    key_window = SlicedWindow(["key"], ["number"], sliced=True)
    ranked = key_window.with_earlier(key_window.cut(numbered), turn=total(lit(1)))
    return ranked.selectExpr("row", "(copies + turn) div rows as copies")


def _identity_columns() -> list[Column]:
    return [col("doc_id"), xxhash64(sanitize_text()).alias("text_hash"), col("source")]


def _sampling_hash(seed: int) -> Column:
    return xxhash64("doc_id", "text_hash", lit(seed))


def _weighted_sources(
    doc_sizes: DataFrame, weights: Sequence | DataFrame
) -> tuple[DataFrame, int]:
    """Return per-source sizes and weights, and the maximum document count of any source.

    The sources stay in a DataFrame because there may be millions of them.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_window = SlicedWindow([], [asc_nulls_last("source")], sliced=True)
    sources = source_window.with_earlier(
        source_window.cut(sources), place=total(lit(1))
    )
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
        sources = splittable_join(sources, source_weights, ["source"], "left")
    else:
        weight_index = (col("place") % len(weights)).cast("int")
        sources = sources.withColumn("weight", get(lit(list(weights)), weight_index))
    weight = greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    sources = sources.select("source", "place", "source_size", "documents", weight)
    return materialize_with_metric(sources, "sources", zeroifnull(F.max("documents")))


def _words_per_weight(sources: DataFrame, capacity: Column, budget: float) -> float:
    """Compute words per unit of weight, iterating until no further source reaches its capacity."""
    rate, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = col("weight") * rate < capacity
        remaining_words, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size") * budget
            - F.sum(when(~is_uncapped, capacity).otherwise(0)),
            F.sum(when(is_uncapped, col("weight"))),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return rate
        rate = max(rate, remaining_words / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _round_in_tree(
    units: DataFrame, num_leaves: int, node_size: int, seed: int
) -> DataFrame:
    """Round `copies` to integers using a per-source reduction tree of up to `num_leaves` leaves.

    Each node processes its longest documents first, so the one left unrounded tends to be short.
    """
    units = units.select(_UNIT_SCHEMA.names)
    levels = []
    is_integral = col("copies") == floor("copies")
    while True:
        at_root = num_leaves <= 1
        ordered = units.repartition(*_NODE_KEY).sortWithinPartitions(
            *_NODE_KEY, desc("size"), _sampling_hash(seed)
        )
        round_fn = partial(_round_nodes, f"{seed}/{len(levels)}", at_root)
        level = materialize(
            ordered.mapInArrow(round_fn, units.schema.toNullable()), "rounded"
        )
        levels.append(level.filter(is_integral))
        if at_root:
            return reduce(DataFrame.union, levels).withColumn(
                "copies", col("copies").cast("int")
            )
        units = level.filter(~is_integral).withColumn(
            "node", expr(f"node div {node_size}")
        )
        num_leaves = math.ceil(num_leaves / node_size)


def _round_nodes(
    seed: str, at_root: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Round each node's units, seeding one RNG per node so that task retries are deterministic."""
    units = (unit for batch in batches for unit in batch.to_pylist())
    rounded = (
        unit
        for node, members in groupby(units, itemgetter(*_NODE_KEY))
        for unit in pivotal_rounding(members, random.Random(f"{seed}/{node}"), at_root)
    )
    while batch := list(islice(rounded, 10_000)):
        yield pa.RecordBatch.from_pylist(batch, _UNIT_SCHEMA)


def pivotal_rounding(
    units: Iterator[dict], rng: random.Random, finish: bool
) -> Iterator[dict]:
    """Round `copies` for all but one unit, preserving the sum of `copies` * `size`.

    If `finish` is set, the last unit is rounded too, up with a probability of its fractional part.
    """
    pivot = None
    for unit in units:
        if pivot and unit["copies"] % 1:
            _pivot_pair(pivot, unit, rng)
            if not pivot["copies"] % 1:
                yield pivot
                pivot = None
        if unit["copies"] % 1:
            pivot = unit
        else:
            yield unit
    if pivot:
        if finish:
            pivot["copies"] = math.floor(pivot["copies"] + rng.random())
        yield pivot


def _pivot_pair(first: dict, second: dict, rng: random.Random) -> None:
    """Transfer words between two units until one has integer `copies`, preserving expectations."""

    def get_limits(dst: dict, src: dict) -> tuple[float, float]:
        return (1 - dst["copies"] % 1) * dst["size"], src["copies"] % 1 * src["size"]

    to_first = min(get_limits(first, second))
    to_second = min(get_limits(second, first))
    first_is_dst = rng.random() * (to_first + to_second) < to_second
    dst, src = (first, second) if first_is_dst else (second, first)
    deficit, surplus = get_limits(dst, src)
    upper = math.ceil(dst["copies"])
    lower = math.floor(src["copies"])
    dst["copies"] = (
        upper
        if deficit <= surplus
        else min(upper, dst["copies"] + surplus / dst["size"])
    )
    src["copies"] = (
        lower
        if surplus <= deficit
        else max(lower, src["copies"] - deficit / src["size"])
    )
