"""Personal data by bootstrapped contextual extraction, with built-in functions only.

Emails, IP addresses, card and phone numbers are the seeds. The one or two words before or after a
mention are a pattern, and patterns and values form a graph that is scored in turns:

- A pattern's confidence is the confidence of the values that it introduces, summed over their
  mentions and divided by all occurrences of its words in the corpus. `tel:` scores high, while
  `the` stands before many seeds and still scores near 0.
- A value's confidence is that of its best trusted pattern, which also gives it its kind.

So `tel:` reveals a number in a format that no seed has, and that number vouches for the other
patterns that it occurs in. The texts are scanned twice, and only the mentions are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    format_string,
    get,
    greatest,
    inline,
    lit,
    lower,
    max_by,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    upper,
    when,
    xxhash64,
)

from boxtally.llm.corpus import document_key, unique_column_name, sanitize_text
from boxtally.llm.pii_seeds import find_mentions
from boxtally.llm.spans import replace_spans
from boxtally.operators.joins import splittable_join
from boxtally.workspace import materialize, materialize_with_metric

# A word of a pattern. A colon or an equals sign belongs to it, as that marks a label.
_CUE_WORD = r"[\p{L}\p{N}]++(?: ?[:=])?"
# Up to so many 8-byte hashes of cues are broadcast.
_MAX_BROADCAST_CUES = 2_000_000


@dataclass(frozen=True)
class BootstrapRules:
    """A pattern is trusted at `min_confidence`, if `min_support` different known values back it."""

    min_confidence: float = 0.5
    min_support: int = 3
    iterations: int = 3


def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    rules: BootstrapRules = BootstrapRules(),
) -> DataFrame:
    """`docs` with `spans`, which replaces a column of that name.

    It lists in text order the `start`, `end`, `kind` and `confidence` of every find, and whether it
    `is_seed`. Seeds of different kinds may overlap, but a discovered span never overlaps a seed.
    `known` may add seed entities as `value` and `kind`, such as a few customer numbers, from which
    the rest of their kind is then learned.

    A null or empty text has no spans. Repeated rows get the same spans. If two kinds are equally
    likely for a value, the later one in the alphabet wins.
    """
    found = docs.select(
        document_key().alias("key"), inline(find_mentions(sanitize_text()))
    )
    mentions = materialize(
        found.groupBy(*found.columns).agg(count("*").alias("n")), "mentions"
    )
    mentions = materialize(_with_patterns(_drop_seed_overlaps(mentions)), "contexts")

    seeds = mentions.filter(col("kind").isNotNull())
    entities = seeds.select("value", "kind")
    if known is not None:
        entities = entities.union(known.select("value", "kind").dropna())
    values = _bootstrap(
        docs, mentions, entities.withColumn("confidence", lit(1.0)), rules
    )
    discovered = (
        mentions.filter(col("kind").isNull()).drop("kind").join(values, "value")
    )

    key = unique_column_name(docs, "key")
    span = struct("start", "end", "kind", "confidence", "is_seed")
    spans = (
        seeds.withColumns({"confidence": lit(1.0), "is_seed": lit(True)})
        .unionByName(discovered.withColumn("is_seed", lit(False)))
        .groupBy(col("key").alias(key))
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    keyed = docs.drop("spans").withColumn(key, document_key())
    joined = keyed.join(materialize(spans, "personal-spans"), key, "left")
    return joined.withColumn("spans", coalesce("spans", array())).drop(key)


def redact_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    rules: BootstrapRules = BootstrapRules(),
) -> DataFrame:
    """All rows and columns of `docs`, with every find in `text` replaced by a marker like [EMAIL].

    Other texts stay as they are, null ones too. A column `n_chars` follows the changed texts.
    """
    aside = unique_column_name(docs, "own_spans")
    found = find_personal_data(docs.withColumnRenamed("spans", aside), known, rules)
    text = replace_spans(
        col("text"),
        col("spans"),
        lambda span: format_string("[%s]", upper(span["kind"])),
    )
    redacted = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        length = when(F.size("spans") > 0, F.length("text")).otherwise(col("n_chars"))
        redacted = redacted.withColumn("n_chars", length)
    return redacted.drop("spans").withColumnRenamed(aside, "spans")


def _drop_seed_overlaps(mentions: DataFrame) -> DataFrame:
    """Drop the candidates that overlap a seed of their document."""
    is_seed = col("kind").isNotNull()
    document = Window.partitionBy("key")
    covered_to = F.max(when(is_seed, col("end"))).over(document.orderBy("start"))
    next_seed = F.min(when(is_seed, col("start"))).over(document.orderBy(desc("start")))
    overlaps = (covered_to > col("start")) | (next_seed < col("end"))
    keep = is_seed | ~overlaps.eqNullSafe(True)
    return mentions.withColumn("keep", keep).filter("keep").drop("keep")


def _cue_words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_CUE_WORD), 0)


def _with_patterns(mentions: DataFrame) -> DataFrame:
    """Replace the text around each mention by `patterns`: a `side`, and the hash of a `cue`."""

    def pattern(side: str, *places: int) -> Column:
        words = (element_at(side, place) for place in places)
        found = struct(lit(side).alias("side"), xxhash64(*words).alias("cue"))
        return when(F.size(side) >= len(places), found)

    shapes = [("before", -1), ("before", -2, -1), ("after", 1), ("after", 1, 2)]
    patterns = array(*(pattern(*shape) for shape in shapes))
    in_words = mentions.withColumns(
        {side: _cue_words(side) for side in ("before", "after")}
    )
    return in_words.withColumn("patterns", array_compact(patterns)).drop(
        "before", "after"
    )


def _bootstrap(
    docs: DataFrame, mentions: DataFrame, seeds: DataFrame, rules: BootstrapRules
) -> DataFrame:
    """Each `value` that is a seed or was discovered, with its `kind` and `confidence`."""
    graph = _build_pattern_graph(docs, mentions, rules.min_support)
    values, belief = _deduplicate_by_confidence(seeds)
    for _ in range(rules.iterations):
        by_kind = (
            graph.join(values, "value")
            .groupBy("side", "cue", "kind")
            .agg(
                expr("sum(share * confidence) as confidence"),
                count("*").alias("support"),
            )
        )
        trusted = (
            by_kind.groupBy("side", "cue")
            .agg(
                max_by("kind", struct("confidence", "kind")).alias("kind"),
                F.round(F.sum("confidence"), 9).alias("confidence"),
                F.sum("support").alias("support"),
            )
            .filter(col("confidence") >= rules.min_confidence)
            .filter(col("support") >= rules.min_support)
        )
        proposed = splittable_join(graph, trusted, ["side", "cue"]).select(
            *values.columns
        )
        before = belief
        values, belief = _deduplicate_by_confidence(values.union(proposed))
        if belief == before:
            break
    return values


def _deduplicate_by_confidence(values: DataFrame) -> tuple[DataFrame, object]:
    """One stored row per value, and the exact sum of their confidences, which can only grow."""
    best = values.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    belief = F.sum(col("confidence").cast("decimal(28, 9)"))
    return materialize_with_metric(
        best.select("value", "best.*"), "identifiers", belief
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """The edges of pattern and `value`, with their `share` of the cue's occurrences in the corpus.

    A pattern with fewer than `min_support` values can never be trusted, and is left out.
    """
    edges = mentions.select("value", "n", inline("patterns"))
    edges = materialize(
        edges.groupBy("side", "cue", "value").agg(F.sum("n").alias("n")), "edges"
    )
    patterns, size = materialize_with_metric(
        edges.groupBy("side", "cue")
        .agg(count("*").alias("support"), F.sum("n").alias("mentions"))
        .filter(col("support") >= min_support),
        "patterns",
        count("*"),
    )
    counted = patterns.join(
        _cue_counts(docs, patterns.select("cue"), size), "cue", "left"
    )
    share = col("n") / (greatest("count", "mentions") + 1)
    graph = splittable_join(edges, counted, ["side", "cue"])
    return materialize(
        graph.select("side", "cue", "value", share.alias("share")), "pattern-graph"
    )


def _cue_counts(docs: DataFrame, cues: DataFrame, size: int) -> DataFrame:
    """The `count` of each `cue` in all texts. With too many cues to broadcast, count first."""
    words = docs.select(_cue_words(sanitize_text()).alias("words"))
    placed = words.select("words", posexplode_outer("words").alias("place", "word"))
    pair = xxhash64(coalesce(get("words", col("place") - 1), lit("")), "word")
    every = placed.select(explode(array(xxhash64("word"), pair)).alias("cue"))
    if size <= _MAX_BROADCAST_CUES:
        every = every.join(broadcast(cues), "cue", "semi")
    return every.groupBy("cue").count()
