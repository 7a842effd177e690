"""License detection using an exact set-similarity join between text blocks and license templates.

A block matches a template if it contains at least a given fraction of the template's distinct
words. The join finds all such pairs using the PPJoin filters (Xiao et al., 2008), adapted to
containment. Words are sorted by ascending corpus frequency. For a minimum overlap of `needed` words:

- length filter: the block has at least `needed` words from the template vocabulary;
- prefix filter: the rarest shared word is among the first `size - needed + 1` words of both sets;
- positional filter: both sets have at least `needed` words from that word onwards.

Only built-in Spark functions are used. The texts are read once and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from boxtally.llm.corpus import sanitize_text
from boxtally.llm.license_templates import PHRASES, TEMPLATES
from boxtally.sources.literals import create_local_df
from boxtally.workspace import materialize

# Words are delimited by ASCII punctuation, whitespace and control characters. The character class
# lists them individually because the JVM matches that twice as fast as ranges.
WORD = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Split blocks after a line that ends a sentence, or at a line that is blank apart from comment
# markers. This keeps a notice that wraps across several lines in a single block.
BLOCK_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r#*/]*+\n)"

_INDEX_SCHEMA = (
    "token int, template string, label string, "
    "wanted array<int>, wanted_pairs array<string>, needed int"
)


class LicenseScan(NamedTuple):
    """`documents` has one row per input row and `matches` one per matching block and template."""

    documents: DataFrame
    matches: DataFrame


class _Template(NamedTuple):
    template: str
    label: str
    words: list[str]
    pairs: list[str]  # bigrams, or the word itself for a single-word template
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> LicenseScan:
    """Find license notices in `docs`. `templates` and `phrases` map texts to labels.

    `matches` has `doc_id`, `block` (zero-based), `template`, `label` and `containment` for every
    block-template pair at or above `threshold`. `documents` has:

    - `doc_id` and `n_words`;
    - `phrases`: the `word` position and `label` of every exact phrase match;
    - `labels`: the sorted labels of the phrase and template matches. A template match contributes
      no label if a higher-ranked match in the same block covers all its matched bigrams. This keeps
      CC BY-NC from also being labelled CC BY, and an unrelated `nd` or `mit` near a notice from
      adding a license. Tied matches keep both labels;
    - `score`: the maximum containment, counting a phrase match as 1, or 0 if nothing matched.

    Null and empty texts have no words or labels. Duplicate rows are scanned and returned separately.
    """
    prepared_templates = _prepare_templates(templates, threshold)
    scanned_docs = materialize(
        _scan(docs, prepared_templates, phrases), "license-blocks"
    )
    blocks = scanned_docs.select(
        "row", "doc_id", posexplode("blocks").alias("block", "known")
    )
    matches = _containment_join(
        blocks.select("row", "doc_id", "block", "known.*"), prepared_templates
    )

    block_matches = collect_list(
        struct("label", "containment", "wording", "merit")
    ).alias("rivals")
    best_matches = (
        matches.groupBy("row", "block")
        .agg(block_matches)
        .select("row", inline(_filter_dominated_matches("rivals")))
    )
    doc_matches = best_matches.groupBy("row").agg(
        collect_set("label").alias("labels"), F.max("containment").alias("score")
    )
    labels = array_union("phrases.label", coalesce("labels", array()))
    documents = scanned_docs.join(doc_matches, "row", "left").select(
        "doc_id",
        "n_words",
        "phrases",
        sort_array(labels).alias("labels"),
        greatest("score", (size("phrases") > 0).cast("double")).alias("score"),
    )
    return LicenseScan(documents, matches.drop("row", "wording", "merit"))


def _prepare_templates(
    templates: Mapping[str, str], threshold: float
) -> list[_Template]:
    template_tokens = {text: re.findall(WORD, text.lower()) for text in templates}
    if not (0 < threshold <= 1 and template_tokens and all(template_tokens.values())):
        raise ValueError(
            "A scan needs templates that have words, and a threshold in (0, 1]."
        )
    exact_threshold = Fraction(str(threshold))
    prepared = []
    for text, tokens in template_tokens.items():
        words = sorted({*tokens})
        bigrams = sorted({*map(" ".join, pairwise(tokens))})
        min_overlap = math.ceil(exact_threshold * len(words))
        prepared.append(
            _Template(text, templates[text], words, bigrams or words, min_overlap)
        )
    return prepared


def _scan(
    docs: DataFrame, templates: list[_Template], phrases: Mapping[str, str]
) -> DataFrame:
    """Tokenize each text once, locate phrases and keep only template words and bigrams per block."""
    vocabulary = sorted({word for template in templates for word in template.words})
    template_bigrams = sorted(
        {bigram for template in templates for bigram in template.pairs}
    )

    def extract_template_terms(words: Column) -> Column:
        def build_bigram(word: Column, index: Column) -> Column:
            return when(
                word.isin(vocabulary), concat_ws(" ", word, get(words, index + 1))
            )

        def filter_distinct(values: Column, allowed: list[str]) -> Column:
            return array_distinct(F.filter(values, lambda value: value.isin(allowed)))

        bigrams = filter_distinct(transform(words, build_bigram), template_bigrams)
        return struct(
            filter_distinct(words, vocabulary).alias("words"), bigrams.alias("pairs")
        )

    blocks = transform(
        split(lower(sanitize_text()), BLOCK_BREAK),
        lambda block: regexp_extract_all(block, lit(WORD), 0),
    )
    tokenized_docs = docs.select("doc_id", blocks.alias("blocks"))
    positions = [_phrase_positions(col("words"), *phrase) for phrase in phrases.items()]
    return tokenized_docs.withColumn("words", flatten("blocks")).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        sort_array(concat(_empty_positions(), *positions)).alias("phrases"),
        transform("blocks", extract_template_terms).alias("blocks"),
    )


def _empty_positions() -> Column:
    return array().cast("array<struct<word: bigint, label: string>>")


def _phrase_positions(words: Column, phrase: str, label: str) -> Column:
    phrase_words = re.findall(WORD, phrase.lower())
    starts = F.filter(
        sequence(lit(0), size(words) - 1),
        lambda start: F.slice(words, start + 1, len(phrase_words)) == lit(phrase_words),
    )
    positions = transform(
        starts,
        lambda pos: struct(pos.cast("bigint").alias("word"), lit(label).alias("label")),
    )
    return when(array_contains(words, phrase_words[0]), positions).otherwise(
        _empty_positions()
    )


def _containment_join(blocks: DataFrame, templates: list[_Template]) -> DataFrame:
    """Join each block to the templates whose minimum word overlap it meets.

    The size of both broadcast tables depends only on `templates`, not on the corpus.
    """
    spark = blocks.sparkSession
    word_ranks = _rank_words_by_frequency(blocks, templates)
    index_rows = []
    for template, label, words, bigrams, min_overlap in templates:
        tokens = sorted(word_ranks[word] for word in words)
        prefix = tokens[: len(tokens) - min_overlap + 1]
        index_rows += [
            (token, template, label, tokens, bigrams, min_overlap) for token in prefix
        ]
    prefix_index = create_local_df(spark, index_rows, _INDEX_SCHEMA)
    prefix_tokens = {token for token, *_ in index_rows}
    prefix_words = [word for word in word_ranks if word_ranks[word] in prefix_tokens]
    min_block_words = min(template.needed for template in templates)

    encoded_blocks = (
        blocks.filter(size("words") >= min_block_words)
        .filter(exists("words", lambda word: word.isin(prefix_words)))
        .withColumn("pairs", concat("pairs", "words"))
        .withColumn("word", explode("words"))
        .join(
            broadcast(
                create_local_df(spark, word_ranks.items(), "word string, token int")
            ),
            "word",
        )
        .groupBy("row", "doc_id", "block", "pairs")
        .agg(sort_array(collect_list("token")).alias("tokens"))
    )
    block_prefix = F.slice("tokens", 1, size("tokens") - min_block_words + 1)
    candidates = (
        encoded_blocks.select("*", posexplode(block_prefix).alias("position", "token"))
        .join(broadcast(prefix_index), "token")
        .filter(size("tokens") - col("position") >= col("needed"))
    )
    # Keep a pair only when the join key is its rarest shared word, so no deduplication is needed.
    verified = candidates.withColumn(
        "shared", array_intersect("wanted", "tokens")
    ).filter((size("shared") >= col("needed")) & (array_min("shared") == col("token")))
    containment = size("shared") / size("wanted")
    shared_bigrams = array_intersect("wanted_pairs", "pairs")
    ranking_key = array(
        size(shared_bigrams), size(shared_bigrams) / size("wanted_pairs"), containment
    )
    metrics = {
        "containment": containment,
        "wording": shared_bigrams,
        "merit": ranking_key,
    }
    key_columns = "row", "doc_id", "block"
    return verified.withColumns(metrics).select(
        *key_columns, "template", "label", *metrics
    )


def _rank_words_by_frequency(
    blocks: DataFrame, templates: list[_Template]
) -> dict[str, int]:
    """Rank template words by the number of corpus blocks that contain them, rarest first."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    vocabulary = {word for template in templates for word in template.words}
    sorted_words = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    return {word: rank for rank, word in enumerate(sorted_words)}


def _filter_dominated_matches(matches_col: str) -> Column:
    def dominates(other: Column, match: Column) -> Column:
        covers_bigrams = size(array_except(match["wording"], other["wording"])) == 0
        return covers_bigrams & (other["merit"] > match["merit"])

    return F.filter(
        matches_col,
        lambda match: ~exists(matches_col, lambda other: dominates(other, match)),
    )
