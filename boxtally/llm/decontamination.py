"""Benchmark decontamination: detect verbatim or paraphrased test items in a corpus.

Latent semantic search retrieves candidate passages that are similar to an item. It can miss a
loose paraphrase, but those only count as leaks near the item's answer, so every occurrence of an
answer is also a candidate. Each candidate is then verified exactly, using the word-level longest
common subsequence (LCS) and the presence of the answer.
The corpus is scanned once per benchmark block. A single block requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from boxtally.llm import tokens
from boxtally.llm.corpus import (
    document_key,
    in_sample,
    unique_column_name,
    sanitize_text,
)
from boxtally.llm.latent_index import (
    PASSAGE_WORDS,
    LatentIndex,
    TextSegments,
    fit_index,
    compute_idf,
)
from boxtally.llm.word_lookups import PhraseIndex, BagOfWordsIndex
from boxtally.workspace import materialize, materialize_with_metric

# Number of trailing words used as the answer when an item has no explicit answer.
CLOSING_WORDS = 4

# Maximum number of candidates per batch when counting shared words.
_COUNTED_CANDIDATES = 1 << 11

_LEAKS = "array<struct<overlap: double, item_id: bigint, has_answer: boolean>>"
_LEAK = pa.struct(
    {"overlap": pa.float64(), "item_id": pa.int64(), "has_answer": pa.bool_()}
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection.

    A passage is a candidate if its cosine similarity in the `rank`-dimensional latent space reaches
    `min_cosine`, or if it contains the item's answer. It is a leak if the fraction of the item's
    words that appear in order reaches `min_overlap`, or `min_overlap_with_answer` when the answer
    is also present. A leak always requires at least `min_words` shared words.
    """

    rank: int = 128
    min_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_words: int = 5


@dataclass(frozen=True, eq=False)
class _BenchmarkBlock:
    """A benchmark partition that fits in task memory. Each list has one entry per query."""

    rules: LeakRules
    index: LatentIndex
    item_ids: list[int | None]
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    question_words: BagOfWordsIndex
    answer_phrases: PhraseIndex

    def leaks_in(self, texts: pa.Array) -> list[list[tuple]]:
        segments = TextSegments.strips(texts)
        hashes = segments.words.hashes
        counts = segments.words.counts
        text_starts = tokens.group_offsets(counts)
        best = [{} for _ in range(len(texts))]
        for text_idx, query_idx, *start_range in self._candidates(segments):
            words, item_id = (
                hashes[text_starts[text_idx] :][: counts[text_idx]],
                self.item_ids[query_idx],
            )
            for leak in self._verified(query_idx, words, range(*start_range)):
                best[text_idx][item_id] = max(leak, best[text_idx].get(item_id, leak))
        return [
            [
                (overlap, item_id, has_answer)
                for item_id, (overlap, has_answer) in leaks.items()
            ]
            for leaks in best
        ]

    def _candidates(self, segments: TextSegments) -> Iterator[list[int]]:
        """Yield each candidate's text index, query index and range of window start offsets.

        A candidate is pruned only if all its windows combined share too few words to be a leak.
        """
        words = segments.words
        rules = self.rules
        word_index = self.question_words
        text_starts = tokens.group_offsets(words.counts)
        text_ends = np.cumsum(words.counts)
        threshold = min(rules.min_overlap, rules.min_overlap_with_answer)
        for batch in map(np.stack, self._proposals(segments)):
            for i in range(0, batch.shape[1], _COUNTED_CANDIDATES):
                positions, query_ids, lookback, spans, steps = batch[
                    :, i : i + _COUNTED_CANDIDATES
                ]
                text_ids = np.searchsorted(text_ends, positions, "right")
                lengths = word_index.sizes[query_ids]
                offsets = text_starts[text_ids]
                stops = positions - lookback + spans
                starts = np.maximum(positions - lookback, offsets)
                ends = np.minimum(stops - 1 + 2 * lengths, text_ends[text_ids])
                shared = word_index.shared(query_ids, words.hashes, starts, ends)
                rows = np.stack(
                    [text_ids, query_ids, starts - offsets, stops - offsets, steps],
                    axis=1,
                )
                yield from rows[
                    (shared >= rules.min_words) & (shared / lengths >= threshold)
                ].tolist()

    def _proposals(self, segments: TextSegments) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of global word `positions` and the `query_ids` that may match near them.

        Window starts begin `lookback` words before each position. The last two arrays give the
        number of words that the starts span and the step between them.
        """
        segment_starts = tokens.group_offsets(segments.sizes)
        sizes = self.question_words.sizes
        for segment_ids, query_ids in self.index.search(
            segments, self.rules.min_cosine
        ):
            positions = segment_starts[segment_ids]
            lookback = sizes[query_ids]
            yield positions, query_ids, lookback, lookback + PASSAGE_WORDS, np.maximum(
                lookback // 2, 1
            )
        for positions, query_ids in self.answer_phrases.search(segments.words.hashes):
            lookback = 2 * sizes[query_ids]
            yield positions, query_ids, lookback, lookback + 1, np.ones_like(lookback)

    def _verified(
        self, query_idx: int, words: np.ndarray, starts: range
    ) -> Iterator[tuple[float, bool]]:
        """Yield `(overlap, has_answer)` for each matching window of twice the query's length."""
        question = self.questions[query_idx].tolist()
        rules = self.rules
        length = len(question)
        for start in starts:
            match_count = lcs_length(
                question, words[start : start + 2 * length].tolist()
            )
            answer_window = words[
                start : start + 2 * length + len(self.answers[query_idx])
            ]
            has_answer = self.answers[query_idx].tobytes() in answer_window.tobytes()
            threshold = (
                rules.min_overlap_with_answer if has_answer else rules.min_overlap
            )
            if match_count >= rules.min_words and match_count / length >= threshold:
                yield match_count / length, has_answer


@dataclass(frozen=True, eq=False)
class BenchmarkIndex:
    """Materialized `items`, hash-partitioned into `blocks`, and data to fit their latent spaces.

    Blocks are fitted on demand, so no process ever needs more than one in memory.
    """

    items: DataFrame
    blocks: int
    background: DataFrame
    idf: np.ndarray
    rules: LeakRules

    def with_leaks(self, docs_df: DataFrame, output_col: str = "leaks") -> DataFrame:
        """Add or replace `output_col` with the benchmark items leaked anywhere in each text.

        The column is an array of (`overlap`, `item_id`, `has_answer`) in descending order. Case and
        punctuation are ignored. A long item is matched in segments of up to 64 words and reported
        once, with its best match. Null or empty text has no leaks. Duplicate rows get equal leaks.
        """
        key = unique_column_name(docs_df, f"{output_col}_key")
        keyed_df = docs_df.drop(output_col).withColumn(key, document_key())
        block_dfs = [
            materialize(
                keyed_df.select(key, explode(self._leaks(block_id)).alias(output_col)),
                "leaks",
            )
            for block_id in range(1, self.blocks)
        ]
        leaks = self._leaks(0)
        if block_dfs:
            merged_df = (
                reduce(DataFrame.union, block_dfs)
                .groupBy(key)
                .agg(collect_set(output_col))
            )
            keyed_df = keyed_df.join(
                materialize(merged_df.toDF(key, output_col), "leaks"), key, "left"
            )
            leaks = concat(leaks, coalesce(output_col, array()))
        return keyed_df.withColumn(output_col, sort_array(leaks, asc=False)).drop(key)

    def _leaks(self, block_id: int) -> Column:
        """Fit one block and return an expression that searches `text` for its items."""
        block_df = self.items.filter(
            pmod(xxhash64("item_id", "text"), lit(self.blocks)) == block_id
        )
        table = block_df.toArrow().sort_by("text")
        queries = TextSegments.queries(table["text"].combine_chunks())
        if not len(queries.sizes):
            return array().cast(_LEAKS)
        training_df = self.background.union(block_df.select("text", lit(1.0)))
        index = fit_index(training_df, queries, self.idf, self.rules.rank)
        block = _build_block(table, queries, index, self.rules)

        @arrow_udf(_LEAKS)
        def benchmark_leaks(texts: pa.Array) -> pa.Array:
            results = (block.leaks_in(texts[chunk]) for chunk in tokens.chunks(texts))
            return pa.array(
                [leaks for chunk in results for leaks in chunk], pa.list_(_LEAK)
            )

        return benchmark_leaks(sanitize_text())


def index_benchmark(
    benchmark_df: DataFrame,
    docs_df: DataFrame,
    rules: LeakRules = LeakRules(),
    sample_size: int = 2_000,
    block_bytes: int = 8_000_000,
) -> BenchmarkIndex:
    """Build a search index from benchmark items with `item_id`, `text` and an optional `answer`.

    IDF is computed over all of `docs_df`. The latent space is fitted on the items and about
    `sample_size` documents, each side with the same total weight; every document is still searched.
    A benchmark larger than `block_bytes` is searched sequentially in blocks of about that size, so
    the data sent to each task does not grow with the benchmark or the corpus.

    Items that are null, empty or shorter than `rules.min_words` match nothing, as does an empty
    benchmark. Items are deduplicated.
    """
    answer = sanitize_text("answer") if "answer" in benchmark_df.columns else lit("")
    items_df, total_bytes = materialize_with_metric(
        benchmark_df.select(
            "item_id", sanitize_text().alias("text"), answer.alias("answer")
        ).distinct(),
        "benchmark",
        zeroifnull(F.sum(octet_length(concat("text", "answer")) + 8)),
    )
    idf = compute_idf(docs_df.select(sanitize_text().alias("text")))
    sample_df, sample_bytes = materialize_with_metric(
        docs_df.filter(in_sample(sample_size, docs_df.count()))
        .select(sanitize_text().alias("text"))
        .distinct(),
        "passage-sample",
        zeroifnull(F.sum(octet_length("text"))),
    )
    weight = math.sqrt(min(1, min(total_bytes, block_bytes) / max(sample_bytes, 1)))
    background_df = sample_df.withColumn("weight", lit(weight))
    return BenchmarkIndex(
        items_df,
        max(math.ceil(total_bytes / block_bytes), 1),
        background_df,
        idf,
        rules,
    )


def drop_contaminated(docs_df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop documents that leak any benchmark item."""
    leaks_col = unique_column_name(docs_df, "leaks")
    return (
        index.with_leaks(docs_df, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the LCS length with a bit-parallel algorithm, using one bit per element of `left`."""
    position_masks: dict[int, int] = {}
    for position, element in enumerate(left):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for element in right:
        matches = unmatched & position_masks.get(element, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def _build_block(
    items: pa.Table, queries: TextSegments, index: LatentIndex, rules: LeakRules
) -> _BenchmarkBlock:
    def split_by_counts(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        return np.split(hashes, np.cumsum(counts)[:-1])

    answer_words = tokens.tokenize_words(items["answer"].combine_chunks())
    item_words = split_by_counts(queries.words.hashes, queries.words.counts)
    answers = [
        answer if len(answer) else words[-CLOSING_WORDS:]
        for answer, words in zip(
            split_by_counts(answer_words.hashes, answer_words.counts),
            item_words,
            strict=True,
        )
    ]
    answers = [answers[item_idx] for item_idx in queries.texts]
    return _BenchmarkBlock(
        rules,
        index,
        items["item_id"].take(queries.texts).to_pylist(),
        split_by_counts(queries.words.hashes, queries.sizes),
        answers,
        BagOfWordsIndex(queries.words.hashes, queries.sizes),
        PhraseIndex(answers),
    )
