"""Prefix filtering: split oversized buckets by their members' rarest n-grams without losing links.

Texts that share a long passage hash to the same bucket even though few of them are linked. If all
sets are sorted in one global order, the overlap of two sets is bounded by each one's suffix from
their first shared n-gram. For a Jaccard similarity of t, that suffix must be at least a fraction t
of both sets, and 2t / (1 + t) of the smaller (Xiao et al., 2008). Sorting the rarest n-grams first
keeps the common passage out of the prefix.

The bound holds for any order, so frequencies are approximated in a fixed-size hash table.
Collisions can only add candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxtally.llm import tokens
from boxtally.llm.minhash import ngram_sets
from boxtally.llm.tasks import aggregate_array
from boxtally.workspace import materialize

_COUNTERS = 1 << 20
# Tolerance so that floating-point rounding does not drop a pair exactly at the threshold.
_EPSILON = 1e-9


def rare_ngram_buckets(
    texts: DataFrame, ngram_words: int, threshold: float
) -> DataFrame:
    """Return a row of `vertex`, `bucket` and `leads` for each prefix n-gram of each `text`.

    Any two linked vertices share a bucket in which at least one of them has `leads` set.
    """

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, ngrams, _ in _iter_ngram_sets(batch, ngram_words):
            np.add.at(counts, ngrams % _COUNTERS, 1)

    counts = aggregate_array(texts, update_counts, (_COUNTERS,), np.int64)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vertices, ngrams, sizes in (
            chunk for batch in batches for chunk in _iter_ngram_sets(batch, ngram_words)
        ):
            set_ids = tokens.group_indices(sizes)
            frequencies = counts[ngrams % _COUNTERS]
            # The sort is stable, so n-grams with equal frequency stay in hash order.
            order = np.lexsort((frequencies, set_ids))
            suffix_fraction = (
                1 - tokens.positions_in_group(sizes) / sizes[set_ids] + _EPSILON
            )
            mask = (suffix_fraction >= threshold) & (frequencies[order] > 1)
            leads = suffix_fraction[mask] >= 2 * threshold / (1 + threshold)
            yield pa.record_batch(
                {
                    "vertex": vertices[set_ids[mask]],
                    "bucket": ngrams[order[mask]],
                    "leads": leads,
                }
            )

    buckets = texts.mapInArrow(
        extract_prefixes, "vertex bigint, bucket bigint, leads boolean"
    )
    return materialize(buckets, "rare-ngrams")


def _iter_ngram_sets(
    batch: pa.RecordBatch, ngram_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the vertices, concatenated n-gram sets and set sizes for each chunk of rows."""
    for rows in (batch[chunk] for chunk in tokens.chunks(batch["text"])):
        sets = list(ngram_sets(rows["text"], ngram_words))
        sizes = np.array([len(ngram_set) for ngram_set in sets])
        yield rows["vertex"].to_numpy(), np.concatenate(sets).view(np.int64), sizes
