"""Executor-side functions for the Jaccard join: MinHash LSH signatures and pair verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from boxtally.llm import tokens
from boxtally.operators.graphs import local_connected_components

SIGNATURE_SCHEMA = "digest binary, size bigint, bands array<bigint>"
LINKS_SCHEMA = "vertex bigint, root bigint, links bigint, partners array<bigint>, jaccards array<double>"

# Maximum number of n-grams per matrix multiplication when comparing the members of a tile.
_NGRAMS_PER_CHUNK = 4096


class _Member(NamedTuple):
    low: int
    high: int
    block: int
    vertex: int
    copies: int
    bands: np.ndarray
    ngrams: np.ndarray


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the (bands, rows) that reach `recall` at `threshold` with fewest false positives."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
    )


def signatures(
    texts: pa.Array, ngram_words: int, bands: int, rows: int
) -> pa.StructArray:
    """Compute the 128-bit digest, size and MinHash band hashes of each text's n-gram set."""
    sets = list(ngram_sets(texts, ngram_words))
    ngrams = np.concatenate(sets)
    sizes = np.array([len(ngram_set) for ngram_set in sets])
    offsets = tokens.group_offsets(sizes)
    ngrams32 = ngrams.astype(np.uint32)
    multipliers = tokens.odd_multipliers(bands * rows)
    minhashes = np.stack(
        [np.minimum.reduceat(ngrams32 * m, offsets) for m in multipliers], axis=1
    )
    buckets = np.arange(bands, dtype=np.uint64) << 32
    for row in range(rows):
        buckets = tokens.mix64(buckets + minhashes[:, row::rows])
    digests = np.add.reduceat(
        np.stack([ngrams, tokens.mix64(ngrams)]), offsets, axis=1
    ).T
    columns = [
        pa.array([digest.tobytes() for digest in digests]),
        sizes,
        pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * bands, buckets.ravel().view(np.int64)
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["digest", "size", "bands"])


def verify_tiles(
    ngram_words: int,
    threshold: float,
    with_partners: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per linked vertex in each tile. Input must be sorted by (`low`, `high`)."""
    tiles = groupby(_iter_members(batches, ngram_words), attrgetter("low", "high"))
    rows = (
        row
        for _, members in tiles
        for row in _verify_candidates([*members], threshold, with_partners)
    )
    types = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.list_(pa.float64())]
    while batch := list(islice(rows, 10_000)):
        columns = map(pa.array, zip(*batch, strict=True), types)
        yield pa.record_batch(
            [*columns], ["vertex", "root", "links", "partners", "jaccards"]
        )


def ngram_sets(texts: pa.Array, ngram_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct n-gram hashes. A text with no words is hashed whole."""
    for text_chunk in (texts[chunk] for chunk in tokens.chunks(texts)):
        words = tokens.tokenize_words(text_chunk)
        ngrams, counts = tokens.word_ngrams(words, ngram_words)
        offsets = tokens.group_offsets(counts)
        for row in np.flatnonzero(words.counts == 0):
            ngrams[offsets[row]] = tokens.hash_text(text_chunk[row].as_py())
        yield from map(tokens.distinct, np.split(ngrams, offsets[1:]))


def _iter_members(
    batches: Iterator[pa.RecordBatch], ngram_words: int
) -> Iterator[_Member]:
    for rows in (
        batch[chunk] for batch in batches for chunk in tokens.chunks(batch["text"])
    ):
        scalar_columns = (
            rows[name].to_numpy().tolist() for name in _Member._fields[:5]
        )
        bands = rows["bands"].flatten().to_numpy().reshape(len(rows), -1)
        yield from map(
            _Member, *scalar_columns, bands, ngram_sets(rows["text"], ngram_words)
        )


def _verify_candidates(
    members: list[_Member], threshold: float, with_partners: bool
) -> Iterator[tuple]:
    *columns, sets = zip(*members, strict=True)
    low, high, blocks, vertices, copies, bands = map(np.array, columns)
    is_candidate = np.triu((bands[:, None] == bands).any(axis=2), 1)
    if low[0] != high[0]:
        is_candidate &= blocks[:, None] != blocks
    if not is_candidate.any():
        return
    sizes = np.array([len(ngrams) for ngrams in sets])
    intersections = _intersection_sizes(sets)
    jaccards = intersections / np.maximum(sizes[:, None] + sizes - intersections, 1)
    is_link = is_candidate & (jaccards >= threshold)
    link_counts = (is_link | is_link.T) @ copies
    roots = vertices[local_connected_components(len(members), *np.nonzero(is_link))]
    for i in np.flatnonzero(link_counts):
        is_partner = is_link[i] & with_partners
        yield vertices[i], roots[i], link_counts[i], vertices[is_partner], jaccards[
            i, is_partner
        ]


def _intersection_sizes(sets: tuple[np.ndarray, ...]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    N-grams that occur in only one set are skipped, so only off-diagonal entries are valid.
    """
    ngrams = np.concatenate(sets)
    order = np.argsort(ngrams)
    _, counts = tokens.run_length_encode(ngrams[order])
    set_ids = tokens.group_indices(np.array([len(ngram_set) for ngram_set in sets]))
    set_ids = set_ids[order[np.repeat(counts > 1, counts)]]
    shared_counts = counts[counts > 1]
    intersections = np.zeros((len(sets), len(sets)))
    for chunk in np.array_split(
        shared_counts, math.ceil(len(shared_counts) / _NGRAMS_PER_CHUNK) or 1
    ):
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[set_ids[: chunk.sum()], tokens.group_indices(chunk)] = 1
        intersections += incidence @ incidence.T
        set_ids = set_ids[chunk.sum() :]
    return intersections
