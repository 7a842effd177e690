"""Latent semantic passage retrieval using TF-IDF, randomized SVD in Spark and cosine similarity.

Terms are hashed unigrams and bigrams. Each text is split into 16-word segments, and each pair of
adjacent segments forms a passage, so passages overlap by half and cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxtally.llm import tokens
from boxtally.llm.tasks import aggregate_array

SEGMENT_WORDS = 16
PASSAGE_WORDS = 2 * SEGMENT_WORDS
QUERY_WORDS = 2 * PASSAGE_WORDS
TERM_BITS = 18

_OVERSAMPLING = 8
# Maximum number of passage-query pairs scored per batch.
_SCORE_CELLS = 1 << 21


@dataclass(frozen=True)
class TextSegments:
    """Texts split into consecutive segments. `terms` holds one unigram and one bigram per word."""

    words: tokens.Words
    terms: np.ndarray
    texts: np.ndarray  # source text index of each segment
    sizes: np.ndarray  # word count of each segment

    @classmethod
    def strips(cls, texts: pa.Array) -> TextSegments:
        words = tokens.tokenize_words(texts)
        counts = -(-words.counts // SEGMENT_WORDS)
        remaining = np.repeat(
            words.counts, counts
        ) - SEGMENT_WORDS * tokens.positions_in_group(counts)
        return cls(
            words,
            _terms(words),
            tokens.group_indices(counts),
            np.minimum(remaining, SEGMENT_WORDS),
        )

    @classmethod
    def queries(cls, texts: pa.Array) -> TextSegments:
        """Build one segment per text, evenly splitting texts longer than `QUERY_WORDS`."""
        words = tokens.tokenize_words(texts)
        counts = -(-words.counts // QUERY_WORDS)
        text_ids = tokens.group_indices(counts)
        sizes = (words.counts[text_ids] + tokens.positions_in_group(counts)) // counts[
            text_ids
        ]
        return cls(words, _terms(words), text_ids, sizes)

    def term_owners(self) -> np.ndarray:
        return tokens.group_indices(2 * self.sizes)

    def squared_norms(self, idf: np.ndarray) -> np.ndarray:
        """Return each segment's squared TF-IDF norm, treating repeated terms as distinct."""
        return np.add.reduceat(
            np.square(idf[self.terms]), 2 * tokens.group_offsets(self.sizes)
        )


@dataclass(frozen=True, eq=False)
class LatentIndex:
    """A latent space over the query vocabulary, with the queries projected into it."""

    idf: np.ndarray
    columns: (
        np.ndarray
    )  # row index in `basis` for each term, or -1 if out of vocabulary
    basis: np.ndarray
    probes: np.ndarray

    def search(
        self, segments: TextSegments, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of segment and query indices for passages that are similar to a query.

        Each passage is identified by its first segment. Cosine similarity is estimated in the
        latent space and normalized by the maximum possible for a query of that length.
        """
        vectors = _sparse_dense_matmul(
            self.basis, *_term_occurrences(segments, self.columns), len(segments.sizes)
        )
        squared_norms = segments.squared_norms(self.idf)
        has_next = segments.texts[1:] == segments.texts[:-1]
        vectors[:-1] += vectors[1:] * has_next[:, None]
        squared_norms[:-1] += squared_norms[1:] * has_next
        thresholds = min_cosine * np.sqrt(squared_norms)
        batch_size = max(1, _SCORE_CELLS // len(self.probes))
        for start in range(0, len(vectors), batch_size):
            scores = vectors[start : start + batch_size] @ self.probes.T
            hits = np.flatnonzero(
                scores >= thresholds[start : start + batch_size, None]
            )
            yield start + hits // len(self.probes), hits % len(self.probes)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the IDF of every term, treating each segment of each `text` as a document."""
    num_terms = 1 << TERM_BITS

    def accumulate_counts(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in tokens.chunks(batch["text"]):
            segments = TextSegments.strips(batch["text"][chunk])
            segment_terms = tokens.distinct(
                segments.term_owners() << TERM_BITS | segments.terms
            )
            np.add.at(totals, segment_terms & num_terms - 1, 1)
            totals[num_terms] += len(segments.sizes)

    totals = aggregate_array(texts, accumulate_counts, (num_terms + 1,), np.int64)
    return np.log((totals[num_terms] + 2) / (totals[:num_terms] + 1)).astype(np.float32)


def fit_index(
    texts: DataFrame, queries: TextSegments, idf: np.ndarray, rank: int
) -> LatentIndex:
    """Project `queries` onto the leading singular vectors of the TF-IDF matrix of `texts`.

    The matrix has one row per `text` segment, scaled to norm `weight`, and one column per query
    term. It is never materialized: Spark tasks multiply it by thin matrices, first a random one to
    approximate its range, then a basis of that range (Halko et al., 2011).
    """
    vocabulary = tokens.distinct(queries.terms)
    term_to_column = np.full(len(idf), -1, np.int32)
    term_to_column[vocabulary] = np.arange(len(vocabulary))
    weights = idf[vocabulary, None]

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        weighted = matrix * weights

        def accumulate_product(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in tokens.chunks(batch["text"]):
                segments = TextSegments.queries(batch["text"][chunk])
                rows, terms = _term_occurrences(segments, term_to_column)
                scale = batch["weight"][chunk].to_numpy()[segments.texts] ** 2
                projections = _sparse_dense_matmul(
                    weighted, rows, terms, len(segments.sizes)
                )
                projections *= (scale / segments.squared_norms(idf))[:, None]
                order = np.argsort(terms, kind="stable")
                acc += _sparse_dense_matmul(
                    projections, terms[order], rows[order], len(acc)
                )

        return (
            aggregate_array(texts, accumulate_product, matrix.shape, np.float32)
            * weights
        )

    shape = len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary))
    range_basis, _ = np.linalg.qr(
        multiply_by_gram(np.random.default_rng(0).standard_normal(shape, np.float32))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        range_basis.T @ multiply_by_gram(range_basis)
    )
    # Divide by the singular values so that components common to all text do not dominate.
    basis = (
        weights
        * (range_basis @ eigenvectors[:, -rank:])
        / np.sqrt(np.maximum(eigenvalues[-rank:], 1))
    )

    # Scale each query vector so that its own query scores 1, regardless of projection loss.
    vectors = _sparse_dense_matmul(
        basis, *_term_occurrences(queries, term_to_column), len(queries.sizes)
    )
    max_overlap = np.minimum(
        queries.sizes / PASSAGE_WORDS, PASSAGE_WORDS / queries.sizes
    )
    squared_norms = queries.squared_norms(idf)
    scale = np.sqrt(squared_norms / max_overlap) / (
        np.square(vectors).sum(axis=1) + 1e-12
    )
    query_vectors = (vectors * scale[:, None]).astype(np.float32)
    return LatentIndex(idf, term_to_column, basis, query_vectors)


def _terms(words: tokens.Words) -> np.ndarray:
    next_hashes = np.roll(words.hashes, -1)
    next_hashes[np.cumsum(words.counts)[words.counts > 0] - 1] = 0
    bigrams = tokens.mix64(words.hashes * tokens.GOLDEN_RATIO_64 + next_hashes)
    return (np.stack([words.hashes, bigrams], axis=1).ravel() >> 64 - TERM_BITS).view(
        np.int64
    )


def _term_occurrences(
    segments: TextSegments, term_to_column: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment and column indices of every occurrence of an indexed term."""
    column_indices = term_to_column[segments.terms]
    indexed_positions = np.flatnonzero(column_indices >= 0)
    return segments.term_owners()[indexed_positions], column_indices[indexed_positions]


def _sparse_dense_matmul(
    dense: np.ndarray, rows: np.ndarray, cols: np.ndarray, num_rows: int
) -> np.ndarray:
    """Multiply a sparse COO matrix, with a 1 for each (`rows`, `cols`) pair, by `dense`.

    `rows` must be sorted. Output rows are ordered by descending entry count, so each iteration only
    updates a contiguous prefix of them.
    """
    counts = np.bincount(rows, minlength=num_rows)
    order = np.argsort(-counts)
    starts = tokens.group_offsets(counts)[order]
    sums = np.zeros((num_rows, dense.shape[1]), dense.dtype)
    for offset, num_active in enumerate(num_rows - np.cumsum(np.bincount(counts))[:-1]):
        sums[:num_active] += dense.take(cols[starts[:num_active] + offset], axis=0)
    return sums.take(np.argsort(order), axis=0)
