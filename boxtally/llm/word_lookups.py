"""Exact lookups over arrays of word hashes: phrase search and bag-of-words overlap."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from boxtally.llm import tokens

# Maximum number of leading words used as a phrase's lookup key.
_PREFIX_WORDS = 4
_BATCH_PAIRS = 1 << 18
_SIEVE_BITS, _WORD_BITS = 20, 32


class PhraseIndex:
    """A prefix index for finding candidate phrase start positions. Empty phrases never match."""

    def __init__(self, phrases: Sequence[np.ndarray]) -> None:
        prefix_lengths = np.minimum([len(phrase) for phrase in phrases], _PREFIX_WORDS)
        self.openings = {}
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        for n in tokens.distinct(prefix_lengths[prefix_lengths > 0]).tolist():
            phrase_ids = np.flatnonzero(prefix_lengths == n)
            keys = _ngram_hashes(
                np.concatenate([phrases[i][:n] for i in phrase_ids]), n
            )[::n]
            self.openings[n] = np.sort(keys), phrase_ids[np.argsort(keys)]
            self.sieve[keys >> 64 - _SIEVE_BITS] = True

    def search(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (positions, phrase IDs) for the phrase prefixes found in `words`."""
        for n, (keys, phrase_ids) in self.openings.items():
            hashes = _ngram_hashes(words, n)
            positions = np.flatnonzero(self.sieve[hashes >> 64 - _SIEVE_BITS])
            left, right = (
                np.searchsorted(keys, hashes[positions], side)
                for side in ("left", "right")
            )
            ends = np.cumsum(right - left)
            num_pairs = np.sum(right - left)
            for batch_start in range(0, num_pairs, _BATCH_PAIRS):
                pair_ids = np.arange(
                    batch_start, min(batch_start + _BATCH_PAIRS, num_pairs)
                )
                hit_ids = np.searchsorted(ends, pair_ids, "right")
                yield positions[hit_ids], phrase_ids[
                    right[hit_ids] - ends[hit_ids] + pair_ids
                ]


class BagOfWordsIndex:
    """An index for counting the words a span shares with an indexed text, ignoring word order."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray) -> None:
        self.sizes = sizes
        self.cells, self.repeats = _count_words_by_group(words, sizes)

    def shared(
        self,
        bag_ids: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Count shared words per (bag, span), an upper bound on the longest common subsequence."""
        sizes = ends - starts
        keys, counts = _count_words_by_group(
            words[np.repeat(starts, sizes) + tokens.positions_in_group(sizes)], sizes
        )
        span_ids = keys >> _WORD_BITS
        lookup_keys = bag_ids[span_ids] << _WORD_BITS | keys & (1 << _WORD_BITS) - 1
        indices = np.searchsorted(self.cells[:-1], lookup_keys)
        overlap = np.minimum(counts, self.repeats[indices]) * (
            self.cells[indices] == lookup_keys
        )
        return np.bincount(span_ids, overlap, len(bag_ids))


def _ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Return the rolling hash of the n-gram starting at each position."""
    hashes = words
    for offset in range(1, n):
        hashes = hashes[:-1] * tokens.GOLDEN_RATIO_64 + words[offset:]
    return hashes


def _count_words_by_group(
    words: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, bit-packed (group, word) keys and their counts."""
    truncated_hashes = (words >> 64 - _WORD_BITS).view(np.int64)
    return tokens.run_length_encode(
        np.sort(tokens.group_indices(sizes) << _WORD_BITS | truncated_hashes)
    )
