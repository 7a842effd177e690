"""Words and n-grams of an Arrow column of texts, as 64-bit hashes.

These helpers run inside tasks. They work on the column's bytes with array operations, a few hundred
kilobytes at a time, and never make a Python string.

A word is a lower-cased run of ASCII letters, digits and non-ASCII characters other than common
punctuation. Scripts that are written without spaces are not segmented.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROW_BITS = 12
SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTES[n] keeps the first n bytes of a little-endian 64-bit number.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_ASCII_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)
)

# Latin-1 signs, general punctuation and CJK punctuation: first byte, last second byte, length.
_PUNCTUATION_BLOCKS = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))


class Words(NamedTuple):
    """The words of several texts, end to end."""

    hashes: np.ndarray
    heads: np.ndarray  # the first eight bytes of each word
    counts: np.ndarray  # words per text


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that any of their bits can serve as a hash."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed 32-bit factors. Each puts well-mixed 32-bit hashes into another order."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
            np.uint32
        )
        | 1
    )


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each group begins, if groups of these sizes lie end to end."""
    return np.cumsum(counts) - counts


def group_indices(counts: np.ndarray) -> np.ndarray:
    """The group of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """The place of each element in its group, from 0."""
    return np.arange(counts.sum()) - np.repeat(group_offsets(counts), counts)


def run_length_encode(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and how often each occurs."""
    is_first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_first[1:])
    firsts = np.flatnonzero(is_first)
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For hashes this is several times faster than `np.unique`."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def hash_text(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), "little"
    )


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Cut a column between texts into about `CHUNK_BYTES`, at most 2**CHUNK_ROW_BITS rows."""
    sizes = np.maximum(
        pc.binary_length(texts).to_numpy(), CHUNK_BYTES >> CHUNK_ROW_BITS
    )
    _, rows = run_length_encode(group_offsets(sizes) // CHUNK_BYTES)
    return (slice(*bounds) for bounds in pairwise([0, *np.cumsum(rows).tolist()]))


def sliding_uint64_view(data: np.ndarray | bytes) -> np.ndarray:
    """A view of the eight bytes that start at each position of `data`, as numbers."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def normalize_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in lower case with spaces for all but words, and where each text starts.

    Every text stands between two spaces of its own, and eight more follow the last.
    """
    spaced = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    offsets = np.frombuffer(spaced.buffers()[1], np.int32, len(spaced) + 1)
    raw = (
        bytearray(spaced.buffers()[2][: offsets[-1]]).translate(_ASCII_TO_SPACE)
        + b" " * 8
    )
    data = np.frombuffer(raw, np.uint8)
    for first, last_second, length in _PUNCTUATION_BLOCKS:
        if first in raw:
            found = np.flatnonzero(data == first)
            data[found[data[found + 1] <= last_second, None] + np.arange(length)] = (
                SPACE
            )
    return data, offsets


def tokenize_words(texts: pa.Array) -> Words:
    data, offsets = normalize_text_bytes(texts)
    inside = data != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    heads = sliding_uint64_view(data)[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    long = np.flatnonzero(lengths > 8)
    pieces = (lengths[long] - 1) >> 3
    word = np.repeat(long, pieces)
    skipped = 8 * positions_in_group(pieces) + 8
    tails = (
        sliding_uint64_view(data)[starts[word] + skipped]
        & LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    sums = heads.copy()
    sums[long] += np.add.reduceat(
        mix64(tails + skipped.view(np.uint64) * GOLDEN_RATIO_64), group_offsets(pieces)
    )
    return Words(mix64(sums), heads, np.diff(np.searchsorted(starts, offsets)))


def word_ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of `size` words, and their number per text.

    A shorter text has one n-gram, made of the words that it has.
    """
    missing = np.maximum(size - words.counts, 0)
    padded = np.insert(words.hashes, np.repeat(np.cumsum(words.counts), missing), 0)
    windows = len(padded) - size + 1
    rolled = padded[:windows].copy()
    for step in range(1, size):
        rolled *= GOLDEN_RATIO_64
        rolled += padded[step : windows + step]
    counts = words.counts + missing - size + 1
    return (
        mix64(rolled[np.arange(counts.sum()) + (size - 1) * group_indices(counts)]),
        counts,
    )
