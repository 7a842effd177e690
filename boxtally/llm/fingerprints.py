"""Order MinHash document fingerprints (Marçais et al., 2019), a proxy for edit distance.

Each k-mer is tagged with its occurrence number so that repeats stay distinct. Each hash function
selects the few k-mers with the smallest hashes, which are then hashed together in text order. Two
texts match on a component only if they have the same selected k-mers in the same order, so unlike
plain MinHash the fingerprint is sensitive to reordered and repeated passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, sequence, size, substr

from boxtally.llm.corpus import sanitize_text
from boxtally.llm.tokens import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    mix64,
    sliding_uint64_view,
    odd_multipliers,
)

COMPONENT_BYTES = 4

# This byte never occurs in valid UTF-8, so padding cannot collide with content.
_PADDING = b"\xff"
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Number of hash values ranked per batch, small enough to fit in a CPU core's cache.
_CELLS = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of `components` tuples of `tuple_size` k-mers, each `kmer_bytes` long."""

    kmer_bytes: int = 8
    tuple_size: int = 2
    components: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.tuple_size < self.kmer_bytes <= 8:
            raise ValueError("Expected 0 < tuple_size < kmer_bytes <= 8.")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a binary fingerprint of the full text, row by row and without a shuffle.

        Equal texts have equal fingerprints, and null is treated as empty. Texts are padded at both
        ends, so empty and very short ones also get a full-length fingerprint.
        """

        @arrow_udf("binary")
        def order_minhash(texts: pa.Array) -> pa.Array:
            multipliers = odd_multipliers(self.components)[:, None]
            encoded = (text.as_py() for text in texts.cast(pa.large_binary()))
            return pa.array(
                [self._sketch(text, multipliers) for text in encoded], pa.binary()
            )

        return order_minhash(sanitize_text(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of components that match between two fingerprints, from 0 to 1."""

        def is_match(component: Column) -> Column:
            start = component * COMPONENT_BYTES + 1
            width = lit(COMPONENT_BYTES)
            return substr(left, start, width) == substr(right, start, width)

        components = sequence(lit(0), lit(self.components - 1))
        return size(F.filter(components, is_match)) / self.components

    def _sketch(self, text: bytes, multipliers: np.ndarray) -> bytes:
        kmers, positions, occurrence_hashes = self._numbered_kmers(text)
        selected = np.empty((self.components, self.tuple_size), np.intp)
        batch_size = max(1, _CELLS // len(occurrence_hashes))
        for start in range(0, self.components, batch_size):
            ranks = multipliers[start : start + batch_size] * occurrence_hashes
            rows = np.arange(len(ranks))
            for slot in range(self.tuple_size):
                selected[start : start + batch_size, slot] = min_indices = ranks.argmin(
                    axis=1
                )
                ranks[rows, min_indices] = _LOW_32_MASK
        in_text_order = (
            np.sort(positions[selected] << 32 | kmers[selected], axis=1) & _LOW_32_MASK
        )
        tuple_hashes = np.zeros(self.components, np.uint64)
        for kmer in in_text_order.T:
            tuple_hashes = tuple_hashes * GOLDEN_RATIO_64 + kmer
        return mix64(tuple_hashes).astype(">u4").tobytes()

    def _numbered_kmers(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each k-mer's hash, its position and a hash of (k-mer, occurrence number)."""
        padded = _PADDING * (self.kmer_bytes - 1) + text + _PADDING * 7
        hashes = mix64(sliding_uint64_view(padded) & LOW_BYTE_MASKS[self.kmer_bytes])
        indices = np.arange(len(hashes), dtype=np.uint64)
        sorted_keys = np.sort(hashes << 32 | indices)
        kmers = sorted_keys >> 32
        run_starts = indices.copy()
        run_starts[1:] *= kmers[1:] != kmers[:-1]
        occurrences = indices - np.maximum.accumulate(run_starts)
        return (
            kmers,
            sorted_keys & _LOW_32_MASK,
            mix64(occurrences << 32 | kmers).astype(np.uint32),
        )
