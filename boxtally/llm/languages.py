"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. Every slot stores one bit per
language, so the bitwise AND of an n-gram's slots is a bitmask of all languages that contain it.
Hits are counted per language and corrected for each filter's false positive rate, and the text is
assigned the highest-scoring language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftright,
)

from boxtally.llm.corpus import sanitize_text
from boxtally.llm.tokens import (
    LOW_BYTE_MASKS,
    SPACE,
    chunks,
    normalize_text_bytes,
    mix64,
    sliding_uint64_view,
    run_length_encode,
)
from boxtally.sources.literals import create_local_df
from boxtally.workspace import materialize

UNDETERMINED = "und"
NGRAM_BYTES = (3, 5)
PROBES = 3
MAX_LANGUAGES = 512

# Lookup table from a byte value to its eight bits, least significant first.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters, with `languages[i]` stored in bit `i % 8` of `planes[i // 8]`."""

    languages: list[str]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        set_bits = [np.bincount(plane, minlength=256) @ _BITS for plane in self.planes]
        return (
            np.concatenate(set_bits)[: len(self.languages)] / self.planes.shape[1]
        ) ** PROBES

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the detected `language` and its `score`.

        The score is the text's n-gram hit rate, corrected for false positives. Null texts and texts
        without letters return `und` with score 0, as do all texts if the filters are empty. Ties go
        to the language with the most training text.
        """
        fp_rates = self.false_positive_rates()
        labels = np.array(self.languages)

        @arrow_udf("language string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            hit_rates = np.concatenate(
                [self._hit_shares(texts[chunk]) for chunk in chunks(texts)]
            )
            corrected = np.clip(
                (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
            )
            has_letter = pc.match_substring_regex(texts, r"\pL")
            language = pc.if_else(
                has_letter, labels[corrected.argmax(axis=1)], UNDETERMINED
            )
            score = pc.if_else(has_letter, corrected.max(axis=1), 0.0)
            return pa.StructArray.from_arrays([language, score], ["language", "score"])

        return identify_language(sanitize_text(text))

    def _hit_shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams that match each language's filter."""
        num_slots = self.planes.shape[1]
        slot_bits = num_slots.bit_length() - 1
        mask_counts = np.zeros((len(self.planes), len(texts) * 256))
        totals = np.zeros(len(texts))
        for ngrams, counts in _extract_ngrams(texts):
            hashes = mix64(ngrams).view(np.int64)
            probes = [
                hashes >> probe * slot_bits & num_slots - 1 for probe in range(PROBES)
            ]
            row_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
            for plane, histogram in zip(self.planes, mask_counts, strict=True):
                masks = np.bitwise_and.reduce([plane[probe] for probe in probes])
                histogram += np.bincount(row_offsets + masks, minlength=len(histogram))
            totals += counts
        popcounts = np.hstack(mask_counts.reshape(-1, len(texts), 256) @ _BITS)
        return popcounts[:, : len(self.languages)] / np.maximum(totals, 1)[:, None]


def train_language_filters(
    docs: DataFrame,
    min_frequency: float = 2e-6,
    min_ratio: float = 0.2,
    slot_bits: int = 21,
) -> LanguageFilters:
    """Build the filters from the `text` of every row of `docs` with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    `min_frequency`, and at least `min_ratio` times its highest relative frequency in any language.
    This prevents quotations and mislabelled texts from saturating the filters as the corpus grows.
    The filters use 2**slot_bits bytes per eight languages. Only the filters and the per-language
    totals are collected to the driver.
    """
    if not 0 < slot_bits * PROBES < 64:
        raise ValueError(
            f"{PROBES} slot numbers of {slot_bits} bits do not fit one hash."
        )
    labelled_docs = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    ngram_counts = materialize(
        labelled_docs.mapInArrow(_count_ngrams, "lang string, ngram bigint, n bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n")),
        "language-ngrams",
    )
    language_totals = (
        ngram_counts.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "lang")
    )
    language_rows = language_totals.limit(MAX_LANGUAGES + 1).collect()
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    indexed_rows = [(index, *row) for index, row in enumerate(language_rows)]
    languages = create_local_df(
        docs.sparkSession, indexed_rows, "number int, lang string, total bigint"
    )

    selected_ngrams = (
        ngram_counts.join(broadcast(languages), "lang")
        .withColumn("share", col("n") / col("total"))
        .filter(col("share") >= min_frequency)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("ngram")))
        .filter(col("share") >= min_ratio * col("top_share"))
    )
    labels = [row.lang for row in language_rows] or [UNDETERMINED]
    return LanguageFilters(
        labels, _build_bit_planes(selected_ngrams, len(labels), slot_bits)
    )


def _build_bit_planes(
    ngrams: DataFrame, num_languages: int, slot_bits: int
) -> np.ndarray:
    """Build the bit planes by setting the bit for language `number` in each slot of an `ngram`."""
    slots = [
        shiftright("ngram", probe * slot_bits)
        .bitwiseAND((1 << slot_bits) - 1)
        .cast("int")
        for probe in range(PROBES)
    ]
    slot_masks = (
        ngrams.withColumn("slot", explode(array(*slots)))
        .groupBy(shiftright("number", 3).alias("plane"), "slot")
        .agg(expr("bit_or(shiftleft(1, number % 8))").alias("mask"))
        .toArrow()
    )
    planes = np.zeros(((num_languages + 7) // 8, 1 << slot_bits), np.uint8)
    planes[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = slot_masks[
        "mask"
    ].to_numpy()
    return planes


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunks(texts):
                for ngrams, _ in _extract_ngrams(texts[chunk]):
                    distinct, counts = run_length_encode(np.sort(ngrams))
                    columns = [
                        pa.repeat(language, len(counts)),
                        mix64(distinct).view(np.int64),
                    ]
                    yield pa.record_batch([*columns, counts], ["lang", "ngram", "n"])


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the integer-encoded n-grams and their count per text, for each n-gram length.

    Digits and punctuation are treated as spaces, and consecutive spaces are collapsed.
    """
    data, offsets = normalize_text_bytes(texts)
    np.putmask(data, data <= ord("9"), SPACE)
    is_extra_space = np.zeros(len(data), bool)
    is_extra_space[1:-8] = (data[1:-8] == SPACE) & (data[:-9] == SPACE)
    is_extra_space[offsets] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    windows = sliding_uint64_view(data[~is_extra_space])[: offsets[-1]].copy()
    for length in NGRAM_BYTES:
        in_bounds = np.ones(len(windows), bool)
        in_bounds[
            np.maximum(offsets[1:, None] - np.arange(1, length), offsets[:-1, None])
        ] = False
        yield windows[in_bounds] & LOW_BYTE_MASKS[length], np.maximum(
            np.diff(offsets) - length + 1, 0
        )
