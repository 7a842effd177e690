"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

The classifier trains on confirmed toxic texts (positives) and unlabelled texts, some of which are
also toxic. Given the class prior p, the negative-class risk is estimated as the risk of classifying
unlabelled texts as non-toxic, minus p times that risk on the positives. The true risk cannot be
negative, so training switches to gradient ascent whenever the estimate is, to prevent overfitting.

Features are words and their four- and six-byte prefixes, which generalize to unseen inflections.
Spark counts them over all distinct texts to select those associated with toxicity. A linear model
is then fitted on the selected features with NumPy, using a bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from boxtally.llm.corpus import (
    document_key,
    in_sample,
    materialize_lookup,
    sanitize_text,
)
from boxtally.llm.tasks import aggregate_array
from boxtally.llm.tokens import (
    CHUNK_ROW_BITS,
    LOW_BYTE_MASKS,
    chunks,
    mix64,
    group_indices,
    run_length_encode,
    tokenize_words,
)
from boxtally.workspace import materialize, materialize_with_metric

PREFIX_BYTES = (4, 6)

# Feature selection thresholds: the number of positives containing the feature, its log-likelihood
# ratio against other texts, and its precision as estimated from the class prior.
MIN_EXAMPLES = 3
MIN_EVIDENCE = 6.0
MIN_PRECISION = 0.5

# Added to the word count when normalizing counts, so that one word cannot dominate a short text.
_LENGTH_PRIOR = 100
# Approximate number of features counted per corpus scan.
_BLOCK_FEATURES = 1 << 20
_STEPS, _STEP_SIZE, _RIDGE = 600, 0.1, 1e-5
_ENCODED_SCHEMA = "place bigint, positive boolean, unlabelled boolean, columns array<int>, values array<float>"
_ROW_MASK = np.uint64((1 << CHUNK_ROW_BITS) - 1)


class _SparseMatrix(NamedTuple):
    """A sparse document-feature matrix in coordinate (COO) format, with `height` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear classifier whose `weights` align with the sorted feature hashes in `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score lowest."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            matrices = (_encode(texts[chunk], self.features) for chunk in chunks(texts))
            margins = np.concatenate(
                [matrix.times(self.weights) for matrix in matrices]
            )
            return pa.array(_sigmoid(margins + self.bias))

        return toxicity(sanitize_text(text))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 10_000,
    max_unlabelled: int = 30_000,
    max_features: int = 1 << 14,
) -> ToxicityModel:
    """Train on positives marked 1 in `labels` (`doc_id`, `toxic`), with all `docs` as unlabelled.

    Texts are deduplicated, so the number of duplicates has no effect on the model.

    `prior` is the fraction of toxic texts. It defaults to their fraction of the labelled texts,
    which is the only use of label 0, or to their fraction of the corpus if no text is labelled 0.
    Weights are fitted on at most `max_positives` toxic texts and about `max_unlabelled` texts
    sampled from the corpus. Every feature that recurs in those positives is counted over all
    texts, and the `max_features` most discriminative are selected.

    Null labels and null IDs are ignored. A text with conflicting labels, including across
    duplicates, is treated as toxic. With no positives, the model scores every text near 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max(col("toxic") == 1).alias("toxic"))
    doc_keys = docs.select("doc_id", document_key().alias("key")).join(
        doc_labels, "doc_id", "left"
    )
    text_labels, (num_texts, num_labelled, num_toxic) = materialize_with_metric(
        doc_keys.groupBy("key.text_hash").agg(
            xxhash64(F.min("key")).alias("place"),
            F.max("toxic").alias("toxic"),
            count("*").alias("copies"),
        ),
        "verdicts",
        array(count("*"), count("toxic"), count_if("toxic")),
    )
    if not num_toxic:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -20.0)
    if prior is None:
        prior = num_toxic / (
            num_labelled if num_labelled > num_toxic else num_texts + 1
        )

    texts = _deduplicate_texts(docs, text_labels.filter("copies > 1"))
    positives = text_labels.filter("toxic").orderBy("text_hash").limit(max_positives)
    sample, num_positives = materialize_with_metric(
        texts.join(broadcast(positives.select("place", "toxic")), "place", "left")
        .withColumn("positive", isnotnull("toxic"))
        .withColumn("unlabelled", in_sample(max_unlabelled, num_texts))
        .filter("positive or unlabelled")
        .select("place", "text", "positive", "unlabelled"),
        "toxicity-sample",
        count_if("positive"),
    )
    base_rate = min(num_positives / num_texts, 1 - 1e-9)
    features = _select_features(
        texts, sample.filter("positive"), base_rate, prior, max_features
    )
    coverage = _count_texts_with_features(texts, features) / num_texts
    encoded = sample.mapInArrow(
        partial(_encode_sample, features), _ENCODED_SCHEMA
    ).toArrow()
    # Sort the rows so that the fitted weights are identical across runs.
    encoded = encoded.sort_by("place")
    return ToxicityModel(features, *_fit(encoded, len(features), prior, coverage))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows that score below `threshold`, without a shuffle."""
    return docs.filter(model.score("text") < threshold)


def _deduplicate_texts(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text. `duplicates` maps each `text_hash` to the `place` to keep."""
    first_copies = duplicates.select("text_hash", col("place").alias("first"))
    joined = (
        docs.select(sanitize_text().alias("text"), document_key().alias("key"))
        .select("text", "key.*", xxhash64("key").alias("place"))
        .join(materialize_lookup(first_copies, "first-copies"), "text_hash", "left")
    )
    columns = "doc_id", "text", "place"
    deduplicated = (
        joined.filter(col("first") == col("place"))
        .select(*columns)
        .dropDuplicates(["place"])
    )
    singletons = joined.filter(isnull("first")).select(*columns)
    return singletons.union(materialize(deduplicated, "repeated-texts"))


def _recurring_features(
    positives: DataFrame,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the features that recur in `positives` and their counts, in sorted, bounded blocks."""
    partial_counts = positives.select("text").mapInArrow(
        _count_features, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n"))
    recurring, num_features = materialize_with_metric(
        totals.filter(col("n") >= MIN_EXAMPLES), "toxic-features", count("*")
    )
    num_blocks = math.ceil(num_features / _BLOCK_FEATURES)
    for i in range(num_blocks):
        block = recurring.filter(
            pmod(xxhash64("feature"), lit(num_blocks)) == i
        ).toArrow()
        features, order = np.unique(
            block["feature"].to_numpy().view(np.uint64), return_index=True
        )
        yield features, block["n"].to_numpy()[order]


def _document_frequencies(docs: DataFrame, features: np.ndarray) -> np.ndarray:
    def add_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunks(batch["text"]):
            np.add.at(counts, _encode(batch["text"][chunk], features).columns, 1)

    return aggregate_array(
        docs.select(sanitize_text().alias("text")), add_batch, features.shape, np.int64
    )


def _select_features(
    docs: DataFrame,
    positives: DataFrame,
    base_rate: float,
    prior: float,
    max_features: int,
) -> np.ndarray:
    """Select the top `max_features` overrepresented in `positives`, by log-likelihood ratio.

    `base_rate` is the fraction of `docs` that are in `positives`. The result is sorted by hash.
    """
    features = np.empty(0, np.uint64)
    scores = np.empty(0)
    for candidates, positive_counts in _recurring_features(positives):
        corpus_counts = _document_frequencies(docs, candidates)
        rate = np.minimum(positive_counts / corpus_counts, 0.999)
        log_likelihood_ratio = corpus_counts * (
            rate * np.log(rate / base_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
        )
        is_precise = (rate > base_rate) & (prior * rate / base_rate >= MIN_PRECISION)
        is_discriminative = is_precise & (log_likelihood_ratio >= MIN_EVIDENCE)
        features = np.append(features, candidates[is_discriminative])
        scores = np.append(scores, log_likelihood_ratio[is_discriminative])
        top_indices = np.lexsort((features, -scores))[:max_features]
        features = features[top_indices]
        scores = scores[top_indices]
    return np.sort(features)


def _count_texts_with_features(texts: DataFrame, features: np.ndarray) -> int:
    """Count the `texts` that contain at least one of the `features`."""

    def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunks(batch["text"]):
            total += len(np.unique(_encode(batch["text"][chunk], features).rows))

    return int(aggregate_array(texts.select("text"), add_batch, (1,), np.int64)[0])


def _stratification_weights(
    is_sampled: np.ndarray, has_features: np.ndarray, coverage: float
) -> np.ndarray:
    """Compute sample weights so texts with features match their corpus fraction, `coverage`.

    Otherwise, if the sample's toxic fraction exceeds the prior, the excess is fitted as non-toxic.
    """
    strata = (is_sampled & has_features, coverage), (
        is_sampled & ~has_features,
        1 - coverage,
    )
    return sum(fraction * mask / max(mask.sum(), 1) for mask, fraction in strata)


def _fit(
    sample: pa.Table, num_features: int, prior: float, coverage: float
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative PU risk under sigmoid loss with Adam, keeping weights >= 0."""
    columns = sample["columns"].combine_chunks()
    values = sample["values"].combine_chunks()
    rows = group_indices(columns.value_lengths().to_numpy())
    matrix = _SparseMatrix(
        rows, columns.flatten().to_numpy(), values.flatten().to_numpy(), len(sample)
    )
    positive_weights, unlabelled_weights = (
        sample[name].to_numpy() for name in ("positive", "unlabelled")
    )
    positive_weights = prior * positive_weights / positive_weights.sum()
    unlabelled_weights = _stratification_weights(
        unlabelled_weights, columns.value_lengths().to_numpy() > 0, coverage
    )

    params, first_moment, second_moment = np.zeros((3, num_features + 1))
    for step in range(1, _STEPS + 1):
        scores = _sigmoid(matrix.times(params) + params[-1])
        negative_weights = unlabelled_weights - positive_weights
        score_grad = (
            negative_weights - positive_weights
            if negative_weights @ scores >= 0
            else -negative_weights
        )
        margin_grad = score_grad * scores * (1 - scores)
        weight_grad = np.bincount(
            matrix.columns, matrix.values * margin_grad[matrix.rows], num_features
        )
        gradient = np.append(weight_grad + _RIDGE * params[:-1], margin_grad.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= _STEP_SIZE * (1 - step / _STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _feature_counts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel feature, row and count arrays sorted by feature, plus words per text."""
    words = tokenize_words(texts)
    prefixes = [
        mix64(words.heads & LOW_BYTE_MASKS[size] | np.uint64(size << 56))
        for size in PREFIX_BYTES
    ]
    rows = group_indices(words.counts).view(np.uint64)
    keys = np.concatenate(
        [hashes & ~_ROW_MASK | rows for hashes in (words.hashes, *prefixes)]
    )
    pairs, counts = run_length_encode(np.sort(keys))
    return pairs & ~_ROW_MASK, (pairs & _ROW_MASK).view(np.int64), counts, words.counts


def _encode(texts: pa.Array, features: np.ndarray) -> _SparseMatrix:
    hashes, rows, counts, lengths = _feature_counts(texts)
    unique_hashes, doc_counts = run_length_encode(hashes)
    indices = np.searchsorted(features, unique_hashes)
    is_known = indices < len(features)
    is_known[is_known] = features[indices[is_known]] == unique_hashes[is_known]
    mask = np.repeat(is_known, doc_counts)
    values = np.sqrt(
        counts[mask] * _LENGTH_PRIOR / (lengths[rows[mask]] + _LENGTH_PRIOR)
    )
    return _SparseMatrix(
        rows[mask],
        np.repeat(indices[is_known], doc_counts[is_known]),
        values,
        len(texts),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            features, counts = run_length_encode(
                _feature_counts(batch["text"][chunk])[0]
            )
            yield pa.record_batch({"feature": features.view(np.int64), "n": counts})


def _encode_sample(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in chunks(batch["text"])
    ):
        matrix = _encode(sub_batch["text"], features)
        row_order = np.argsort(matrix.rows, kind="stable")
        offsets = np.searchsorted(matrix.rows[row_order], np.arange(len(sub_batch) + 1))
        columns = pa.ListArray.from_arrays(
            offsets, matrix.columns[row_order].astype(np.int32)
        )
        values = pa.ListArray.from_arrays(
            offsets, matrix.values[row_order].astype(np.float32)
        )
        metadata = sub_batch.select(["place", "positive", "unlabelled"])
        yield metadata.append_column("columns", columns).append_column("values", values)
