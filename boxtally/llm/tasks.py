"""Helpers for Python tasks whose memory usage is independent of input size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_STRIPES = 1024
_STRIPE_SCHEMA = "stripe int, part binary"


def aggregate_array(
    rows: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate `rows` into a zero-initialized array by calling `add_batch(array, batch)`.

    Each task builds a partial array and splits it into stripes, which are shuffled by stripe ID
    and summed on the executors. The driver collects only one array, regardless of task count.
    """
    size = math.prod(shape)
    striped_shape = _STRIPES, math.ceil(size / _STRIPES)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = np.zeros(striped_shape, dtype)
        for batch in batches:
            add_batch(stripes.ravel()[:size].reshape(shape), batch)
        yield _serialize_stripes(
            {i: stripe for i, stripe in enumerate(stripes) if stripe.any()}
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for stripe_id, stripe_bytes in zip(
                *batch.to_pydict().values(), strict=True
            ):
                sums[stripe_id] = sums.get(stripe_id, 0) + np.frombuffer(
                    stripe_bytes, dtype
                )
        yield _serialize_stripes(sums)

    partial_sums = rows.mapInArrow(accumulate, _STRIPE_SCHEMA).repartition("stripe")
    total = np.zeros(striped_shape, dtype)
    for stripe_id, stripe_bytes in partial_sums.mapInArrow(
        merge, _STRIPE_SCHEMA
    ).collect():
        total[stripe_id] = np.frombuffer(stripe_bytes, dtype)
    return total.ravel()[:size].reshape(shape)


def _serialize_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "stripe": pa.array(list(stripes), pa.int32()),
            "part": pa.array(
                [stripe.tobytes() for stripe in stripes.values()], pa.binary()
            ),
        }
    )
