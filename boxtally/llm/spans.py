"""Text span operations implemented with built-in column expressions.

Offsets are in code points, and end offsets are exclusive. Cost is roughly linear in text length,
regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    concat,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

CONTEXT_CHARS = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers in O(log n) steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(steps, initial, scan_step)

    return let(values.cast("array<int>"), scan)


def regexp_spans(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match empty strings.

    Each span has `start`, `end`, `value`, and the unmatched context `before` and `after` it.
    """

    def build_spans(parts: Column) -> Column:
        gaps, matches = parts["gaps"], parts["values"]
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        struct(split(text, pattern).alias("gaps"), matches.alias("values")), build_spans
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted `spans` in `text`. Overlapping spans share one replacement."""

    def rebuild_text(parts: Column) -> Column:
        chars, max_ends = parts["chars"], parts["reached"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            segment = concat(slice_text(prev_end, span["start"]), replacement(span))
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(array_max(max_ends), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    parts = struct(split(text, "").alias("chars"), max_ends.alias("reached"))
    return when(size(spans) > 0, let(parts, rebuild_text)).otherwise(text)
