"""Regex patterns for PII identifiable by format alone (seeds) and for candidate PII tokens.

The patterns use possessive quantifiers and never start in the middle of a run. This does not change
what they match, but it prevents quadratic backtracking and stack overflows on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from boxtally.llm.spans import let, regexp_spans


class PiiPattern(NamedTuple):
    """A regex `pattern`, a match validator, and a required substring (`sign`) for prefiltering."""

    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    sign: str = ""

    def mentions(self, text: Column, kind: str | None) -> Column:
        valid = F.filter(
            regexp_spans(text, self.pattern), lambda m: self.is_valid(m["value"])
        )
        tagged = transform(
            valid, lambda m: m.withField("kind", lit(kind).cast("string"))
        )
        return when(text.contains(self.sign), tagged).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    """Check that `value` has 13 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            translate(digit, "123456789", "246813579")
        )

    def is_valid_number(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), to_luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int"))
        return length(digits).between(13, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid_number)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


_MAILBOX = "[A-Za-z0-9._%+-]"

SEED_PATTERNS = {
    "email": PiiPattern(
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
    ),
    "ip": PiiPattern(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": PiiPattern(r"[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    "phone": PiiPattern(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, sign="+"),
}

# Six or more characters including a digit, optionally in groups, e.g. AB-1234/7 or 020 7946 0958.
CANDIDATE_PATTERN = PiiPattern(
    r"(?<![\p{L}\w./@-])(?=[A-Za-z_./@-]*+[0-9])\w++(?:[./@-]\w++| [0-9]++\b)*+",
    lambda value: length(value) >= 6,
)


def find_mentions(text: Column) -> Column:
    """Extract seeds and candidates as `regexp_spans` with a `kind`, which is null for candidates."""
    patterns = [*SEED_PATTERNS.items(), (None, CANDIDATE_PATTERN)]
    return when(
        text.rlike("[0-9@]"), concat(*(p.mentions(text, kind) for kind, p in patterns))
    )
