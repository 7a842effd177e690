"""PII detection and redaction. All addresses, numbers and codes here are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

from boxtally.llm.pii import BootstrapRules, find_personal_data, redact_personal_data
from boxtally.llm.queries import personal_data_spans
from boxtally.sources.literals import create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_sample_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_summary(doc_id: int | None, text: str | None) -> tuple:
    may_contain_pii = re.search("[0-9@]", text or "")
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text if may_contain_pii else "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
    ]
    serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_seed_spans_match_regex_reference(spark, tmp_path, small_dir):
    rng = Random(5)
    parts = [
        *"@@...+ -_(😀é\n",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "4111111111111111",
    ]
    texts = [
        "".join(rng.choices([*parts, "+49 30 ", "555-0100"], k=30)) for _ in range(600)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 100_000,
        "a@" + "b." * 50_000 + "c",
        "10.0.0.1, " * 5000,
    ]
    texts += [row["text"] for row in read_sample_rows(small_dir, "documents")]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [reference_pii_summary(*row[:2]) for row in rows]
    assert all(
        sum(row[kind_index] > 0 for row in expected) > 20 for kind_index in range(1, 5)
    )
    assert_same_rows(personal_data_spans(spark, str(tmp_path)).drop("spans"), expected)


def make_phone_redaction_cases() -> dict[str, str]:
    """Map input texts to their redacted forms. `fax:` never appears next to a seed match."""
    return {
        **{f"Tel: +1 202 555 010{n}": "Tel: [PHONE]" for n in range(10)},
        **{f"tel: 555/01{n}9": "tel: [PHONE]" for n in range(6)},
        **{f"fax: 555/01{n}9": "fax: [PHONE]" for n in range(6)},
        "our fax: 555/0177 😀": "our fax: [PHONE] 😀",
        **{f"ask the user{n}@example.org": "ask the [EMAIL]" for n in range(5)},
        **{
            text: text
            for text in ("ask the others " * 50, "ask the A320-200 pilot", "tel: none")
        },
    }


def test_bootstrapping_alternates_between_patterns_and_values(spark):
    cases = {
        **make_phone_redaction_cases(),
        "é😀 a@b.org, +1.20.30.40.5060 and 4111 1111 1111 1111.": "é😀 [EMAIL], [PHONE] and [CARD].",
    }
    docs = documents(
        spark, [*enumerate(cases), (0, "Tel: +1 202 555 0100"), *EDGE_CASE_ROWS]
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    expected = [*enumerate(cases.values()), (0, "Tel: [PHONE]"), *EDGE_CASE_ROWS]
    assert_same_rows(redacted_df, collect_rows(documents(spark, expected)))


def test_pattern_learned_from_inferred_values_needs_second_iteration(spark):
    docs = documents(spark, enumerate(make_phone_redaction_cases()))
    detected_df = find_personal_data(docs, rules=BootstrapRules(iterations=1))
    spans_by_text = dict(collect_rows(detected_df.select("text", "spans")))
    (inferred_span,) = spans_by_text["fax: 555/0109"]
    assert (inferred_span["kind"], inferred_span["is_seed"]) == ("phone", False)
    assert inferred_span["confidence"] == round(10 / 18, 9)
    assert spans_by_text["our fax: 555/0177 😀"] == []


def test_learns_new_pii_kind_from_known_entities(spark):
    docs = documents(spark, [(n, f"see patient no. MRN-40{n}7") for n in range(8)])
    entities = [(f"MRN-40{n}7", "mrn") for n in range(5)]
    entities_df = create_local_df(spark, entities, "value string, kind string")
    redacted_df = redact_personal_data(docs, entities_df)
    assert_same_rows(redacted_df.select("text"), [("see patient no. [MRN]",)] * 8)


def test_empty_table_has_no_personal_data(spark):
    assert redact_personal_data(documents(spark, [])).isEmpty()
