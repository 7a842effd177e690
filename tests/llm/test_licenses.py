"""Licence scans match a brute-force comparison of every block with every template."""

from __future__ import annotations

from random import Random

import pytest

from boxtally.llm.licenses import scan_licenses
from boxtally.llm.queries import license_labels
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    run_sql_definition,
    documents,
    generate_text,
)

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY 4.0.\nAll rights reserved.": "all-rights-reserved,cc-by",
    "see the MIT.\nLICENSE, the mit_license and the General  Public\tLicense": "gpl,mit",
    "Sa nd so on\nLicensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc-nd",
    "Komm mit\nLicensed under the Apache License, Version 2.0.": "apache",
    "Licensed under the MIT or BSD License.": "bsd,mit",
    "submit license, apache licenses, apache\u00a0license": "",
    "Licensed under the Unheard Of License.": "",
    "All of it.\nThe rights.\nReserved.": "",
    "# Redistribution and use in source and binary forms, with or without\n"
    "# modification, are allowed provided that the following conditions are met": "bsd",
    generate_text("before", 50_000) + ".\nAll Rights Reserved": "all-rights-reserved",
}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = Random(1)
    words = [f"w{i}" for i in range(14)]
    templates = {
        " ".join(rng.sample(words, rng.randint(2, 10))): "label" for _ in range(12)
    }
    texts = [
        [rng.choices(words, range(14, 0, -1), k=rng.randint(1, 25)) for _ in range(4)]
        for _ in range(40)
    ]
    docs = documents(
        spark, enumerate(".\n".join(map(" ".join, blocks)) for blocks in texts)
    )
    expected = [
        (doc_id, block_index, template, "label", containment)
        for doc_id, blocks in enumerate(texts)
        for block_index, block in enumerate(blocks)
        for template in templates
        if (containment := len({*block} & {*template.split()}) / len(template.split()))
        >= threshold
    ]
    assert_same_rows(scan_licenses(docs, templates, {}, threshold).matches, expected)


def test_labels_notices_and_edge_case_rows(spark, tmp_path):
    docs = documents(spark, [*enumerate(NOTICES), *EDGE_CASE_ROWS])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(license_labels(spark, str(tmp_path)))
    expected_labels = [
        *enumerate(NOTICES.values()),
        *((row[0], "") for row in EDGE_CASE_ROWS),
    ]
    # The BSD notice has one of its 19 words changed.
    scores = {"": 0.0, "bsd": 18 / 19}
    assert_same_rows(
        [(row[0], *row[6:]) for row in actual],
        [
            (doc_id, labels, scores.get(labels, 1.0))
            for doc_id, labels in expected_labels
        ],
    )
    assert (3, 12, 3, 2, 9, "gpl,mit") in [row[:6] for row in actual]
    assert (9001, 0, 0, None, None, "", "", 0.0) in actual


def test_sample_phrases_match_sql_definition(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = run_sql_definition("license_phrase_places", documents=docs)
    assert_same_rows(license_labels(spark, small_dir).drop("labels", "score"), expected)


def test_single_word_template_matches_alongside_longer_template(spark):
    docs = documents(spark, [(1, "Copyleft, some rights reserved")])
    scan = scan_licenses(docs, {"copyleft": "short", "some rights reserved": "long"})
    assert scan.documents.first().labels == ["long", "short"]


def test_empty_table_has_no_licenses(spark):
    assert all(df.isEmpty() for df in scan_licenses(documents(spark, [])))


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="templates that have words"):
        scan_licenses(documents(spark, []), {"?!": "label"})
