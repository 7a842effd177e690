"""Verbatim and paraphrased benchmark leaks are detected, and clean documents are retained."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from boxtally.llm.decontamination import lcs_length, drop_contaminated, index_benchmark
from boxtally.llm.latent_index import TERM_BITS, TextSegments, fit_index
from boxtally.llm.queries import benchmark_contamination
from boxtally.sources.literals import create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row = row.copy()
        for j, right_token in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_token == right_token
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def paraphrase(text: str, rng: Random, edit_fraction: float) -> str:
    """Replace a fraction of the words with one or two random words each."""
    words = text.split()
    for pos in rng.sample(range(len(words)), int(edit_fraction * len(words))):
        words[pos] = generate_text(rng.random(), rng.choice([1, 1, 2]))
    return " ".join(words)


def leaks(docs, index) -> list[tuple]:
    return collect_rows(index.with_leaks(docs).select("doc_id", inline("leaks")))


@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    assert lcs_length(left, right) == reference_lcs_length(left, right)


@pytest.mark.parametrize("block_bytes", [8_000_000, 60_000])
def test_paraphrase_recall_with_more_items_than_dimensions(spark, block_bytes):
    rng = Random(7)
    items = [generate_text(f"item {n}", rng.randint(10, 60)) for n in range(500)]
    injected = {n: paraphrase(items[n], rng, n % 4 * 0.09) for n in range(300)}
    texts = [
        f"{generate_text(n, rng.randint(0, 150))} {injected.get(n, '')} {generate_text(-n, rng.randint(0, 150))}"
        for n in range(600)
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = create_local_df(spark, enumerate(items), ITEM_SCHEMA)
    actual = leaks(docs, index_benchmark(benchmark, docs, block_bytes=block_bytes))
    for i, text in injected.items():
        item = items[i].split()
        assert reference_lcs_length(item, text.split()) >= 0.7 * len(item)
    assert all(
        doc_id == item_id and doc_id in injected for doc_id, _, item_id, _ in actual
    )
    assert {doc_id for doc_id, overlap, *_ in actual if overlap == 1} >= set(
        range(0, 300, 4)
    )
    assert len(actual) >= 0.97 * len(injected)


def test_loose_paraphrases_with_answers_match_sliding_window_search(spark):
    rng = Random(11)
    items = [
        generate_text(f"item {n}", rng.randint(14, 60)).split() for n in range(200)
    ]
    answers = [generate_text(f"answer {n}", n % 7) for n in range(200)]
    texts, expected = [], []
    for i, (item, answer) in enumerate(zip(items, answers, strict=True)):
        # These paraphrases are synthetic: random words are replaced with placeholder tokens.
        edit_positions = rng.sample(
            range(len(item) - 4), int(rng.uniform(0.35, 0.55) * len(item))
        )
        paraphrased = " ".join(
            f"x{i}y{pos}" if pos in edit_positions else word
            for pos, word in enumerate(item)
        )
        prefix = generate_text(i, i % 3 * 41)
        suffix = generate_text(-i, i % 4 * 9)
        texts.append(f"{prefix} {paraphrased} {answer} {suffix}")
        words, item_length = texts[-1].split(), len(item)
        max_lcs = max(
            lcs_length(item, words[start : start + 2 * item_length])
            for start in range(len(words))
        )
        if max_lcs / item_length >= 0.5:
            expected.append((i, max_lcs / item_length, i, True))
    docs = documents(spark, enumerate(texts))
    rows = zip(range(200), map(" ".join, items), answers, strict=True)
    actual = leaks(
        docs,
        index_benchmark(
            create_local_df(spark, rows, f"{ITEM_SCHEMA}, answer string"), docs
        ),
    )
    assert 150 < len(expected) < 200
    assert len(actual) == len(expected)
    assert_same_rows(actual, expected)


def test_flags_loose_paraphrase_only_with_answer_and_keeps_edge_case_rows(spark):
    words = [f"term{i}" for i in range(30)]
    paraphrased = " ".join(
        word if pos % 10 < 6 else "else" for pos, word in enumerate(words)
    )
    long_item = generate_text("essay", 500)
    items = [(1, " ".join(words), "Forty-two"), (2, long_item, None)]
    items += [
        (None, generate_text("no id", 20), ""),
        items[0],
        (3, None, None),
        (4, "", ""),
    ]
    items += [(5, "the of", "")]
    rows = [
        (1, f"{paraphrased}? It is forty two."),
        (2, f"{paraphrased}? Nobody knows."),
        (3, f"{generate_text('book', 100_000)} {' '.join(words).upper()}"),
        (4, " ".join(long_item.split()[200:340])),
        (5, generate_text("no id", 20)),
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS])
    index = index_benchmark(
        create_local_df(spark, items, f"{ITEM_SCHEMA}, answer string"), docs
    )
    assert_same_rows(
        leaks(docs, index),
        [
            (1, 0.6, 1, True),
            (3, 1.0, 1, False),
            (4, 1.0, 2, False),
            (5, 1.0, None, True),
        ],
    )
    clean_df = documents(spark, [rows[1], *EDGE_CASE_ROWS])
    assert_same_rows(drop_contaminated(docs, index), collect_rows(clean_df))


def test_merges_leaks_from_all_index_blocks_per_row(spark):
    items = [(item_id, generate_text(f"item {item_id}", 30)) for item_id in range(12)]
    all_items_text = " ".join(text for _, text in items)
    docs = documents(
        spark,
        [
            (1, all_items_text),
            (1, all_items_text),
            (None, items[5][1]),
            *EDGE_CASE_ROWS,
        ],
    )
    index = index_benchmark(
        create_local_df(spark, items, ITEM_SCHEMA), docs, block_bytes=800
    )
    assert index.blocks == 3
    expected = [
        *[(1, 1.0, item_id, True) for item_id in range(12)] * 2,
        (None, 1.0, 5, True),
    ]
    assert_same_rows(leaks(docs, index), expected)
    assert_same_rows(
        drop_contaminated(docs, index), collect_rows(documents(spark, EDGE_CASE_ROWS))
    )


def test_randomised_svd_spans_the_exact_singular_vectors(spark):
    texts = [generate_text(seed, 30) for seed in range(12)]
    queries = TextSegments.queries(pa.array(texts))
    idf = np.ones(1 << TERM_BITS, np.float32)
    df = create_local_df(
        spark, [(text, 1.0) for text in texts], "text string, weight double"
    )
    index = fit_index(df.repartition(3), queries, idf, rank=6)

    matrix = np.zeros((12, len(index.basis)))
    np.add.at(matrix, (queries.term_owners(), index.columns[queries.terms]), 1)
    exact = np.linalg.svd(matrix, full_matrices=False).Vh[:6]
    fitted = index.basis[:, ::-1] / np.linalg.norm(index.basis[:, ::-1], axis=0)
    assert np.abs(np.diag(exact @ fitted)) == pytest.approx(1, abs=1e-3)


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    def normalize_and_pad(row: dict) -> str:
        return f" {' '.join(split_words(row['text']))} "

    items = [
        normalize_and_pad(item) for item in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_and_pad(row)
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    actual = benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated")
    assert_same_rows(actual, expected)


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    nonempty_rows = [(1, generate_text(1, 30))]
    for items, rows in ((nonempty_rows, []), ([], nonempty_rows)):
        docs = documents(spark, rows)
        assert (
            leaks(
                docs, index_benchmark(create_local_df(spark, items, ITEM_SCHEMA), docs)
            )
            == []
        )
