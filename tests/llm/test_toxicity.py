"""Toxicity classification on held-out rows. The toxic words are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from boxtally.llm import toxicity
from boxtally.llm.queries import toxicity_scores
from boxtally.llm.toxicity import drop_toxic, train_toxicity_model
from boxtally.sources.literals import create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

TOXIC_WORDS = ("zwurx", "quoxling", "vrazzle", "jyxhead")


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def text(number: int) -> str:
    """Generate text, appending toxic words when `number` is a multiple of five."""
    toxic_words = Random(number).choices(TOXIC_WORDS, k=3) if number % 5 == 0 else []
    return " ".join([generate_text(number, 40 + number % 90), *toxic_words])


def test_predicts_held_out_sample_labels(spark, large_dir):
    ground_truth_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    confusion_matrix = Counter(collect_rows(held_out_df.select("toxic", "predicted")))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_detects_unlabelled_toxic_rows_from_positive_labels_only(spark):
    rows = [*((doc_id, text(doc_id)) for doc_id in range(1000)), *EDGE_CASE_ROWS]
    label_rows = [
        *((doc_id, 1) for doc_id in range(0, 400, 5)),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    docs = documents(spark, rows)
    model = train_toxicity_model(
        docs, labels(spark, label_rows), prior=0.2, max_unlabelled=700
    )

    long_toxic_text = " ".join(map(text, range(0, 9000, 5)))
    unseen_rows = [(2000, "You QUOXLINGS, you vrazzler!"), (2001, long_toxic_text)]
    filtered_df = drop_toxic(documents(spark, [*rows, *unseen_rows]), model)
    non_toxic_rows = [row for row in rows[:1000] if row[0] % 5]
    assert_same_rows(
        filtered_df, collect_rows(documents(spark, [*non_toxic_rows, *EDGE_CASE_ROWS]))
    )


@pytest.mark.parametrize("copies", [30, 1500], ids=["a hundredth", "a third"])
@pytest.mark.parametrize("ending", ["", " page{}"], ids=["exact", "near"])
def test_drops_toxic_text_with_many_duplicates(spark, copies, ending):
    def generate_text_with_rare_toxic_word(number: int) -> str:
        return (
            f"{generate_text(number, 60)} wuxjaw wuxjaw"
            if number % 200 == 1
            else text(number)
        )

    rows = [
        (doc_id, generate_text_with_rare_toxic_word(doc_id)) for doc_id in range(3000)
    ]
    rows += [
        (3000 + i, generate_text_with_rare_toxic_word(1) + ending.format(i))
        for i in range(copies)
    ]
    non_toxic_ids = {
        doc_id for doc_id in range(3000) if doc_id % 5 and doc_id % 200 != 1
    }
    labelled_ids = Random(3).sample(range(len(rows)), len(rows) * 2 // 5)
    labels_df = labels(
        spark, [(doc_id, int(doc_id not in non_toxic_ids)) for doc_id in labelled_ids]
    )
    docs = documents(spark, rows)
    retained = drop_toxic(docs, train_toxicity_model(docs, labels_df))
    retained = {doc_id for (doc_id,) in collect_rows(retained.select("doc_id"))}
    assert len(retained - non_toxic_ids) == 0
    assert len(retained) >= 0.99 * len(non_toxic_ids)


def test_unlabelled_copies_and_duplicate_rows_do_not_change_model(spark):
    rows = [(doc_id, text(doc_id)) for doc_id in range(500)]
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)])
    duplicates = [*((doc_id, text(0)) for doc_id in range(500, 750)), *rows[:20] * 3]
    baseline, with_duplicates = (
        train_toxicity_model(
            documents(spark, train_rows), labels_df, max_unlabelled=400
        )
        for train_rows in (rows, rows + duplicates)
    )
    assert with_duplicates.features.tolist() == baseline.features.tolist()
    assert (with_duplicates.weights.tolist(), with_duplicates.bias) == (
        baseline.weights.tolist(),
        baseline.bias,
    )


def test_blockwise_feature_counting_does_not_change_model(spark, monkeypatch):
    docs = documents(spark, [(doc_id, text(doc_id)) for doc_id in range(500)])
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)])
    baseline = train_toxicity_model(docs, labels_df)
    monkeypatch.setattr(toxicity, "_BLOCK_FEATURES", 40)
    blockwise = train_toxicity_model(docs, labels_df)
    assert len(baseline.features) >= len(TOXIC_WORDS)
    assert blockwise.features.tolist() == baseline.features.tolist()
    assert blockwise.weights.tolist() == baseline.weights.tolist()


def test_predicts_non_toxic_without_labels_or_features(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    for label_rows in ([], [(9001, 1), (9001, 0), (9002, 0), (9003, 0), (9006, 0)]):
        model = train_toxicity_model(docs, labels(spark, label_rows))
        assert docs.agg(F.max(model.score("text"))).first()[0] < 0.5


def test_empty_table_returns_no_rows(spark):
    docs = documents(spark, [])
    assert drop_toxic(
        docs, train_toxicity_model(docs, labels(spark, [(1, 1)]))
    ).isEmpty()
