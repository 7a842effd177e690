"""Language identification on held-out documents and edge-case rows."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import count, expr

from boxtally.llm.languages import train_language_filters
from boxtally.llm.queries import language_predictions
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents


def generate_language_text(language_id: int, seed: int, num_words: int) -> str:
    """Generate text in a synthetic language with its own syllables over a shared alphabet."""
    syllable_rng = Random(language_id)
    text_rng = Random(f"{language_id}/{seed}")
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=3))
        for _ in range(25)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(num_words))


def predict_language_rows(docs, filters) -> list[tuple]:
    predictions_df = docs.select("doc_id", filters.identify("text").alias("guess"))
    return collect_rows(predictions_df.select("doc_id", "guess.*"))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    total, correct = held_out_df.agg(
        count("*"), expr("count_if(lang = lang_pred)")
    ).first()
    assert 200 < total < 300
    assert correct >= 0.98 * total


def test_saturated_filter_false_positives_do_not_change_predictions(spark):
    """Eleven languages need two bit planes, and in tiny filters the last is nearly saturated."""
    rng = Random(0)
    noise = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(700)
    )
    train_rows = [
        (n, generate_language_text(n, 0, 2000), f"l{n}", "") for n in range(10)
    ]
    docs = documents(spark, [*train_rows, (10, noise, "noise", "")])
    filters = train_language_filters(docs, slot_bits=13)
    assert filters.planes.shape == (2, 8192)
    assert filters.false_positive_rates().max() > 0.8

    # Only 60% of each text is in its language, below the saturated filter's false positive rate.
    mixed_rows = [
        (
            n,
            f"{generate_language_text(n, 1, 600)} {generate_language_text(20 + n, 1, 400)}",
        )
        for n in range(10)
    ]
    actual = predict_language_rows(documents(spark, mixed_rows), filters)
    assert_same_rows([row[:2] for row in actual], [(n, f"l{n}") for n in range(10)])
    assert all(0.4 < score < 0.7 for *_, score in actual)


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    actual = predict_language_rows(docs, train_language_filters(docs))
    expected = [
        (row[0], "und" if row[0] in (9001, 9002, 9003) else "en")
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert all(0 <= score <= 1 for *_, score in actual)


def test_tie_break_prefers_language_with_more_training_text(spark):
    train_df = documents(
        spark, [(1, "same words", "aa", ""), (2, "same words " * 9, "zz", "")]
    )
    actual = predict_language_rows(
        documents(spark, [(1, "字字")]), train_language_filters(train_df)
    )
    assert actual == [(1, "zz", 0.0)]


def test_filters_trained_on_empty_table_predict_undetermined(spark):
    filters = train_language_filters(documents(spark, []))
    assert predict_language_rows(documents(spark, []), filters) == []
    assert predict_language_rows(documents(spark, [(1, "some text")]), filters) == [
        (1, "und", 0.0)
    ]
