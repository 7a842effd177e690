"""Stage-by-stage tests of the corpus pipeline. The toxic words and email address are synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from boxtally.sources.literals import create_local_df
from boxtally.workspace import materialize
from tests.comparison import collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

BENCHMARK_ITEM = generate_text("question", 30)


def write_corpus(spark, output_dir, rows, toxic_ids=()) -> str:
    label_rows = [(row[0], int(row[0] in toxic_ids)) for row in rows[::2]]
    tables = {
        "documents": documents(spark, rows),
        "labels": create_local_df(spark, label_rows, "doc_id bigint, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_exactly_the_expected_rows(spark, tmp_path):
    toxic_ids = range(300, 340)
    rows = [
        *((doc_id, generate_text(doc_id, 100)) for doc_id in range(300)),
        *(
            (doc_id, f"zwurx {generate_text(doc_id, 60)} quoxling")
            for doc_id in toxic_ids
        ),
        (400, generate_text(1, 100)),
        (401, generate_text(2, 100) + " postscript"),
        (500, f"{generate_text(500, 80)} {BENCHMARK_ITEM} {generate_text(501, 80)}"),
        (600, "Write to someone@example.org today", "en", "letters"),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_corpus(spark, tmp_path, rows, toxic_ids)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    ids_before = Counter(row[0] for row in rows)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        ids_after = Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        assert docs.columns == columns and not ids_after - ids_before
        removed_by_stage[name], ids_before = (
            sorted((ids_before - ids_after).elements()),
            ids_after,
        )
    assert removed_by_stage == {
        "toxicity": list(toxic_ids),
        "near_duplicates": [400, 401, 9002, 9006, 9006],
        "decontamination": [500],
        "pii": [],
    }
    letters_df = corpus_pipeline.mix_sources(spark, docs, data_dir).filter(
        "doc_id = 600"
    )
    assert sorted(collect_rows(letters_df.select("text", "copy"))) == [
        ("Write to [EMAIL] today", copy) for copy in (1, 2, 3)
    ]


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
