"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from boxtally.definitions import definition
from boxtally.sources.literals import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "key _key row score spans size share count host id leaks leaks_key a.b".split()
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic text from a few frequent stop words and many rare words."""
    rng = Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return " ".join(generate_word() for _ in range(num_words))


# Covers nulls in every column; empty, wordless and very long texts; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \n\t?! 123", None, "a"),
    (9004, generate_text("long", 120_000), "en", None),
    (9005, "x" * 300_000, "en", "a"),
    *[(9006, generate_text("repeated", 40), "en", "b")] * 3,
    (9007, generate_text("one", 40), "en", "b"),
    (9007, generate_text("other", 40), "en", "b"),
    (None, "Ünïcödé 😀 “quoted” 字 " + generate_text("anonymous", 40), "en", "b"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) rows, adding `COLLIDING_COLUMNS`."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_colliding_columns(create_local_df(spark, padded_rows, DOCUMENT_SCHEMA))


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (page_id, url, html) rows, adding `COLLIDING_COLUMNS`."""
    return with_colliding_columns(create_local_df(spark, rows, PAGE_SCHEMA))


def with_colliding_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql_definition(name: str, **tables: DataFrame) -> list[tuple]:
    """Run the SQL definition `name` against `tables` in DuckDB and return the rows."""
    connection = duckdb.connect()
    for table_name, df in tables.items():
        connection.register(table_name, df.toArrow())
    return connection.sql(definition(name)).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(
        "[^\x00-/:-`{-\xbf\u2000-\u207f\u3000-\u303f]+", (text or "").lower()
    )
