"""Order MinHash fingerprints are sensitive to edits, reordering and repetition."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from boxtally.llm.fingerprints import OrderMinHash
from boxtally.llm.queries import document_fingerprints
from boxtally.sources.literals import create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text


def estimate_similarities(spark, pairs) -> list[float]:
    sketch = OrderMinHash(components=1024)
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(sketch.fingerprint(column).alias(column) for column in "ab")
    )
    return [
        value
        for (value,) in collect_rows(fingerprints_df.select(sketch.likeness("a", "b")))
    ]


def test_similarity_decreases_with_edit_distance(spark):
    original = generate_text("original", 600)

    def apply_edits(num_edits: int) -> str:
        edit_positions = set(Random(0).sample(range(len(original)), num_edits))
        return "".join(
            "#" if pos in edit_positions else char for pos, char in enumerate(original)
        )

    similarities = estimate_similarities(
        spark, [(original, apply_edits(n)) for n in (0, 10, 40, 160, 1500)]
    )
    assert similarities[0] == 1 and similarities[1] > 0.85 and similarities[-1] < 0.02
    assert all(previous > current for previous, current in pairwise(similarities))


def test_reordering_and_repetition_lower_similarity_despite_same_kmers(spark):
    rng = Random(1)
    first, second = ("".join(rng.choices("abcdefghijklmnop", k=3000)) for _ in range(2))
    # Two k-mers fall in the same half with probability 1/2, and both in the first copy with 1/4.
    pairs = [
        (first + second, second + first),
        (first, first * 2),
        (None, ""),
        ("a", "b"),
    ]
    assert estimate_similarities(spark, pairs) == pytest.approx(
        [0.5, 0.25, 1, 0], abs=0.05
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_only_equal_texts_have_equal_fingerprints(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(document_fingerprints(spark, str(tmp_path)))
    assert_same_rows([row[:1] for row in actual], [row[:1] for row in rows])
    assert len({fingerprint for _, fingerprint in actual}) == len(
        {row[1] or "" for row in rows}
    )
    assert all(len(fingerprint) == 256 for _, fingerprint in actual)
