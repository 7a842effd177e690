"""The Jaccard join matches a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from boxtally.llm import minhash, near_duplicates
from boxtally.llm.minhash import choose_banding
from boxtally.llm.near_duplicates import JaccardJoin
from boxtally.llm.queries import near_duplicate_classes
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)


def brute_force_links(rows: list[tuple]) -> dict[tuple[int, int], float]:
    def extract_ngrams(text: str | None) -> set:
        words = split_words(text)
        return {
            tuple(words[pos : pos + 5]) or text or ""
            for pos in range(max(len(words) - 4, 1))
        }

    ngram_sets = enumerate(extract_ngrams(row[1]) for row in rows)
    pairs = (
        ((i, j), len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(ngram_sets, 2)
    )
    return {
        pair: n / (size_sum - n)
        for pair, n, size_sum in pairs
        if 5 * n >= 4 * (size_sum - n)
    }


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    links = brute_force_links(rows)
    clusters = [{row_index} for row_index in range(len(rows))]
    for i, j in links:
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged
    return [
        (
            row[0],
            min(
                {rows[member][0] for member in clusters[row_index]} - {None},
                default=None,
            ),
            sum(row_index in pair for pair in links),
        )
        for row_index, row in enumerate(rows)
    ]


def generate_near_duplicates(count: int) -> list[tuple]:
    """Generate variants of one text with up to two words replaced, so only some pairs match."""
    rng, rows = Random(3), []
    for doc_id in range(count):
        words = generate_text("original", 120).split()
        for _ in range(rng.randint(1, 2)):
            words[rng.randrange(120)] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    words = generate_text("chain", 400).split()
    # Adjacent windows share 40 of their 50 distinct n-grams, exactly the Jaccard threshold.
    chain_rows = [
        (100 + step, " ".join(words[5 * step : 5 * step + 49])) for step in range(40)
    ]
    short_rows = [
        (200, "Just three words"),
        (201, "just, THREE words!"),
        (202, "Just three"),
    ]
    long_rows = [(300, generate_text("long", 120_000) + " and an ending")]
    return [
        *generate_near_duplicates(60),
        *chain_rows,
        *short_rows,
        (203, "?"),
        *long_rows,
        (400, chain_rows[7][1]),
        *EDGE_CASE_ROWS,
    ]


def test_clusters_and_link_counts_match_brute_force_across_tiles(
    spark, tiny_limits, monkeypatch, rows
):
    monkeypatch.setattr(near_duplicates, "_MAX_BROADCAST_KEYS", 0)
    join = JaccardJoin(block_texts=8, listed_blocks=4)
    assert_same_rows(join.classes(documents(spark, rows)), brute_force_clusters(rows))


def with_one_word_replaced(text: str, doc_id: int, pos: int) -> tuple:
    words = text.split()
    return doc_id, " ".join([*words[:pos], f"edit{doc_id}", *words[pos + 1 :]])


@pytest.fixture
def no_tiles(monkeypatch) -> None:
    def assert_no_tiles(*args):
        assert not sum(map(len, args[-1]))
        yield from ()

    monkeypatch.setattr(minhash, "verify_tiles", assert_no_tiles)


def test_prunes_texts_sharing_only_a_passage_without_pairwise_comparison(
    spark, no_tiles
):
    # With one text per block, every shared bucket is oversized. No pair's Jaccard exceeds 200/252.
    rows = [
        (n, f"{generate_text('passage', 204)} own{n} {generate_text(n, 25 + n % 200)}")
        for n in range(2000)
    ]
    expected = [(doc_id, doc_id, 0) for doc_id, _ in rows]
    assert_same_rows(
        JaccardJoin(block_texts=1).classes(documents(spark, rows)), expected
    )


def test_finds_all_links_among_texts_sharing_a_passage(spark):
    # The passage alone is linked to the texts that add up to 25 words to its 100 n-grams.
    rows = [
        (n, f"{generate_text('passage', 104)} {generate_text(n, n % 40)}")
        for n in range(120)
    ]
    rows += [(200 + n, f"{text} postscript") for n, text in rows[30:40]]
    assert_same_rows(
        JaccardJoin(block_texts=8).classes(documents(spark, rows)),
        brute_force_clusters(rows),
    )


def test_counts_links_in_large_clique_without_pairwise_comparison(spark, no_tiles):
    original = generate_text("original", 200)
    rows = [
        with_one_word_replaced(original, doc_id, doc_id % 200) for doc_id in range(3000)
    ]
    rows += rows[:10]
    expected = [(doc_id, 0, len(rows) - 1) for doc_id, _ in rows]
    assert_same_rows(JaccardJoin().classes(documents(spark, rows)), expected)


def test_cliques_respect_exact_threshold_boundary(spark):
    # Two edits apart, 94-word texts share 80 of 100 n-grams, but 93-word texts only 79 of 99.
    rows = [
        with_one_word_replaced(
            generate_text(num_words, num_words), 100 * num_words + pos, pos
        )
        for num_words in (93, 94)
        for pos in range(0, num_words, 2)
    ]
    assert_same_rows(
        JaccardJoin(block_texts=8).classes(documents(spark, rows)),
        brute_force_clusters(rows),
    )


def test_pairs_are_listed_once_with_their_similarity(spark):
    rows = generate_near_duplicates(40)
    expected = [(*pair, jaccard) for pair, jaccard in brute_force_links(rows).items()]
    assert 0 < len(expected) < 780
    assert_same_rows(JaccardJoin(block_texts=8).pairs(documents(spark, rows)), expected)


def test_deduplication_keeps_one_full_row_per_cluster(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    # The two different texts that share ID 9007 are both retained.
    expected = [
        *{(cluster_id,) for _, cluster_id, _ in brute_force_clusters(rows)},
        (9007,),
    ]
    assert_same_rows(deduplicated_df.select("doc_id"), expected)


def test_sample_clusters_match_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    assert_same_rows(
        near_duplicate_classes(spark, small_dir), brute_force_clusters(rows)
    )


def test_empty_table_has_no_clusters(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_chooses_steepest_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.99999, 160) == (29, 5)
    assert choose_banding(0.8, 0.9, 160) == (16, 9)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.999, 8)
