"""The vectorised token helpers match plain Python string handling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from boxtally.llm import tokens
from boxtally.llm.tasks import aggregate_array
from tests.faults import fail_first_task_attempt
from tests.llm.samples import split_words

TEXTS = st.lists(st.text("abÉé字😀1 .\n—«。", max_size=40), min_size=1, max_size=6)


def has_same_grouping(keys: list, hashes: np.ndarray) -> bool:
    pairs = set(zip(keys, hashes.tolist(), strict=True))
    return len(pairs) == len(set(keys)) == len(set(hashes.tolist()))


@given(TEXTS)
@settings(deadline=None)
def test_words_and_ngrams_map_one_to_one_to_hashes(texts):
    word_lists = [split_words(text) for text in texts]
    words = tokens.tokenize_words(pa.array(["sliced off", *texts])[1:])
    assert words.counts.tolist() == [len(doc_words) for doc_words in word_lists]
    assert has_same_grouping(
        [word for doc_words in word_lists for word in doc_words], words.hashes
    )

    trigrams = [
        tuple(doc_words[i : i + 3])
        for doc_words in word_lists
        for i in range(max(len(doc_words) - 2, 1))
    ]
    assert has_same_grouping(trigrams, tokens.word_ngrams(words, 3)[0])


def test_chunks_cover_every_text_within_their_row_limit():
    texts = pa.array([""] * 10_000 + ["x" * 2_000_000] + ["y" * 1000] * 2000)
    lengths = [len(texts[chunk]) for chunk in tokens.chunks(texts)]
    assert sum(lengths) == len(texts)
    assert max(lengths) <= 2**tokens.CHUNK_ROW_BITS


def test_aggregate_array_counts_retried_task_once(spark):
    def accumulate(totals, batch):
        np.add.at(totals, (batch["id"].to_numpy() % 1500, 1), 1)

    df = fail_first_task_attempt(spark.range(6000, numPartitions=3))
    totals = aggregate_array(df, accumulate, (1500, 2), np.int64)
    assert totals.tolist() == [[0, 4]] * 1500
