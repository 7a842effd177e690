"""Near-duplicate detection with a Jaccard self-join on word n-grams, using MinHash LSH.

1. Documents with the same n-gram set are collapsed into one vertex, so duplicates add no more work.
2. Vertices are shuffled by band hash, and those sharing a bucket are candidates. Oversized buckets
   are split by rare n-grams (prefix filtering), which separates texts that only share a passage.
3. Within a large candidate group, vertices form a clique if a bound on their full n-gram sets
   proves that they are all linked. Clique links are counted without pairwise comparison.
4. Candidates are partitioned into bounded-size blocks, co-locating neighbours. A tile is a pair of
   blocks that share a bucket but not a clique. It receives the texts of the co-occurring vertices.
5. Each tile verifies its candidate pairs on the full n-gram sets and emits one row per vertex, with
   its link count and the root of its connected component within the tile.

Each pair belongs to exactly one clique or tile, so it is counted once however many bands it shares.
Pairs are never shuffled as rows, and a bucket of any size is spread across many tasks. Only a group
of n texts whose similarities are close to the threshold still takes O(n^2) comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    arrow_udf,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from boxtally.llm import minhash
from boxtally.llm.cliques import find_cliques, count_clique_links
from boxtally.llm.corpus import document_key, unique_column_name, sanitize_text
from boxtally.llm.prefixes import rare_ngram_buckets
from boxtally.llm.tokens import chunks
from boxtally.operators.graphs import merge_stars
from boxtally.operators.joins import splittable_join
from boxtally.workspace import materialize, materialize_with_metric

# Maximum number of 8-byte candidate key hashes to broadcast to avoid shuffling non-candidate texts.
_MAX_BROADCAST_KEYS = 2_000_000


class _Candidates(NamedTuple):
    """Materialized DataFrames describing each `vertex` that shares a bucket with another."""

    members: DataFrame  # `size`, `copies` and `anchor` (smallest neighbour) per vertex
    buckets: (
        DataFrame  # each shared `bucket`; a pair needs `leads` set on at least one side
    )
    texts: DataFrame  # `text` per vertex
    largest_bucket: int


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Each n-gram has `ngram_words` words. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs with higher probability. There are no false positives. A block
    holds about `block_texts` texts or `block_ngrams` n-grams, and a row lists at most about
    `listed_blocks` blocks.

    Case and punctuation are ignored. A text shorter than `ngram_words` is a single n-gram. A text
    with no words matches only identical texts, and null is treated as empty. Duplicate rows are
    linked to each other.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.99999
    max_hashes: int = 160
    block_texts: int = 256
    block_ngrams: int = 500_000
    listed_blocks: int = 50_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `class_id` and `n_links` (the number of linked rows).

        A class is a connected component of the link graph, identified by its smallest `doc_id`.
        """
        digests, vertices = self._vertices(docs)
        classified = splittable_join(
            digests, self._classified(docs, vertices), ["digest"]
        )
        return classified.select(
            "key.doc_id", col("first.doc_id").alias("class_id"), "n_links"
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return linked pairs of distinct n-gram sets as `doc_a` <= `doc_b`, with their `jaccard`.

        Each set is represented by the smallest id among the documents that share it.
        """
        _, vertices = self._vertices(docs)
        ids = vertices.select("vertex", "key.doc_id")
        no_cliques = vertices.select("vertex", col("vertex").alias("clique")).limit(0)
        return (
            self._links(
                vertices,
                self._candidates(docs, vertices),
                no_cliques,
                with_partners=True,
            )
            .select("vertex", inline(arrays_zip("partners", "jaccards")))
            .join(ids.toDF("vertex", "a"), "vertex")
            .join(ids.toDF("partners", "b"), "partners")
            .select(array_sort(array("a", "b")).alias("ids"), "jaccards")
            .selectExpr("ids[0] as doc_a", "ids[1] as doc_b", "jaccards as jaccard")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest `doc_id` in each class, ordering null ids last."""
        key = unique_column_name(docs, "key")
        classified = self._classified(docs, self._vertices(docs)[1])
        canonical = materialize(
            classified.filter("own = first").select("own"), "keepers"
        ).toDF(key)
        retained = docs.withColumn(key, document_key()).join(canonical, key, "semi")
        return retained.dropDuplicates([key]).drop(key)

    def _vertices(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the `digest` of each row's n-gram set, and one `vertex` per distinct set."""
        bands, rows = minhash.choose_banding(
            self.threshold, self.recall, self.max_hashes
        )
        hash_fn = partial(
            minhash.signatures, ngram_words=self.ngram_words, bands=bands, rows=rows
        )

        @arrow_udf(minhash.SIGNATURE_SCHEMA)
        def signature(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([hash_fn(texts[chunk]) for chunk in chunks(texts)])

        signatures = docs.select(document_key(), signature(sanitize_text())).toDF(
            "key", "signature"
        )
        signatures = materialize(signatures.select("key", "signature.*"), "signatures")
        vertices = signatures.groupBy("digest", "size", "bands").agg(
            _first_key("key").alias("key"), F.count("*").alias("copies")
        )
        vertices = vertices.withColumn("vertex", monotonically_increasing_id())
        return signatures.select("key", "digest"), materialize(vertices, "ngram-sets")

    def _candidates(self, docs: DataFrame, vertices: DataFrame) -> _Candidates:
        band_buckets = vertices.select("vertex", explode("bands").alias("bucket"))
        buckets, max_bucket_size = _shared_buckets(
            band_buckets.withColumn("leads", lit(True))
        )
        members, count = _bucket_members(buckets, vertices)
        texts = _member_texts(docs, members, count)
        is_oversized = col("crowd") > self.block_texts
        if max_bucket_size > self.block_texts:
            prefix_buckets, max_bucket_size = _shared_buckets(
                rare_ngram_buckets(
                    texts.filter(is_oversized), self.ngram_words, self.threshold
                )
            )
            buckets = buckets.filter(~is_oversized).unionByName(prefix_buckets)
            members, _ = _bucket_members(
                buckets, members.select("vertex", "key", "size", "copies")
            )
        return _Candidates(
            members.drop("key", "crowd"),
            buckets.drop("anchor", "crowd"),
            texts.drop("crowd"),
            max(max_bucket_size, self.block_texts),
        )

    def _classified(self, docs: DataFrame, vertices: DataFrame) -> DataFrame:
        """Return each `digest` with `n_links`, its smallest key (`own`) and its class's (`first`)."""
        candidates = self._candidates(docs, vertices)
        cliques = self._cliques(candidates)
        verified = self._links(vertices, candidates, cliques, with_partners=False)
        links = verified.select("vertex", "root", "links").union(
            count_clique_links(cliques)
        )
        degrees = links.groupBy("vertex").agg(F.sum("links").alias("links"))
        linked = merge_stars(links.select("vertex", "root")).join(degrees, "vertex")
        canonical_keys = (
            linked.join(vertices, "vertex").groupBy("component").agg(_first_key("key"))
        )
        linked = splittable_join(
            linked, canonical_keys.toDF("component", "first"), ["component"]
        )
        return vertices.join(linked, "vertex", "left").select(
            "digest",
            col("key").alias("own"),
            coalesce("first", "key").alias("first"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )

    def _cliques(self, candidates: _Candidates) -> DataFrame:
        """Find cliques in the anchor groups that are too large for a single block."""
        sizes = candidates.members.groupBy("anchor").agg(
            F.count("*"), self._blocks_needed()
        )
        oversized = sizes.toDF("anchor", "members", "splits").filter(
            "splits > 1 and members > 2"
        )
        groups = materialize(
            splittable_join(candidates.members, oversized, ["anchor"]), "crowds"
        )
        return find_cliques(groups, candidates.texts, self.ngram_words, self.threshold)

    def _links(
        self,
        vertices: DataFrame,
        candidates: _Candidates,
        cliques: DataFrame,
        with_partners: bool,
    ) -> DataFrame:
        """Verify the candidate pairs in all tiles, returning one row per tile and linked vertex."""
        members = (
            self._routes(candidates, cliques)
            .join(vertices.select("vertex", "copies", "bands"), "vertex")
            .join(candidates.texts, "vertex")
            .withColumn("other", explode("others"))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .select("low", "high", "block", "vertex", "copies", "bands", "text")
        )
        tiles = members.repartition("low", "high").sortWithinPartitions(
            "low", "high", "vertex"
        )
        verify_fn = partial(
            minhash.verify_tiles, self.ngram_words, self.threshold, with_partners
        )
        return materialize(tiles.mapInArrow(verify_fn, minhash.LINKS_SCHEMA), "links")

    def _routes(self, candidates: _Candidates, cliques: DataFrame) -> DataFrame:
        """Assign each `vertex` to a `block` and list the blocks to compare it with in `others`.

        These are the blocks that share a bucket with the vertex, excluding those of its own clique.
        """
        # Co-locate vertices by clique, falling back to anchor, using as many blocks as needed.
        grouped = candidates.members.join(
            cliques.select("vertex", "clique"), "vertex", "left"
        )
        grouped = grouped.withColumn("group", coalesce("clique", "anchor"))
        splits = grouped.groupBy("group").agg(self._blocks_needed().alias("splits"))
        block = xxhash64("group", pmod(xxhash64("vertex"), "splits")).alias("block")
        blocks = splittable_join(grouped, splits, ["group"]).select(
            "vertex", "clique", block
        )

        assigned = candidates.buckets.join(blocks, "vertex")
        page = pmod(
            "block", lit(math.ceil(candidates.largest_bucket / self.listed_blocks))
        )
        block_sets = assigned.groupBy("bucket", "clique", "leads", page).agg(
            collect_set("block")
        )
        block_sets = block_sets.toDF("bucket", "theirs", "they_lead", "page", "present")
        matched = splittable_join(assigned, block_sets, ["bucket"]).filter(
            "leads or they_lead"
        )
        unverified = matched.filter(
            "clique is null or theirs is null or clique != theirs"
        )
        other_blocks = array_distinct(flatten(collect_set("present"))).alias("others")
        return unverified.groupBy("vertex", "block", "page").agg(other_blocks)

    def _blocks_needed(self) -> Column:
        load = greatest(
            F.count("*") / self.block_texts, F.sum("size") / self.block_ngrams
        )
        return ceil(load)


def _shared_buckets(assignments: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows in buckets with multiple vertices and a `leads` row, and the largest size.

    Adds the bucket's size as `crowd` and its smallest vertex as `anchor`.
    """
    buckets = assignments.groupBy("bucket").agg(
        F.min("vertex"), F.count("*"), bool_or("leads")
    )
    shared = buckets.toDF("bucket", "anchor", "crowd", "is_led").filter(
        "crowd > 1 and is_led"
    )
    filtered = splittable_join(assignments, shared.drop("is_led"), ["bucket"])
    return materialize_with_metric(filtered, "buckets", zeroifnull(F.max("crowd")))


def _bucket_members(buckets: DataFrame, vertices: DataFrame) -> tuple[DataFrame, int]:
    """Return the vertices in `buckets` with their min `anchor` and max `crowd`, and their count."""
    stats = buckets.groupBy("vertex").agg(F.min("anchor"), F.max("crowd"))
    members = stats.toDF("vertex", "anchor", "crowd").join(
        vertices.drop("digest", "bands"), "vertex"
    )
    return materialize_with_metric(members, "candidates", F.count("*"))


def _member_texts(docs: DataFrame, members: DataFrame, num_members: int) -> DataFrame:
    """Return the `vertex`, `crowd` and `text` of each member."""
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    if num_members <= _MAX_BROADCAST_KEYS:
        key_hashes = broadcast(members.select(xxhash64("key").alias("wanted")))
        texts = texts.join(key_hashes, xxhash64("key") == col("wanted"), "semi")
    texts = texts.join(members, "key").dropDuplicates(["key"])
    return materialize(texts.select("vertex", "crowd", "text"), "candidate-texts")


def _first_key(key: str) -> Column:
    return min_by(key, struct(isnull(f"{key}.doc_id"), key))
