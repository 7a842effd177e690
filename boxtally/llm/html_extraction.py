"""Main-text extraction by majority voting across the pages of a host.

Scoring a page in isolation is unreliable when its article is short and its comments are long. Sites
generate their pages from a few templates, however, so most pages agree on the article's location:

1. Each page scores its containers by their unlinked text and votes for the top-scoring DOM path. A
   path is the chain of tags and classes from the body down, with numbers (`post-1234`) removed.
2. For each host and path, Spark counts how many of the pages containing the path vote for it. Each
   template therefore gets its own winning path, even if it covers only a small part of the host.
3. The winning paths are joined to each page's paths. Pages with the same set of winning paths are
   grouped as one template, and their votes select a path from that set.
4. Each page is parsed again to extract the text at the path selected for its template.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boxtally.llm.corpus import materialize_lookup, sanitize_text
from boxtally.llm.markup import Element, parse_page
from boxtally.llm.urls import url_host
from boxtally.operators.joins import splittable_join
from boxtally.workspace import materialize

# Tags that appear within an article but are never candidates for its container.
_CONTENT_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table "
    "tbody tfoot th thead tr ul".split()
)
_WRAPPER_TAGS = {"div", "form", "section"}
# Keywords in a tag, class, id or role that indicate the main content.
_ARTICLE_NAME = re.compile(
    "(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])"
)
_NUMBER = re.compile(r"[0-9]+")

# Fraction of a container's score propagated upwards, so it outranks a parent that adds little text.
_INHERITED = 0.6
_NAMED_BONUS = 1.25
_ARTICLE_BONUS = 2.5
_FURNITURE_PENALTY = 0.01


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from the full `html` of each row.

    A path wins if at least half of the host's pages that contain it vote for it, and it has at
    least `min_votes` votes. Pages with no winning path or no host fall back to their own
    top-scoring container. Ties go to the first container. Menus, headers, footers, sidebars,
    notices, ads, forms and comments inside the container are removed, and the remaining blocks are
    joined with blank lines.

    Null, empty and textless pages produce an empty string. Duplicate rows each count as a vote and
    are preserved in the output.
    """

    @arrow_udf("array<bigint>")
    def build_ballots(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_Page(html.as_py()).ballot() for html in htmls], pa.list_(pa.int64())
        )

    @arrow_udf("string")
    def extract_text(htmls: pa.Array, selected_paths: pa.Array) -> pa.Array:
        pairs = zip(htmls, selected_paths.to_pylist(), strict=True)
        return pa.array(
            (_Page(html.as_py()).text(path) for html, path in pairs), pa.string()
        )

    keyed_pages = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    keyed_pages = keyed_pages.withColumn("host", url_host("url"))
    keyed_pages = keyed_pages.withColumn("page", xxhash64("host", "html"))
    raw_ballots = keyed_pages.filter(col("host") != "").select(
        "page", "host", build_ballots("html").alias("ballot")
    )
    ballots = raw_ballots.groupBy(*raw_ballots.columns).agg(count("*").alias("copies"))
    page_paths = materialize(ballots, "ballots").selectExpr(
        "page",
        "host",
        "copies",
        "ballot[0] as vote",
        "explode(slice(ballot, 2, size(ballot))) as path",
    )
    overrides = materialize_lookup(
        _outvoted_pages(page_paths, _winning_paths(page_paths, min_votes)), "outvoted"
    )
    return keyed_pages.join(overrides, "page", "left").select(
        "page_id", "url", extract_text("html", "choice").alias("text")
    )


def _count_votes() -> Column:
    return F.sum(when(col("path") == col("vote"), col("copies")).otherwise(0))


def _winning_paths(page_paths: DataFrame, min_votes: int) -> DataFrame:
    """Return each winning `path` per `host`, with its confidence score (`sureness`).

    `page_paths` has one row per page and path. The result is materialized so that Spark can
    broadcast it if it is small, or otherwise split the skewed partitions of a hot path.
    """
    vote_count = col("votes")
    page_count = col("pages")
    winning_paths = (
        page_paths.filter(isnotnull("vote"))
        .groupBy("host", "path")
        .agg(_count_votes().alias("votes"), F.sum("copies").alias("pages"))
        .filter(vote_count >= greatest(page_count / 2, lit(min_votes)))
        .select("host", "path", (vote_count / (page_count + 1)).alias("sureness"))
    )
    return materialize(winning_paths, "winning-paths")


def _outvoted_pages(page_paths: DataFrame, winning_paths: DataFrame) -> DataFrame:
    """Return each `page` whose vote differs from the path selected for its template (`choice`).

    Each winning path's confidence is weighted by its votes within the template. Without this, a
    path from a much more common template could be selected even where no page votes for it.
    """
    sorted_winners = sort_array(collect_list(struct("path", "sureness")))
    page_candidates = materialize(
        splittable_join(page_paths, winning_paths, ["host", "path"])
        .groupBy("page", "host", "vote", "copies")
        .agg(sorted_winners.alias("winners"))
        .withColumn("template", xxhash64("host", "winners.path")),
        "page-winners",
    )
    template_paths = (
        page_candidates.select("template", "vote", "copies", inline("winners"))
        .groupBy("template", "path", "sureness")
        .agg((_count_votes() * col("sureness")).alias("support"))
        .groupBy("template")
        .agg(F.max(struct("support", "sureness", "path"))["path"].alias("choice"))
    )
    resolved_pages = splittable_join(
        page_candidates, materialize(template_paths, "template-paths"), ["template"]
    )
    return resolved_pages.filter(~col("choice").eqNullSafe(col("vote"))).select(
        "page", "choice"
    )


def _boilerplate_penalty(element: Element, parent_penalty: float) -> float:
    """Return the score multiplier that penalizes boilerplate and its descendants.

    It is not always zero, because a form or a misnamed or unclosed tag may wrap the article.
    """
    if element.is_furniture:
        return min(
            parent_penalty, _FURNITURE_PENALTY if element.tag in _WRAPPER_TAGS else 0
        )
    return (
        max(parent_penalty, _FURNITURE_PENALTY)
        if element.tag in ("article", "main")
        else parent_penalty
    )


class _Page:
    """A parsed page with a content score and a normalized path hash for each container."""

    def __init__(self, html: str) -> None:
        self.elements, self.blocks = parse_page(html)
        text_scores = self._prose_below()
        self.paths = {None: 0}
        self.scores = {}
        penalties = {None: 1.0}
        for element in self.elements:
            names = (
                sorted(_NUMBER.sub("", element.names).split()) if element.names else ()
            )
            path_segment = ".".join([f"/{element.tag}", *names])
            self.paths[element] = zlib.crc32(
                path_segment.encode(), self.paths[element.parent]
            )
            penalties[element] = factor = _boilerplate_penalty(
                element, penalties[element.parent]
            )
            if element.tag not in _CONTENT_TAGS:
                if _ARTICLE_NAME.search(path_segment):
                    factor *= (
                        _ARTICLE_BONUS if element.tag == "article" else _NAMED_BONUS
                    )
                self.scores[element] = text_scores[element] * factor

    def vote(self) -> int | None:
        """Return the top-scoring container's path, or None if it is boilerplate or scores zero."""
        best = max(self.scores, key=self.scores.get)
        return None if self.scores[best] <= 0 or best.is_furniture else self.paths[best]

    def ballot(self) -> list[int | None]:
        """Return the page's vote, followed by its distinct container paths."""
        return [self.vote(), *dict.fromkeys(map(self.paths.get, self.scores))]

    def text(self, selected_path: int | None) -> str:
        for path in (selected_path, self.vote()):
            if matching := [
                element for element in self.scores if self.paths[element] == path
            ]:
                best = max(matching, key=self.scores.get)
                # Include containers with identical classes, as an article may be split across them.
                same_named = (
                    other
                    for other in matching
                    if best.names and other.names == best.names
                )
                content_elements = set(self._article_elements({best, *same_named}))
                texts = (
                    block.text()
                    for block in self.blocks
                    if block.element in content_elements
                )
                return "\n\n".join(filter(None, texts))
        return ""

    def _prose_below(self) -> Counter[Element]:
        """Score each subtree by its unlinked text length, and mark link lists as boilerplate."""
        text_scores = Counter()
        unlinked_chars = Counter()
        linked_chars = Counter()
        link_counts = Counter()
        for block in self.blocks:
            unlinked_length = len(block.source.strip()) - sum(block.links)
            text_scores[block.element] += unlinked_length
            unlinked_chars[block.element] += unlinked_length
            if block.links:
                linked_chars[block.element] += sum(block.links)
                link_counts[block.element] += len(block.links)
        for element in reversed(self.elements[1:]):
            if element in link_counts:
                is_menu = (
                    link_counts[element] >= 3
                    and linked_chars[element] >= 3 * unlinked_chars[element]
                )
                element.is_furniture |= is_menu and element.tag not in ("article", "p")
            if not element.is_furniture:
                decay = 1 if element.tag in _CONTENT_TAGS else _INHERITED
                text_scores[element.parent] += text_scores[element] * decay
                unlinked_chars[element.parent] += unlinked_chars[element]
                if element in link_counts:
                    linked_chars[element.parent] += linked_chars[element]
                    link_counts[element.parent] += link_counts[element]
        return text_scores

    def _article_elements(self, containers: set[Element]) -> Iterator[Element]:
        """Yield the containers, their non-boilerplate descendants and titles in article headers."""
        included, headers = set(containers), set()
        for element in self.elements:
            if element.parent in included and not element.is_furniture:
                included.add(element)
            elif element.parent in headers and element.tag in ("h1", "h2"):
                included.add(element)
            elif element.parent in included and element.parent.tag == "article":
                if "header" in f"{element.tag} {element.names}":
                    headers.add(element)
            if element in included:
                yield element
