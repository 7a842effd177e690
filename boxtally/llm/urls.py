"""URL parsing, normalization, and alias extraction from canonical links and meta refreshes."""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode_outer,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    translate,
)

from boxtally.llm.corpus import sanitize_text
from boxtally.llm.markup import parse_attributes

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Query parameters used only for visitor tracking.
_TRACKING = "(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"

# Captures link and meta tags. Also matches comments and scripts to skip any tags inside them.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_META_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if none."""
    return translate(
        regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1), _UPPER, _UPPER.lower()
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


def url_address(url: Column | str) -> Column:
    """Normalize a URL by removing its scheme, fragment, trailing slashes and tracking parameters.

    Return null if the URL has no host.
    """
    query = regexp_extract(sanitize_text(url), r"://[^?#]*(\?[^#]*)?", 1)
    query = regexp_replace(regexp_replace(query, _TRACKING, ""), r"[?&]\z", "")
    return concat(nullif(url_host(url), lit("")), rtrim(url_path(url), lit("/")), query)


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return a (`url`, `target`) row for each canonical link and meta refresh in a page's `html`.

    Relative targets are resolved against the page URL, and unparseable targets are null.
    """

    @arrow_udf("string")
    def resolve_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_target, urls.to_pylist(), tags.to_pylist()), pa.string()
        )

    tags = explode_outer(regexp_extract_all("html", lit(_HEAD_TAGS), 1))
    return (
        pages.select(sanitize_text("url").alias("url"), tags.alias("tag"))
        .filter(col("tag").rlike("(?i)canonical|refresh"))
        .select("url", resolve_targets("url", "tag").alias("target"))
    )


def _resolve_target(url: str, tag: str) -> str | None:
    attributes, target = parse_attributes(tag), None
    if "canonical" in attributes.get("rel", "").lower().split():
        target = attributes.get("href")
    elif attributes.get("http-equiv", "").lower() == "refresh":
        target = (
            match := _META_REFRESH.match(attributes.get("content", ""))
        ) and match[1]
    try:
        return urljoin(url, target.strip()) if target else None
    except ValueError:
        return None
