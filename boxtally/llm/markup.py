"""A lenient, single-pass HTML parser that extracts elements and text blocks."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# HTML tags grouped by layout role.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
# Open elements that each start tag implicitly closes. Block-level tags also close an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Keywords in a class, id or role that indicate boilerplate, except in state names like has-sidebar.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?:ads?|adsbygoogle|advert\w*|banner|breadcrumbs?"
    r"|comments?|complementary|consent|contentinfo|cookies?|dialog|disqus|footer|header|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies"
    r"|share|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^<>]*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*)((?:[\s/](?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)?)(?:>|\Z)"""
    r"|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
# Sentinel for a line break within a block: a whitespace character not found in ordinary text.
_BREAK = "\u2028"


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    names: str = ""  # space-separated id, classes and role
    is_furniture: bool = False
    parent: Element | None = None


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. `links` holds the length of each span of anchor text."""

    element: Element
    source: str
    links: list[int]

    def text(self) -> str:
        return " ".join(decode_entities(self.source).split())


def decode_entities(source: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", source))
        if "&" in source
        else source
    )


def parse_attributes(tag: str) -> dict[str, str]:
    return {
        name.lower(): decode_entities("".join(value))
        for name, *value in _ATTRIBUTE.findall(tag)
    }


def parse_page(page: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements (rooted at the body) and text blocks, both in document order.

    Scripts, styles, comments and the title are skipped. Unclosed tags are closed with their parent,
    and unmatched end tags are ignored. Inline elements are not returned, and their text is dropped
    if they are boilerplate. A single `<br>` becomes a space; two in a row end the block.
    """
    current = Element("body")
    elements, blocks, open_tags = [current], [], {}
    text_parts, link_lengths, in_link = [], [], False

    def flush_block() -> None:
        if (source := "".join(text_parts)) and not source.isspace():
            blocks.append(Block(current, source, link_lengths.copy()))
        text_parts.clear()
        link_lengths.clear()

    def close_element() -> str:
        nonlocal current
        tag, current = current.tag, current.parent
        open_tags[tag] -= 1
        return tag

    tokens = _TAG.split(page)
    text_parts.append(tokens[0])
    for closing_slash, tag, attributes, text in zip(
        *(tokens[i::5] for i in range(2, 6)), strict=True
    ):
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        elif tag == "br":
            if _is_after_break(text_parts) and current.tag not in _INLINE_TAGS:
                flush_block()
            text_parts.append(_BREAK)
        elif tag in _INLINE_TAGS:
            if closing_slash and current.tag == tag:
                close_element()
            elif (
                not closing_slash
                and tag not in _VOID_TAGS
                and (attributes or current.tag == tag)
            ):
                element = _build_element(tag, attributes, current)
                if element.is_furniture or current.tag == tag:
                    current, open_tags[tag] = element, open_tags.get(tag, 0) + 1
        elif tag and tag not in ("html", "head", "body"):
            while current.tag in _INLINE_TAGS:
                close_element()
            flush_block()
            if closing_slash:
                in_link = False
                while open_tags.get(tag) and close_element() != tag:
                    pass
            elif tag not in _VOID_TAGS and not attributes.endswith("/"):
                while current.tag == "p" or current.tag in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                elements.append(current := _build_element(tag, attributes, current))
                open_tags[tag] = open_tags.get(tag, 0) + 1
        if text and current.tag not in _INLINE_TAGS:
            text_parts.append(text)
            if in_link:
                link_lengths.append(len(text.strip()))
    while current.tag in _INLINE_TAGS:
        close_element()
    flush_block()
    return elements, blocks


def _is_after_break(parts: list[str]) -> bool:
    return (
        next((part for part in reversed(parts) if part == _BREAK or part.strip()), "")
        == _BREAK
    )


def _build_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    if not raw_attributes:
        return Element(tag, "", tag in _BOILERPLATE_TAGS, parent)
    attributes = parse_attributes(raw_attributes)
    names = " ".join(
        attributes[name] for name in ("id", "class", "role") if name in attributes
    )
    names = re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_hidden or bool(_BOILERPLATE_NAME.search(names))
    )
    return Element(tag, names, is_boilerplate, parent)
