"""Main text is extracted in full without boilerplate, even where per-page heuristics fail."""

from __future__ import annotations

import html
import re

import pytest

from boxtally.llm.html_extraction import extract_main_text
from boxtally.llm.queries import page_main_text
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import pages, generate_text, read_sample_rows

LINKS = "".join(
    f"<li><a href='/{name}'>{name} section</a>" for name in ("News", "Sport", "Arts")
)
BODY = generate_text("body", 60)

PAGES = {
    f"""<title>Tab</title><script>var end = "</p><p>";</script><header>{BODY}</header>
    <ul>{LINKS}</ul><div class="layout has-sidebar">
    <article><header><h1>The  title</h1>By me</header>
    <P>One &amp;amp; <b>t</b>wo<br>three&nbsp;&#233; <a href="/" title="a > b">linked</a> 1 < 2
    <div class="adSlot">Buy</div><!-- <p>old</p> --><form><p>Subscribe</form>
    <p>A<span hidden>se<span>cr</span>et</span> note</p><ul><li>first<li>second</ul>
    <section id="comments"><article><p>{BODY}</p></article></section></article>
    <aside>{BODY}</aside></div><div class="cookie-notice">We use cookies</div><footer>End""": (
        "The title\n\nOne &amp; two three é linked 1 < 2\n\nA note\n\nfirst\n\nsecond"
    ),
    f"<table><tr><td><ul>{LINKS}</ul><td><h2>Head</h2><p>{BODY}<td>Aside</table>": (
        f"Head\n\n{BODY}"
    ),
    f"<form><div><p>{BODY}</p></div><div>Legal</div></form>": BODY,
    f"<main><section><p>{BODY}</section><section><p>{BODY}</section></main>": f"{BODY}\n\n{BODY}",
    f"<div class=text><p>{BODY}</div><div>Tip</div><div class=text>More</div>": f"{BODY}\n\nMore",
    "one<br>line<br>\n<BR/>two": "one line\n\ntwo",
    "no markup </div> at all": "no markup\n\nat all",
    "<article>" + "<p>many words" * 30_000: "\n\n".join(["many words"] * 30_000),
    "<div>" * 20_000 + "deep": "deep",
    f"<p>&#{'9' * 5000};<!-- unclosed": "\ufffd",
    **dict.fromkeys(
        [None, "", "<p> </p>", f"<nav><div>{BODY}</div></nav><article></article>"], ""
    ),
}


def extract_text_rows(spark, rows) -> list[tuple]:
    return collect_rows(extract_main_text(pages(spark, rows)).select("page_id", "text"))


def test_extracts_main_text_from_standalone_pages(spark):
    rows = [(page_id, None, page) for page_id, page in enumerate(PAGES)]
    assert dict(extract_text_rows(spark, rows)) == dict(enumerate(PAGES.values()))


def test_host_consensus_selects_article_when_replies_are_longer(spark):
    def build_page(page_id: int, template: str, article: str, num_replies: int) -> str:
        replies_html = f"<div class='zq'>{f'<p>{BODY}</p>' * num_replies}</div>"
        return f"<div id='w{page_id}'><div class='{template} n-{page_id}'>{article}</div>{replies_html}</div>"

    rows = [
        (n, f"http://a.test/{n}", build_page(n, "xy"[n % 2], BODY * 2, 1))
        for n in range(10)
    ]
    reply_heavy_page = build_page(10, "y", "Short.", 5)
    rows += [
        (10, "http://A.test/", reply_heavy_page),
        (11, "http://b.test/", reply_heavy_page),
    ]
    rows += [
        (12, "http://a.test/", build_page(12, "x", "", 5)),
        *[(None, "http://a.test/", "Plain")] * 2,
    ]
    expected = [
        (10, "Short."),
        (11, "\n\n".join([BODY] * 5)),
        (12, ""),
        *[(None, "Plain")] * 2,
    ]
    assert_same_rows(
        extract_text_rows(spark, rows), [*((n, BODY * 2) for n in range(10)), *expected]
    )


@pytest.mark.parametrize("many", [8, 400])
def test_common_template_path_is_not_applied_to_rare_template(spark, many):
    common_pages = [(n, f"<div>{BODY}</div>") for n in range(many)]
    rare_pages = [
        (n, f"<div>Welcome</div><section>{BODY}</section>")
        for n in range(many, many + 4)
    ]
    rows = [
        (page_id, "http://a.test/", page) for page_id, page in common_pages + rare_pages
    ]
    assert_same_rows(
        extract_text_rows(spark, rows), [(page_id, BODY) for page_id in range(many + 4)]
    )


def test_consensus_corrects_outlier_page_for_each_of_many_host_templates(spark):
    rows, expected = [], []
    for page_id in range(600):
        article = BODY * 2 if page_id % 4 else "Short."
        page = f"<div class='x{'y' * (page_id // 4)}'>{article}</div><div class='zq'>{BODY}</div>"
        rows.append((page_id, "http://a.test/", page))
        expected.append((page_id, article))
    actual = extract_text_rows(spark, rows)
    assert len(set(actual) - set(expected)) == 0
    assert_same_rows(actual, expected)


def test_sample_main_text_matches_article_element(spark, sample_dir):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", "", block) for block in re.split("<p>|<h1>", article_html)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    expected = map(build_expected_row, read_sample_rows(sample_dir, "pages"))
    assert_same_rows(page_main_text(spark, sample_dir), expected)


def test_empty_table_returns_no_pages(spark):
    assert extract_text_rows(spark, []) == []
