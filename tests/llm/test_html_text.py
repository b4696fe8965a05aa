from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, make_df, read_records, collect_rows
from tickertone.llm.html_text import extract_text, render_text
from tickertone.llm.jobs import html_extraction

CASES = {
    "inline": ("A <b>bold</b>\n <i> move</i>, a<u>b</u>", "A bold move, ab"),
    "blocks": ("<h1>T</h1>a<div>b</div><div></div><p>c</p><p>d", "T\n\na\nb\n\nc\n\nd"),
    "breaks": ("a<br>b<br><br>c</br>d<hr>e", "a\nb\n\nc\nd\n\ne"),
    "implied paragraph ends": ("<p>a<div>b</div>c</p>d", "a\n\nb\nc\n\nd"),
    "implied heading ends": ("<h1 hidden>a<h2>b</h3>c", "b\n\nc"),
    "misnested": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "references": (
        "&lt;b&gt; &amp;amp; &copy &#x1F600;&nbsp;&nbsp;.",
        "<b> &amp; © 😀  .",
    ),
    "endless reference": ("a&#" + "9" * 5_000 + ";", "a\ufffd"),
    "lists": (
        "<ul><li>a<li>b<br>c<ol><li>d<li>e</ol></ul>f",
        "* a\n* b\n  c\n  1. d\n  2. e\n\nf",
    ),
    "numbering": (
        "<ol start=9><li>a<li hidden>x<li>b<li value=2>c<li>d",
        "9. a\n10. b\n2. c\n3. d",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e",
        "a\n  b\nc\n  d\n\n  e",
    ),
    "preformatted": (
        "<pre>\nif a:\n\tb  <b>c</b>\n\nd</pre>e  f",
        "if a:\n        b  c\n\nd\n\ne f",
    ),
    "table": (
        "<table><caption>T<tr><th>Name<th>N<tbody><tr><td>日本<td>1<tr><td>a<br>b<td>22</table>",
        "T\nName | N\n日本 | 1\na    | 22\nb",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g",
        "a | b | c\n  | d | e\nf |   | g",
    ),
    "nested table": ("<table><td><table><td>a<td>b</table><td>c", "a | b | c"),
    "stray cells and text": ("<td>a</td><table>b<tr><td>c</table>", "a\n\nb\nc"),
    "unseen elements": (
        "<title>t</title><style>p{}</style><script>'</p><p>'</script><template><p>x</template>"
        "<!-- <p>y --><noscript>z</noscript>a<svg><title>i</title><path/><text>b</text></svg>",
        "ab",
    ),
    "hidden": (
        'a<p hidden>x<p style="COLOR:red; display: NONE !important">y<p>b',
        "a\n\nb",
    ),
    "visibility": (
        "<i style='visibility:hidden'>x<b style='visibility:visible'>a</b></i>",
        "a",
    ),
    "display": (
        "<div style=display:inline>a</div>b<a style=display:block>c</a>",
        "ab\nc",
    ),
    "folded": (
        "<details><summary>a</summary>x<p>y</details><details open>b<dialog>z",
        "a\nb",
    ),
    "attributes": (
        '<a title=\'>\' data-x="hidden" class="a hidden">a</a> 1 < 2',
        "a 1 < 2",
    ),
    "style sheet": (
        "a<p class='x off'>x<p id=ad>y<p class=Off>b<i class=off>z</i><aside>w</aside>"
        "<style>@import 'a.css'; /* p{display:none} */ .off, ASIDE, p#ad {display: none}</style>",
        "a\n\nb",
    ),
    "cascade": (
        "<style>#on{display:inline} .off{display:none} .on{display:inline} b{display:inline}"
        ".gone{display:none!important} i.x.y{visibility:hidden}</style><b class=off id=on>a</b>"
        "<b class='on off'>b</b><b class=off style=display:inline>c</b><b class=off>x</b>"
        "<b class=gone style=display:inline>y</b><i class=x>d</i><i class='y x'>z</i>",
        "abcd",
    ),
    "doubtful rules hide nothing": (
        "<style>@media print{b{display:none}} nav b, b:empty, b[a=','], b::after{display:none}"
        "</style><style media=print>b{display:none}</style><!-- <style>b{display:none}</style> -->"
        "<noscript><style>b{display:none}</style></noscript><b>a</b>",
        "a",
    ),
    "doubtful rules reveal": (
        "<style media=all>.tab{display:none} .tabs>.open{display:block} u b{display:block}"
        "@media (min-width:9em){.md\\:wide{display:block}}</style><p class='tab open'>a"
        "<p class=tab>x<p class='tab md:wide'>b<b>c</b>",
        "a\n\nbc",
    ),
    "boxes side by side": (
        "<style>li{display:inline} div{display:inline-block}</style><ul><li>a<li>b</ul>"
        "<div>c</div><div>d</div>e",
        "a b\n\nc d e",
    ),
    "cut off": ("\ufeffa\r\n<a href='b", "a"),
}


@pytest.mark.parametrize(("html", "text"), CASES.values(), ids=CASES)
def test_layout(html, text):
    assert render_text(html) == text


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>", "<blockquote>"]
)
def test_preserves_deeply_nested_text(opening):
    words = [f"w{i}" for i in range(3_000)]
    rendered = render_text("".join(f"{opening}{word} " for word in words))
    assert sorted(word for word in rendered.split() if word[0] == "w") == sorted(words)


def test_deep_nesting_preserves_text_order_and_visibility():
    assert (
        render_text("<span>" * 500 + "a<b>b</b>c<i hidden><u>x</u></i>d</span>e")
        == "abcde"
    )


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<!--", "<a b='", "</b>", "<script>", "&", "<p><b>"]
)
def test_pathological_html_renders_in_linear_time(piece):
    assert len(render_text(piece * 50_000)) <= 50_000


@pytest.mark.parametrize("piece", [*"{}([\\'.#", "/*", "a,", "a{display:none}"])
def test_pathological_css_parses_in_linear_time(piece):
    assert (
        render_text(f"<style>{piece * 50_000}{{display:none}}</style>{'<b>a</b>' * 9}")
        == "a" * 9
    )


TAG_NAMES = "p div b a ul ol li table tr td th tbody caption h1 pre br dl dd select option form".split()
markup_strategy = st.sampled_from(
    [f"<{slash}{tag}>" for tag in TAG_NAMES for slash in ("", "/")]
)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(markup_strategy | st.none(), max_size=60))
def test_arbitrary_visible_tags_render_each_word_once(tags):
    words = [f"w{i}" for i, tag in enumerate(tags) if tag is None]
    rendered = render_text("".join(tag or f" w{i} " for i, tag in enumerate(tags)))
    assert sorted(word for word in rendered.split() if word[0] == "w") == sorted(words)


def test_handles_edge_case_rows_and_conflicting_column(spark):
    pages = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>c" * 50_000),
    ]
    texts = ["", "", "a", "b", "b", "\n\n".join("c" * 50_000)]
    df = make_df(
        spark, "page_id int, html string, text int", [(*page, 0) for page in pages]
    )
    assert_same_rows(extract_text(df), zip([n for n, _ in pages], texts, strict=True))


class VisibleTextParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.found = ""
        self.feed(html[html.index("<body") :])
        self.close()

    def handle_data(self, text):
        self.found += "".join(text.split()) * (self.cdata_elem is None)


def test_job_text_matches_reference_parser(spark, sample_dir):
    pages = {row["page_id"]: row["html"] for row in read_records(sample_dir, "pages")}
    for page_id, _, text, n_chars in collect_rows(html_extraction(spark, sample_dir)):
        rendered = "".join(line.removeprefix("* ") for line in text.split("\n"))
        assert "".join(rendered.split()) == VisibleTextParser(pages.pop(page_id)).found
        assert n_chars == len(text)
    assert not pages
