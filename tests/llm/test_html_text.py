import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import create_df, get_executed_plan, read_table_rows
from tillhouse.llm import jobs
from tillhouse.llm.html_text import extract_text, render

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<div>four</div><div>five</div>": "Title\n\none two\n\nthree\n\nfour\nfive",
    "a<b>b</b> <i> c </i>d<br>e<br><br>f": "ab c d\ne\n\nf",
    "fish &amp; chips&nbsp;&#8364;5 &lt;p&gt;": "fish & chips\xa0€5 <p>",
    "<pre>\n  a\n\n   b</pre>c": "  a\n\n   b\n\nc",
    "<b><p>one</b> two</p>three": "one two\n\nthree",
    """<A title="a > b" href=/x?y='>1 < 2</a><textarea><b>&amp;</TEXTAREA><i""": "1 < 2<b>&",
    "one</p>two</span></div>": "one\n\ntwo",
    "<head><title>T</title>text before any body": "text before any body",
    "x<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>y": "x\n\n- a\n- b\n  9. c\n  10. d\n      e\n- f\n\ny",
    "<ol><li hidden>a<li><p>b</p><li></ol>c": "1. b\n\nc",
    "<ol reversed><li>a<li>b<li>c</ol>": "3. a\n2. b\n1. c",
    "<ol type=a><li>x<li value=26>y<li>z</ol>": "a. x\nz. y\naa. z",
    "<ol type=I start=0><li>x<li>y<li value=1994>z</ol>": "0. x\nI. y\nMCMXCIV. z",
    '<p style="white-space: pre-line">a   b \n  c</p>': "a b\nc",
    '<pre><b style="white-space: inherit">a  b</b></pre>': "a  b",
    '<input placeholder=Name><input type=submit value="Save &amp; go">': "Name Save & go",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<table><th>Item<th>Price<tr><td>Teapot<td>9<tr><td>茶碗<td>12</table>": "Item    Price\nTeapot  9\n茶碗    12",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>ffffffff<td>g</table>": (
        "a  b      c\n   dd     e\nffffffff  g"
    ),
    "<table><caption>C</caption><tfoot><td>f<tbody><td>a<br>b<td><table><td>x<td>y</table></table>": "C\na  x  y\nb\nf",
    "<table>stray<tr><td>cell</td></tr></table>": "stray\n\ncell",
    "<table><tr hidden><td>no<tr><td hidden>no<td>yes</table>": "yes",
}
VISIBILITY_CASES = {
    '<script>var t="</p>";</script><style>p{margin:0}</style><!-- no --><template><p>no</template>yes': "yes",
    "<p hidden>no<p>yes": "yes",
    '<div style="color: red; DISPLAY : none"><p style="display:block">no</div>yes': "yes",
    '<div style="visibility:hidden">no <b style="visibility:visible">yes</b></div>': "yes",
    "<style>.ad, #top {display:none} p.ad {display:block}</style>"
    "<b class='x ad'>no</b><i id=top>no</i><p class=ad>yes": "yes",
    "<style>@media print { p {display:none} } b {display:none !important}</style>"
    "<p>yes<b style=display:inline>no": "yes",
    "<details><summary>yes</summary>no</details><dialog>no</dialog>": "yes",
    "<style>.menu.shut {display:none} .shut {display:inline}</style>"
    "<b class='shut menu'>no</b><b class=shut>yes</b>": "yes",
    "<input type=HIDDEN value=no><input type=password value=no><input type=radio value=no>yes": "yes",
    "<details open>yes</details>": "yes",
    '<span aria-hidden="true">yes</span><svg><title>no</title><path/></svg>': "yes",
    '<script src="x.js"/><![if !IE]>yes<![endif]>': "yes",
}


@pytest.mark.parametrize("page, text", (LAYOUT_CASES | VISIBILITY_CASES).items())
def test_rendering(page, text):
    assert render(page)[1] == text


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<p><span>"]
)
def test_renders_deeply_nested_markup(opening):
    assert render(opening * 20_000 + "deep")[1].endswith("deep")


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<!--", '<a b="', "</", "&", "9", "<tr><td colspan=99 rowspan=9999>a"],
)
def test_malformed_markup_renders_in_linear_time(piece):
    assert render("start<table>&#" + piece * 100_000)[1].startswith("start")


TAG_NAMES = "p div b span ul ol li dl dd table tbody tr td th caption pre h1 br select option button body".split()
MARKUP = (
    [f"<{slash}{name}>" for name in TAG_NAMES for slash in ("", "/")]
    + ["<td colspan=3 rowspan=2>"]
    + [None] * 20
)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(MARKUP), min_size=10, max_size=60))
def test_arbitrary_nesting_renders_each_word_once(fragments):
    page = "".join(fragment or f"w{i}." for i, fragment in enumerate(fragments))
    assert sorted(re.findall(r"w\d+\.", render(page)[1])) == sorted(
        re.findall(r"w\d+\.", page)
    )


def test_sample_preserves_all_body_text_without_shuffle(spark, shops):
    result_df = jobs.page_texts(spark, shops["medium"])
    assert "Exchange" not in get_executed_plan(result_df)
    text_by_page_id = {row.page_id: row.text for row in result_df.collect()}
    for page_id, page in read_table_rows(shops["medium"], "pages", "page_id", "html"):
        body = re.sub("<[^>]*>", "", page.partition("<body>")[2].replace("<li>", "-"))
        assert "".join(text_by_page_id[page_id].split()) == "".join(
            html.unescape(body).split()
        )


def test_extract_text_handles_edge_cases(spark):
    long_text = "\n\n".join(["word"] * 150_000)
    pages = [
        (1, None),
        (2, ""),
        (None, "<title> A  b </title>c"),
        (3, "d"),
        (3, "d"),
        (4, "<p>word" * 150_000),
    ]
    expected = [
        (1, None, ""),
        (2, None, ""),
        (None, "A b", "c"),
        (3, None, "d"),
        (3, None, "d"),
        (4, None, long_text),
    ]
    assert_same_rows(
        extract_text(create_df(spark, pages, "page_id long, html string")).collect(),
        expected,
    )
    assert (
        extract_text(create_df(spark, [], "page_id long, html string")).collect() == []
    )
