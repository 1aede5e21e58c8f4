"""Test that HTML text extraction follows browser layout. All markup, valid or malformed, is synthetic."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetrace.llm.html_boxes import MAX_PADDING
from chargetrace.llm.html_text import extract_text, render_page
from tests.llm.support import with_clashing_columns

LAYOUT_CASES = {
    "<h1>Head</h1><p>one\n  two<p>three<div>four</div><div>five</div>": "Head\n\none two\n\nthree\n\nfour\nfive",
    "un<b>bro</b>ken <i> spaced </i> out<br>next<br><br>apart": "unbroken spaced out\nnext\n\napart",
    "a &amp; b &lt;p&gt; &copy; &#x1F642; 1 < 2 &unknown; x&nbsp;y": "a & b <p> © 🙂 1 < 2 &unknown; x\xa0y",
    "<p>code<pre>\n  keep   this\n\n\t<b>too</b></pre>after": "code\n\n  keep   this\n\n\ttoo\n\nafter",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>": "- a\n- b\n  9. c\n     d\n  10. e\n- f",
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote><p>a<p>b": "term\n  meaning\nnext\n\n  a\n\n  b",
    "<table><caption>Left<tr><th>Item<th>n<tr><td>Teapot<td>12<tr><td><td>3": "Left\nItem    n\nTeapot  12\n        3",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<td>z": "a  b  c\n   wide cell  z",
    "<table><tr><td>漢字<td>x<tr><td>a<br>b<td>y</table>": "漢字  x\na     y\nb",
    "<table><tfoot><td>sum<tbody><td>row</td>stray<thead><td>head</table>": "stray\nhead\nrow\nsum",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
    "<b>one<p>two</b> three</p>four</p>five": "one\n\ntwo three\n\nfour\n\nfive",
    "<h1>a<h2>b</h1>c<select><option>x<option>y</select>": "a\n\nb\n\nc\nx\ny",
    "<A HREF='x>y' title=it's>link</A> cut <a href=\"off": "link cut",
    "<div>a<div>b</div>c</div>d": "a\nb\nc\nd",
    "<pre>a\n b<div>c</div> d\ne</pre>": "a\n b\nc\n d\ne",
    "a<div style=display:inline>b</div>c<div style=display:inline-block>d</div>e": "abc d e",
    "a<span style=display:table-cell>b</span> <span style=display:table-cell>c</span>d": "a\nb  c\nd",
    "<style>p { display: table-row } p i { display: table-cell }</style><p><i>long</i>b<p>c<i>d": "long  b\nc     d",
    "<table><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\n   d",
    "<u><i hidden><p>no</u>a</p>b": "a\n\nb",
}
VISIBLE_TAGS = "a b br caption dd div h1 li ol option p pre table tbody td tr".split()
HIDDEN_SNIPPETS = [
    "<head><title>no</title><style>p { no: no }</style></head>",
    "<script>if (a < b) write('</p><p>no')</SCRIPT >",
    "<!DOCTYPE html><?xml no?><!-- <p>no</p> --><!-->",
    "<noscript><p>no</noscript><template><td><p>no</template><iframe>no</iframe>",
    "<div hidden><p>no</div><p hidden>no<p>",
    "<div style='color: red; DISPLAY : none !important'><b style='display: inline'>no</b></div>",
    "<span style=visibility:hidden>no<b>no</b></span>",
    "<dialog>no</dialog><details>no<p>no</details><input type=hidden value=no>",
    "<ul><li hidden>no</ul><table><tr hidden><td>no</table>",
    "<svg><desc>no</desc><title/></svg><video><p>no</video>",
    "<span style=visibility:hidden>no<b>no</b>no</span>",
    "<style>.m b { display: none }</style><span class=m><i><b>no</b></i></span>",
]
STYLED_PAGE = "<html class=js><body id=top><div class='box wide'>a<b id=one class=x>b<i data-k=v>c</i></b><i>d</i>"
STYLESHEET_CASES = {
    ".x { display: none }": "ad",
    ".X, #ONE, .box.narrow, p i { display: none }": "abcd",
    "I, .absent { color: red; visibility: hidden }": "ab",
    ".wide.box > i { display: none }": "abc",
    "html.js #top div > * i { display: none }": "abd",
    "[data-k='v'], [data-j] { display: none }": "abd",
    "div { visibility: hidden } b i { visibility: visible }": "c",
    "#one { display: inline } div.box .x { display: none }": "abcd",
    "#one { display: inline } b { display: none !important }": "ad",
    "b { display: none } b { display: block }": "a\nbc\nd",
    "b:hover, b::before, b + i, > b, p:not(a, b, i), { display: none }": "abcd",
    "body, html { display: none }": "abcd",
    "@import 'a;b'; /* i { display: none } */ b { content: '}'; display: none": "ad",
    "@media print { b { display: none } } @keyframes k { b { display: none } } i { display: none }": "ab",
    "@media (max-width: 600px) { i { display: none } } @media all and (min-width: 40em) { b { display: none } }": "ad",
}


@pytest.mark.parametrize("html, text", LAYOUT_CASES.items())
def test_layout(html, text):
    assert render_page(html)[1] == text


@pytest.mark.parametrize("html", HIDDEN_SNIPPETS)
def test_omits_hidden_content_and_keeps_following_text(html):
    assert render_page(html + "yes")[1] == "yes"


@pytest.mark.parametrize("css, text", STYLESHEET_CASES.items())
def test_stylesheet_applies_regardless_of_position(css, text):
    assert render_page(f"<style>{css}</style>{STYLED_PAGE}")[1] == text
    assert render_page(f"{STYLED_PAGE}<style>{css}</style>")[1] == text


def test_inline_styles_and_later_stylesheets_override_non_important_rules():
    page = "<style>#a { display: none } i { display: none !important } u { display: none }</style>"
    page += (
        "<u>one</u> <b id=a style=display:inline>two</b><i style=display:inline>no</i>"
    )
    assert render_page(page + "<style>u { display: inline }</style>")[1] == "one two"


@pytest.mark.parametrize(
    "holder",
    ["<style media=print>%s</style>", "<template><style>%s</style></template>"],
)
def test_ignores_inactive_stylesheets(holder):
    assert render_page(holder % "p { display: none }" + "<p>yes")[1] == "yes"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"{}[]>,;:'\"*.#= \n", "/*", "@media", "b", "display:none"]),
        max_size=25,
    )
)
def test_malformed_stylesheet_preserves_body_text(fragments):
    assert render_page(f"<style>{''.join(fragments)}</style>yes<b></b>")[1] == "yes"


def test_renders_visible_children_of_hidden_elements():
    html = "<i style='visibility:hidden'>no<b style='visibility:visible'>a</b></i><details><summary>b</summary>no"
    assert render_page(html + "</details><details open>c</details>")[1] == "a\nb\nc"


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                fragment
                for tag in VISIBLE_TAGS
                for fragment in (f"<{tag}>", f"</{tag}>", "x")
            ]
        ),
        max_size=40,
    )
)
def test_nested_visible_elements_never_drop_or_duplicate_text(fragments):
    assert render_page("".join(fragments))[1].count("x") == fragments.count("x")


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>", "<p>", "<td>"],
)
def test_preserves_text_in_deeply_nested_and_long_pages(opening):
    assert render_page(f"{opening}x" * 5000)[1].count("x") == 5000


@pytest.mark.parametrize("opening", ["<b>", "<font>", "<div>"])
@pytest.mark.parametrize("depth", [*range(123, 130), 1000])
def test_preserves_table_and_list_layout_after_many_unclosed_tags(opening, depth):
    pages = [html for html in LAYOUT_CASES if html.startswith(("<table", "<ul", "<ol"))]
    for html in [
        *pages,
        "<table><td><p>a<i>b</i>c<td><span hidden><i>no</i>no</span>d<tr><td>e<td>f",
    ]:
        assert render_page(opening * depth + html) == render_page(html)


@pytest.mark.parametrize(
    "opening", ["<table><td>", "<ul><li>", "<li><dd>", "<blockquote>"]
)
@pytest.mark.parametrize("depth", [32, 47, 48, 64, 94, 95, 96, 500])
def test_separates_table_cells_at_any_nesting_depth(opening, depth):
    table = "<table><td>a</td><td><b>b</b></td><tr><td>c<table><td>d<td>e</table></td><td>f</td><td>g</table>h"
    assert sorted(
        render_page(opening * depth + table)[1].replace("-", "").split()
    ) == list("abcdefgh")


@pytest.mark.parametrize("opening", ["<font>", "<section>"])
@pytest.mark.parametrize("depth", [130, 5000])
def test_nesting_depth_does_not_affect_layout_or_visibility(opening, depth):
    for html in [*LAYOUT_CASES, *(hidden + "yes" for hidden in HIDDEN_SNIPPETS)]:
        assert render_page(opening * depth + html) == render_page(html)


def test_wide_cells_are_wrapped_and_long_words_widen_their_column():
    lines = render_page(f"<table><td>{'word ' * 40}<td>x<tr><td>a<td>y {'last ' * 40}")[
        1
    ].split("\n")
    assert [line.count("word") for line in lines] == [16, 16, 8, 0] and lines[3].count(
        "last"
    ) == 40
    assert lines[0].index("x") == lines[3].index("y") == 81
    assert (
        render_page(f"<table><td>{'w' * 100}<td>x<tr><td>a<td>y")[1]
        == f"{'w' * 100}  x\na{' ' * 101}y"
    )


def test_supports_large_rowspan():
    assert (
        render_page("<table><td rowspan=1500>a<td>b" + "<tr><td>b" * 1500)[1]
        == "a  b\n" + "   b\n" * 1499 + "b"
    )


PATHOLOGICAL_PAGES = {
    "sparse table": "<table>"
    + f"<td>{'w' * 79}x" * 1000
    + "<tr><td colspan=999><td>x" * 2000,
    "tall cell": "<table>" + f"<td>{'w' * 79}x" * 1000 + "<td><pre>" + "x\n" * 20_000,
    "deep lists": "<ul><li>x" * 10_000,
    "deep tables": "<table><td>x<td>" * 5000,
    "crossed tags": "<b>" * 10_000 + "<div>" * 10_000 + "x</b>" * 10_000,
    "open paragraph": "<p><table><td>" + "<div>x" * 20_000,
    "many rules": f"<style>{''.join(f'.c{n} div, div .d{n} {{display:none}}' for n in range(4000))}</style>"
    + "<div class=k>x" * 4000,
}


@pytest.mark.parametrize("name", PATHOLOGICAL_PAGES)
def test_pathological_pages_have_bounded_runtime_and_output_size(name):
    start_time = time.process_time()
    text = render_page(PATHOLOGICAL_PAGES[name])[1]
    assert time.process_time() - start_time < 3
    assert text.count("x") == PATHOLOGICAL_PAGES[name].count("x") and len(text) <= (
        MAX_PADDING + 8
    ) * len(PATHOLOGICAL_PAGES[name])


STYLES = st.sampled_from(
    ["", "", "display:none", "display:block", "visibility:hidden", "visibility:visible"]
)
TREES = st.recursive(
    st.sampled_from(["a", " b", "c ", " ", "d\n e"]),
    lambda inner: st.tuples(
        st.sampled_from(["b", "span", "div", "figure", "blockquote"]),
        STYLES,
        st.lists(inner),
    ),
    max_leaves=25,
)


def markup_of(node):
    if isinstance(node, str):
        return node
    tag, style, children = node
    return f"<{tag} style='{style}'>{''.join(map(markup_of, children))}</{tag}>"


def render_with_markers(node, visible=True):
    """Return the visible text, marking line breaks with ``|``, blank lines with ``#`` and indentation with ``_``."""
    if isinstance(node, str):
        return node if visible else ""
    tag, style, children = node
    visible = style == "visibility:visible" or visible and style != "visibility:hidden"
    inner = "".join(render_with_markers(child, visible) for child in children)
    if tag == "blockquote":
        inner = re.sub("[^|#]+", r"__\g<0>", collapse_whitespace_markers(inner))
    separator = (
        "#"
        if tag in ("figure", "blockquote")
        else "|" if tag == "div" or style == "display:block" else ""
    )
    return "" if style == "display:none" else separator + inner + separator


def collapse_whitespace_markers(marked_text):
    return re.sub(
        r"[\s|#]+",
        lambda match: next(marker for marker in "#| " if marker in match[0] + " "),
        marked_text,
    ).strip("#| ")


@settings(deadline=None, max_examples=500)
@given(TREES)
def test_well_formed_pages_match_reference_renderer(tree):
    expected = (
        collapse_whitespace_markers(render_with_markers(tree))
        .replace("#", "\n\n")
        .replace("|", "\n")
        .replace("_", " ")
    )
    assert render_page(markup_of(tree))[1] == expected


def test_out_of_range_character_reference_becomes_replacement_character():
    assert render_page(f"a&#{'1' * 5000};b&#{'0' * 5000}65;")[1] == "a\ufffdbA"


def test_handles_nulls_duplicate_rows_clashing_columns_and_empty_input(spark):
    rows = [
        (None, "<title> A &amp;\nB</title>x"),
        (1, None),
        (2, ""),
        (3, "<p>y"),
        (3, "<p>y"),
        (4, "z" * 3_000_000),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    actual = Counter(
        (row.page_id, row.title, row.text)
        for row in extract_text(pages_df).where("score = 'mine'").collect()
    )
    assert actual == {
        (None, "A & B", "x"): 1,
        (1, "", ""): 1,
        (2, "", ""): 1,
        (3, "", "y"): 2,
        (4, "", rows[-1][1]): 1,
    }
    assert extract_text(pages_df.where("page_id = 9")).collect() == []
