import pytest

from equitylake.llm.html_text import extract_text, page_text

CASES = {
    "a <b>b</b>c\n d": "a bc d",
    "<h1>Title</h1>text<p>one<p>two<br>three": "Title\n\ntext\n\none\n\ntwo\nthree",
    "<ul><li>x<li>y<ol start=3><li>z<li>w</ol><li>v</ul>after": "- x\n- y\n  3. z\n  4. w\n- v\n\nafter",
    "<table><tr><th>Name<th>N<tr><td>longer<td>1</table>": "Name    N\nlonger  1",
    "<table><tr><td>a<br>b<td>c<tr><td><table><tr><td>in<td>ner</table><td>d</table>": "a        c\nb\nin  ner  d",
    "<table><tr><th colspan=2>Both<th>C<tr><td>1<td>2<td>3</table>": "Both  C\n1  2  3",
    "<table><tr><th colspan=2>wide heading<th>C<tr><td>1<td>2<td>3</table>": "wide heading  C\n1  2          3",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<table><tr><td>a<td rowspan=0>b<td>c<tr><td>d<td>e<tr><td colspan=x>f<td>g</table>": "a  b  c\nd     e\nf     g",
    "<table><tr><td colspan=5000>a<tr><td rowspan=9><td colspan=0>b<tr><td><tr><td>c</table>": "a\n  b\n  c",
    "<p>seen<p hidden>no<div style='Display : none'>no<p>no</div><script>var x='</p>'</script><p>end<!-- no -->": "seen\n\nend",
    "<head><title>no</title><style>p{}</style></head><body>yes &amp; &eacute;": "yes & é",
    "<head><title>no</title><meta charset=utf-8><div>yes</div>": "yes",
    "<html><head><link href=x>\n<script>no</script>plain <b>text</b>": "plain text",
    "<head><noscript><p>no</p></noscript><template><p>no</template></head><p>yes": "yes",
    "a<svg><title>no</title><desc>no</desc><text>Jan</text><text>Feb</text></svg>b": "a Jan Feb b",
    "<math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></semantics></math>": "x=1",
    "<pre>a\n  b</pre>c": "a\n  b\n\nc",
    "</div></table><td>loose</td> <li>item": "loose\n- item",
    "no tags < at all": "no tags < at all",
    "": "",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert page_text(html) == CASES[html]


def test_deep_and_long_pages():
    assert page_text("<div>" * 20_000 + "deep") == "deep"
    assert page_text("<table><tr><td>" * 300 + "deep").strip() == "deep"
    assert page_text("<ol><li>a" + "<b>" * 300 + "<ol><li>b").endswith("\n  1. b")
    assert page_text("<table>" + "<tr><td rowspan=0 colspan=1000>x" * 2000 + "</table>").count("x") == 2000
    assert len(page_text("<p>" + "word " * 100_000)) == 499_999


def test_frame(spark):
    pages = spark.createDataFrame([(1, None, 5), (2, "<p>x", 6), (2, "<p>x", 6)], "page_id long, html string, text int")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_text(pages).collect()) == [(1, "", 0), (2, "x", 1), (2, "x", 1)]
    assert extract_text(pages.limit(0)).count() == 0
