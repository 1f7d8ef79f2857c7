"""Page text where HTML leaves tags implied or content is misplaced."""

import time

import pytest

from clickledger.llm import html_layout


def text(page):
    return html_layout.lay_out(html_layout.build(page))


@pytest.mark.parametrize("page, shown", [
    ("<head><title>T</title><p>Text</p>", "Text"),
    ("<html><head>\n<meta charset=utf-8><style>p{}</style>\nbare <b>text</b>", "bare text"),
    ("<head><title>T</title> <link href=x><script>1</script><body>Text", "Text"),
    ("<head><title>T</title></head>Text", "Text"),
    ("<head><title>T</title>", ""),
])
def test_a_head_ends_at_the_first_content(page, shown):
    assert text(page) == shown


@pytest.mark.parametrize("page, shown", [
    ("<table><td>a</td><td>b</td></table>", "a  b"),
    ("<table><tbody><th>a<td>b<tr><td>c</table>d", "a  b\nc\n\nd"),
    ("<table><div>a</div><tr><td>b</table>", "a\n\nb"),
    ("x<table><tr>bare<td>b</td> text</tr></table>", "xbare text\n\nb"),
    ("<table><div>a<tr><td>b</table>", "a\n\nb"),
    ("<table><tr><td>a<table><td>in<p>ner</table><tbody><tr><td>b</table>", "a in ner\nb"),
    ("<table><tr><td>a</tr><table><tr><td>b</table>", "a\n\nb"),
    ("<table><caption>c</caption><colgroup><col><tr><script>1</script><td>a</table>", "c\na"),
])
def test_tables_keep_all_their_text(page, shown):
    assert text(page) == shown


def test_misplaced_content_takes_time_in_proportion():
    assert text("<table><tr>x" * 20_000).count("x") == 20_000


@pytest.mark.parametrize("page, shown", [
    ("<pre><code>def f():\n    return <b>1</b>\n\n\nf()\n</code></pre>after", "def f():\n    return 1\n\n\nf()\n\nafter"),
    ("a<pre>\n  x<br><br>y\n\n</pre>  b  c", "a\n\n  x\n\ny\n\nb c"),
    ("<pre></pre>a<pre> </pre>b", "a\n\nb"),
])
def test_preformatted_text_keeps_its_lines(page, shown):
    assert text(page) == shown


@pytest.mark.parametrize("page, shown", [
    ("<ul><li><p>a</p><p>b</p><li>c</ul>", "- a\n\nb\n\n- c"),
    ("<ol><li><div>a</div><li><li>c</ol>", "1. a\n2.\n3. c"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", "- a\n- b\n- c"),
    ("<ul><li><table><tr><td>a</table></ul>", "-\na"),
])
def test_marks_stand_beside_the_text_of_their_items(page, shown):
    assert text(page) == shown


@pytest.mark.parametrize("page, shown", [
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab    c\n1  2  3"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d</table>", "a  b\n   c\nd"),
    ("<table><tr><td colspan=x>a<td rowspan=-1>b<tr><td colspan='0'>c<td>d</table>", "a  b\nc  d"),
    (f"<table><tr><td>{'x' * 61}<td>b<tr><td>c<td>d</table>", f"{'x' * 61}  b\nc  d"),
])
def test_cells_stay_in_their_columns(page, shown):
    assert text(page) == shown


@pytest.mark.parametrize("page, shown", [
    ("<textarea>a &lt;b&gt; &amp; c</textarea>", "a <b> & c"),
    ("<p title=don't>a</p><p>don't</p>", "a\n\ndon't"),
    ('<p title="a>b">c</p>', "c"),
    ('<p title="a>b</p>c', "b\n\nc"),
    ("a <b", "a <b"),
    ("a <b <!-- c", "a <b"),
    ("a <!x", "a <!x"),
])
def test_damaged_tags_and_entities(page, shown):
    assert text(page) == shown


@pytest.mark.parametrize("part", ["<a ", "<!", "<a b=\">\" ", "<a b='", "<td rowspan=9 colspan=1000>x", "<tr><td rowspan=0>x", "<pre>x\n", "<li>"])
def test_damaged_pages_take_time_in_proportion(part):
    page = "<table>" * ("<t" in part) + part * (200_000 // len(part))
    start = time.process_time()
    assert len(text(page)) < 20 * len(page)
    assert time.process_time() - start < 10
