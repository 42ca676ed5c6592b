"""Page text and URL rules on small made-up pages."""

from __future__ import annotations

import pytest

from tidesync.llm.page_text import extract_text, page_text
from tidesync.llm.url_rules import URL_RULE, judge_urls


def test_layout_of_lists_tables_and_hidden_parts():
    html = ("<title>no</title><h1>Hi  there</h1><p>One<b> two</b><p>Three<ul><li>a<li>b<ol><li>x</ol></ul>"
            "<table><tr><th>Name<th>Qty<tr><td>Apple<td>1</table><div hidden>no</div><script>'</p>'</script>end")
    assert page_text(html) == "Hi there\n\nOne two\n\nThree\n\n- a\n- b\n  1. x\n\nName   Qty\nApple  1\n\nend"


def test_head_ends_where_visible_content_begins():
    head = "<html><head>\n<meta charset=utf-8><title>T</title> <style>p {}</style><noscript><link></noscript>\n"
    for body in ("<p>Hello", "Hello", "<body>Hello", "</head><body><p>Hello", "<head><div>Hello</div></html>"):
        assert page_text(head + body) == "Hello"


def test_broken_markup_never_fails():
    assert page_text(None) == page_text("") == page_text("<!-- open") == page_text('<a href="x') == ""
    assert page_text("<div>" * 50_000 + "x") == "x"


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x", "allow")], URL_RULE)
    urls = ["http://A.com/x1", "http://c.b.a.com/x", "http://aa.com/x", "http://a.com", "none", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules, keep=("page_id",)).collect()}
    assert got == {0: ("a.com/x", "block"), 1: ("b.a.com/x", "allow"), 2: ("com/", "allow"), 3: (None, "allow"),
                   4: (None, "allow"), 5: (None, "allow")}


@pytest.mark.parametrize("html, text", [
    ("<div style='visibility:hidden'>no<p>no<b style='visibility: visible'>yes</b></div>", "yes"),
    ("<div style='display:none'>no<b style='visibility:visible'>no</b></div>yes", "yes"),
    ("so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>no</annotation></math> holds", "so x=1/2 holds"),
    ("<p>a <svg><defs/><title>no</title><path d='M0'/></svg> b", "a b"),
    ("<svg><text>one</text><text>two</text></svg>", "one\ntwo"),
    ("<table>stray text<tr><td>x<td>y</table>", "stray text\nx  y"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td>a<td rowspan=0 colspan=2>b<td>c<tr><td>d<td>e</table>", "a  b   c\nd      e"),
    ("<ol start=4><li>a<li value=9>b<li>c</ol>", "4. a\n9. b\n10. c"),
])
def test_visible_text_is_kept_in_its_place(html, text):
    assert page_text(html) == text


def test_empty_pages_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, html string, text string")).count() == 0
