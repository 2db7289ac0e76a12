"""Malformed pages take no longer than others, and lose no more text than they must."""

from __future__ import annotations

import time

import pytest

from gatewatch.llm import html

# Made-up broken pages of about a megabyte.
BROKEN = {
    "unended tags": "<a " * 340_000, "unended comments": "<!--" * 250_000, "unended blocks": "<div>" * 200_000,
    "unended quotes": "<a b=\"'" * 140_000, "unended titles": "<title>" * 150_000, "nested items": "<ul><li>x" * 110_000,
    "blocks in a button": "<p><button>" + "<div>" * 200_000, "end tags without a start": "</p></div>" * 100_000,
    "a long character number": "&#" + "9" * 1_000_000 + ";", "less-than signs": "< " * 500_000,
}


@pytest.mark.parametrize("kind", BROKEN)
def test_a_megabyte_is_read_in_seconds(kind):
    began = time.process_time()
    html.read_blocks(BROKEN[kind])
    assert time.process_time() - began < 10  # a reader that goes back over the page takes minutes


@pytest.mark.parametrize("page,texts", [
    ("a < b <3 <b>c</b>", ["a < b <3 c"]), ("<p title='>'>x</p>", ["x"]), ("<p class=a\"b>x", ["x"]),
    ('<p class="a>x</p><p>y', ["x", "y"]), ("x<!-- a > b -->y<!-->z", ["xyz"]), ("x<!doctype html>y<?php 1 ?>z", ["xyz"]),
    ("<script>if (a < b) '</p>'</script>x", ["x"]), ("<style>p > a {}</STYLE >x", ["x"]), ("<title>t<p>x", []),
    ("&lt;p&gt; &amp;amp; &eacute;&#233; &#x1F600;", ["<p> &amp; éé 😀"]), ("x</ >y</>z", ["xyz"]), ("", []), (None, []),
])
def test_markup_is_told_from_text(page, texts):
    assert html.read_blocks(page)[0] == texts
