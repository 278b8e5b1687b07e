import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import alignment
from tallyhouse.llm.html_lines import split_lines
from tallyhouse.llm.page_diff import extract_main_text
from tests.support import assert_same_rows, make_df

# Synthetic site templates. Only the first three use markup that distinguishes main content from boilerplate.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{noise}</nav><main><article><header><h1>{title}</h1></header>
        {first}<aside>{noise}</aside>{rest}<footer>{noise}</footer></article>
        <section><article>{noise}</article></section></main><form><label>{noise}</label></form>""",
    "classes": """<div id="cookie-bar">{noise}</div><div class="wrap has-sidebar"><div class="post"><h1>{title}</h1>
        {first}<div class="adSlot">{noise}</div>{rest}</div><div class="sidebar">{noise}</div></div>
        <ol class="comment-list"><li>{noise} {noise} {noise} {noise}</ol>""",
    "wrapped": """<form><div class="content-sidebar-wrap"><article><h1 id="social-media">{title}</h1>{first}
        <div class="share">{noise}</div>{rest}</article><aside><article>{noise} {notice}</article></aside></div>""",
    "soup": """<div class="x1">{notice}</div><div class="x2"><h1>{title}</h1><div class="x3">{first}
        <div class="x4">Tell a friend</div>{rest}<p class="y">Print</p></div></div>
        <div class="x5"><a href="/">{noise}</a></div><div class="x6">All rights reserved</div>""",
    "table": """<table><tr><td>Welcome<br>{notice}<td><h1>{title}</h1>{first}{rest}<tr><td>Imprint</table>""",
    "flat": """<p>Welcome to our site</p><p>{notice}</p><h1>{title}</h1>{first}{rest}<p>All rights reserved</p>""",
    "bare": """<div>Home</div><div>{notice}</div><div>{title}</div>{first}{rest}<div>All rights reserved</div>""",
}


@given(
    st.lists(st.integers(0, 4), max_size=25),
    st.lists(st.integers(0, 5), max_size=25),
    st.integers(1, 30),
)
def test_alignment_is_a_longest_common_subsequence(left, right, strip_size):
    lcs_lengths = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = lcs_lengths.copy()
        for j, right_item in enumerate(right):
            lcs_lengths[j + 1] = max(
                prev_row[j] + (left_item == right_item), prev_row[j + 1], lcs_lengths[j]
            )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP", strip_size)
        positions = alignment.find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in right_iter for position in positions
    )
    assert len(positions) == lcs_lengths[-1]


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a <b>b</b>c\n  d&nbsp;&amp;&#x41;&lt;p&gt;</P><p> </p>e<br/>f",
            ["a bc d &A<p>", "e", "f"],
        ),
        (
            '<script>"</p>"</script ><STYLE>p{}</style>a<!-- <p>b -->c<!---->d<?x y?>',
            ["acd"],
        ),
        ("<a title='1 > 0' href=x>1 < 2</a></div></span><i", ["1 < 2"]),
        (
            '<p hidden>a<p style="display: none">b</p><p>c<button>d</button><svg/>e<textarea>f</textarea>',
            ["ce"],
        ),
        (
            '<p style="DISPLAY:NONE">a<p style="visibility: hidden">b<p>c<template><i><p>d</p></i></template>',
            ["c"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul><script>never closed", ["a", "b", "c"]),
    ],
)
def test_splits_html_into_visible_text_lines(html, lines):
    assert split_lines(html).texts == lines


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<a b='", "</p>", "<", "<!--", "<b><p>x", "<a x=", "<li><b>", "<h1>x"],
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    split_lines(unit * 50_000)
    assert time.process_time() - start_time < 10


def test_decodes_character_references_of_any_length(spark):
    references = {
        "9" * 5_000: "\ufffd",
        "0" * 5_000: "\ufffd",
        "0" * 5_000 + "65": "A",
        "000128512": "😀",
    }
    pages = [
        (n, None, f"<title>&#{digits};</title><p>a &#{digits}; b")
        for n, digits in enumerate(references)
    ]
    text_df = extract_main_text(
        make_df(spark, "page_id long, url string, html string", pages)
    ).select("page_id", "text")
    assert_same_rows(
        text_df, enumerate(f"a {character} b" for character in references.values())
    )
