"""Tests for main-content extraction from HTML. All inline pages are synthetic."""

import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import html_blocks, queries
from pitwall.llm.html_blocks import cut_blocks
from pitwall.llm.html_text import extract_text, fit_block_tree
from pitwall.llm.labelled_pages import generate_labelled_pages
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

PAGES_SCHEMA = "page_id bigint, html string"
TAG_PATTERN = "</?(a|b|p|li|h1|div|nav|main|header|article|br)( class=ad)?/?>"
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
CHATTER = generate_text(3, 60)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
LAYOUTS = [
    f"""<body class="has-sidebar"><header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header>
    <div class="cookieBanner"><p>{CHATTER}</p><button>Accept</button></div><main><article>
    <header><h1>A title</h1><p>By somebody</p></header><p>{FIRST}<div class="ad-slot">Buy now</div>
    <p>Yes.<p class="notice">Log in to read more<p>{SECOND}<ul>{MENU_HTML}</ul></article>
    <section id="comments"><article><p>{CHATTER}</p></article><form><label>Name</label></form>
    </section></main><aside><p>{CHATTER}</p></aside><footer>&copy; Site</footer>""",
    f"""<div id="top"><ul>{MENU_HTML}</ul></div><div class="entry">{ARTICLE_HTML}</div>
    <div class="reader-comments"><p>{CHATTER}</p></div><div>All rights reserved</div>""",
    f"""<form id="page"><div class="nav"><ul>{MENU_HTML}</ul></div>
    <div id="main">{ARTICLE_HTML}</div></form>""",
    f"""<div class="ad">Never closed<article>{ARTICLE_HTML}</article><p>{CHATTER}</p>""",
    f"""<div>Site</div><div><ul>{MENU_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><ul>{MENU_HTML}</ul></div>
    <div>Written in 2020 by us</div>""",
    f"""<ul>{MENU_HTML}</ul><div>{ARTICLE_HTML}</div><div><h3>Comments</h3><p>{CHATTER}<p>{CHATTER}</div>""",
    f"""<article>{ARTICLE_HTML}<h2>2 replies</h2><h4>Ann</h4><p>{CHATTER}<h2>Leave a reply</h2>Log in""",
    f"""<html hidden><body style="display: none"><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>""",
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def texts(html):
    return [block.text for block in cut_blocks(html)]


def reference_tree_prediction(tree, blocks, index):
    features = {"zone": blocks[index].zone, "kind": blocks[index].kind}
    for prefix, i in (("", index), ("previous_", index - 1), ("next_", index + 1)):
        block = blocks[i] if 0 <= i < len(blocks) else None
        features[f"{prefix}words"] = block.words if block else 0
        features[f"{prefix}link_density"] = (
            block.linked_words / block.words if block else 0
        )
    while not isinstance(tree, bool):
        tree = tree.up_to if features[tree.feature] <= tree.threshold else tree.above
    return tree


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P>a<b>b</b> \n c<BR>d</p>e", ["ab c d", "e"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy &nope;",
            ["<p> &amp; é😀 © &nope;"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<a title="1 > 0" href=x>a</a> 1 < 2 <3', ["a 1 < 2 <3"]),
        (
            'a<b hidden>b</b><i style="display: none">c</i><svg/><select>d</select>e',
            ["ae"],
        ),
        ('<pre>x <span class="comment"># y</span></pre>', ["x # y"]),
        ("</div>a</p><![odd]><?xml?>b<p class='cut off", ["a", "b"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed", ["a"]),
        ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", ["A�"]),
    ],
    ids=range(10),
)
def test_blocks_contain_visible_text(html, expected):
    assert texts(html) == expected


def test_blocks_record_word_counts_kind_and_zone():
    html = '<nav><a href="/">Go home</a></nav>Hi<article><h1>T</h1>'
    html += '<p>One <a href="/">two</a> 日本語で'
    assert cut_blocks(html) == [
        ("Go home", 2, 2, html_blocks.OTHER, html_blocks.FURNITURE),
        ("Hi", 1, 0, html_blocks.OTHER, html_blocks.OUTSIDE),
        ("T", 1, 0, html_blocks.TITLE, html_blocks.ARTICLE),
        ("One two 日本語で", 5, 1, html_blocks.PARAGRAPH, html_blocks.ARTICLE),
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<div>a<h3>3 Kommentare</h3>b<h4>c</h4>d</div>e", ["a", "e"]),
        (
            "a<h3>Comments (2)</h3>b<h3>c</h3>d<h3>Comments:</h3>e<h2>f</h2>",
            ["a", "c", "d", "f"],
        ),
        ("<article>a<h2>Comments</h2>b</article>", ["a", "Comments", "b"]),
        (
            "<h2>Comments in C</h2>a<p>3 comments<p>b",
            ["Comments in C", "a", "3 comments", "b"],
        ),
    ],
    ids=range(4),
)
def test_comment_section_ends_at_next_heading_or_end_of_parent(html, expected):
    assert [
        block.text for block in cut_blocks(html) if block.zone != html_blocks.FURNITURE
    ] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.from_regex(TAG_PATTERN, fullmatch=True) | st.sampled_from(["x", "y z", " "])
    )
)
def test_arbitrary_tag_nesting_preserves_text_and_order(parts):
    visible_text = "".join(part for part in parts if not part.startswith("<"))
    assert "".join(texts("".join(parts))).replace(" ", "") == visible_text.replace(
        " ", ""
    )


@pytest.mark.parametrize(
    "piece", ["<div class=post><b>x", "x</b>", "x<a b='", "x<", "x<i =  "]
)
def test_long_malformed_html_is_parsed_in_one_pass(piece):
    assert texts(piece * 50_000)[0].startswith("x")


def test_extracts_article_from_unseen_layouts(spark, tree):
    extracted_df = extract_text(
        make_df(spark, PAGES_SCHEMA, list(enumerate(LAYOUTS))), tree
    )
    expected = f"A title {FIRST} Yes. {SECOND}"
    assert rows_of(extracted_df, "page_id", "text") == [
        (n, expected) for n in range(len(LAYOUTS))
    ]


def test_held_out_predictions_are_accurate_and_match_tree_traversal(spark, tree):
    correct = []
    for page in extract_text(generate_labelled_pages(spark, seed=1), tree).collect():
        blocks = cut_blocks(page.html)
        predictions = [
            reference_tree_prediction(tree, blocks, i) for i in range(len(blocks))
        ]
        assert page.text == " ".join(
            block.text for block, is_main in zip(blocks, predictions) if is_main
        )
        correct += [
            is_main == (block.text in page.main_blocks)
            for block, is_main in zip(blocks, predictions)
        ]
    assert sum(correct) > 0.98 * len(correct)


def test_tree_learns_from_adjacent_block_features_alone(spark):
    pages = [
        (f'<p>a{n}<p><a href="/">b</a><p>c{n}<p>d{n}', [f"c{n}"]) for n in range(5)
    ]
    pages += [("<p>unlabelled", None)]
    labelled_df = spark.createDataFrame(pages, "html string, main_blocks array<string>")
    tree = fit_block_tree(labelled_df)
    assert (tree.feature, tree.up_to, tree.above) == (
        "previous_link_density",
        False,
        True,
    )
    assert fit_block_tree(labelled_df.limit(0)) is True


def test_handles_null_empty_long_and_duplicate_pages(spark, tree):
    long_html = "<article>" + "<p>many words here" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (4, long_html),
        *[(None, LAYOUTS[0])] * 2,
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)).selectExpr(
        "*", "0 text", "0 blocks"
    )
    extracted_rows = extract_text(pages_df, tree).collect()
    assert {row.page_id: row.text for row in extracted_rows} == {
        **dict.fromkeys([1, 2, 3], ""),
        4: " ".join(["many words here"] * 30_000),
        None: f"A title {FIRST} Yes. {SECOND}",
    }
    assert len(extracted_rows) == len(rows)
    assert_columns_preserved(extracted_rows)
    assert extract_text(make_df(spark, PAGES_SCHEMA, []), tree).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(queries.page_texts(spark, sample_dir)) == sorted(expected)
