import html
import re

import pandas as pd
import pytest

from tests.llm.corpora import collect_sorted_by_id, generate_text
from tillcast.llm.extraction import (
    Split,
    extract_main_text,
    fit_block_tree,
    grow_tree,
    load_labelled_pages,
)
from tillcast.llm.html_blocks import parse_blocks
from tillcast.sources.tables import create_local_dataframe

FIRST = generate_text(1, 45)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 40)
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
BODY = f"<h1>A title</h1><p>{FIRST}<p>Short one.<h2>More</h2><p>{SECOND}</p>"

# Synthetic layouts that are not in the decision tree's training data. Each wraps the same article.
LAYOUTS = {
    "semantic": f"<header>{OTHER}</header><nav>{MENU}</nav><article>{BODY}</article><aside>{OTHER}</aside>",
    "comments inside": f"<main><article>{BODY}<div class=commentList><article>{OTHER}</article></div></article></main>",
    "named divs": f"<div id=top>{MENU}</div><div class=post-body>{BODY}</div><div class=x>{OTHER}</div>",
    "named furniture": f"<div class=cookie-bar>{OTHER}</div><div>{BODY}</div><div id=footer>{OTHER}</div>",
    "no names": f"<div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>© Nobody</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td><a href=/>{OTHER}</a></table>",
    "wrapped in a form": f"<form><div class=has-sidebar><main>{BODY}</main><div class=sidebar>Hi</div></div></form>",
    "bare form": f"<form>{MENU}{BODY}</form>",
    "tagged": f"<div class='tag-social has-comments'>{BODY}</div><div id=comments>{OTHER} {OTHER} {OTHER}</div>",
    "linked title": f"{MENU}<article>{BODY.replace('A title', '<a href=/self>A title</a>')}</article>",
    "menu left open": f"<nav>{MENU}<article>{BODY}",
    "hidden parts": f"<article>{BODY}<p hidden>{OTHER}</p><noscript>{OTHER}</noscript><form>{OTHER}</form></article>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(load_labelled_pages(spark))


def extract_texts(spark, tree, pages):
    pages_df = create_local_dataframe(
        spark, enumerate(pages), "page_id long, html string"
    )
    return [row.text for row in collect_sorted_by_id(extract_main_text(pages_df, tree))]


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a<b>b</b> \n c&nbsp;&amp;&#233;&#x41;&lt;i&gt;</p>d",
            ["ab c &éA<i>", "d"],
        ),
        (
            "<title>t</title><script>'</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<P TITLE='a>b'>x<script>1</script>y</div></span><p><b>z<br><p>w",
            ["xy", "z", "w"],
        ),
        (
            "a<![if !IE]>b<![weird]>c<svg><text>no</text><path/></svg>d<div style='display: none'><p>no</div>",
            ["abcd"],
        ),
        ("1 < 2 <", ["1 < 2 <"]),
    ],
)
def test_parse_blocks_handles_edge_case_markup(page, texts):
    assert [block["text"] for block in parse_blocks(page)] == texts


def test_word_counts_and_link_densities():
    blocks = parse_blocks(
        "<p>ab <a href=x>cd ef</a> gh<p><a href=y>open<p><a name=z>plain</a>"
    )
    assert [(block["words"], block["link_density"]) for block in blocks] == [
        (4, 0.5),
        (1, 1),
        (1, 0),
    ]


def test_tree_selects_split_with_lowest_impurity():
    features = pd.DataFrame(
        {"noise": [0, 1, 0, 1, 0, 1], "words": [1, 2, 4, 10, 20, 30]}
    )
    assert grow_tree(features, features["words"] > 5, depth=3, leaf_rows=1) == Split(
        "words", 7, False, True
    )
    assert (
        grow_tree(features[:0], features["words"][:0] > 5, depth=3, leaf_rows=1)
        is False
    )


def test_extracts_only_article_text_from_unseen_layouts(spark, tree):
    article = "\n\n".join(["A title", FIRST, "Short one.", "More", SECOND])
    assert dict(
        zip(LAYOUTS, extract_texts(spark, tree, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, article)


def test_short_block_classification_depends_on_adjacent_blocks(spark, tree):
    pages = [f"<p>{FIRST}<p>Just so.<p>{SECOND}", f"{MENU}<p>Just so.</p>{MENU}"]
    assert ["Just so." in text for text in extract_texts(spark, tree, pages)] == [
        True,
        False,
    ]


def test_handles_empty_deeply_nested_and_long_pages(spark, tree):
    paragraphs = [f"Paragraph {n}" for n in range(30_000)]
    pages = [
        None,
        "",
        MENU,
        "<div><b>" * 20_000 + FIRST + "</i>" * 20_000,
        "<article><p>" + "<p>".join(paragraphs),
    ]
    assert extract_texts(spark, tree, pages) == [
        "",
        "",
        "",
        FIRST,
        "\n\n".join(paragraphs),
    ]
