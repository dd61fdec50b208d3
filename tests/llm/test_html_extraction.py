"""Test main-text extraction. All pages defined here, including the malformed ones, are synthetic."""

import html
import itertools
import random
import re

import pyarrow as pa
import pytest

from cardsieve.llm.html_extraction import (
    CutCosts,
    extract_main_text,
    fit_block_classifier,
    label_blocks,
)
from cardsieve.llm.min_cut import solve_min_cut
from cardsieve.llm.queries import query_main_texts
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    add_conflicting_columns,
    make_df,
    random_text,
    sample,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
A, B, C, CHAT = (random_text(seed, 40) + "." for seed in range(4))
LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}<p>Yes.<p>{B}"
ARTICLE_TEXT = f"Title {A} Yes. {B}"

CASES = {
    "semantic markup": (
        f"<header><h1>Site</h1><nav><ul>{LINKS_HTML}</ul></nav></header><div role=dialog>{CHAT}</div><main><article>{ARTICLE_HTML}"
        f"</article><section id=comments><article><p>{CHAT}<p>{CHAT}<p>{CHAT}</article></section></main>"
        f"<aside><p>{CHAT}</aside><form><p>{CHAT}</p><button>Send</button></form><footer>{CHAT}</footer>",
        ARTICLE_TEXT,
    ),
    "named boxes": (
        f'<body class="has-sidebar"><div id="topNav">{LINKS_HTML}</div><div class="with-sidebar"><div class="post">{ARTICLE_HTML}'
        f'</div><div class="sidebar"><p>{CHAT}</div></div><div class="cookie-notice">{CHAT}</div>',
        ARTICLE_TEXT,
    ),
    "nameless boxes": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div><div><a href=u>Ann</a><p>{CHAT}</div>"
        f"<div><a href=u>Bo</a><p>{CHAT}</div></div></div><div>All rights reserved</div>",
        ARTICLE_TEXT,
    ),
    "captions instead of names": (
        f"<article>{ARTICLE_HTML}<div><div>Advertisement</div>{CHAT}</div><h2 id=related-work>Work</h2><p>{C}"
        f"<section><h3>2 Comments</h3><p>{CHAT}<p>{CHAT}</section></article>",
        f"{ARTICLE_TEXT} Work {C}",
    ),
    "meaningless names and more comments than story": (
        f"<div class=c1><div class=c2>{ARTICLE_HTML}</div><div class=c3>{f'<div><b>Ann</b><p>{CHAT}</div>' * 9}</div>"
        f"<div class=c4><h3>About</h3><p>{C}</p><ul>{LINKS_HTML}</ul></div></div>",
        ARTICLE_TEXT,
    ),
    "a labelled note": (
        f"<article>{ARTICLE_HTML}<div><div>Note</div><p>{C}</div></article>",
        f"{ARTICLE_TEXT} Note {C}",
    ),
    "table layout": (
        f"<table><tr><td>{LINKS_HTML}<td>{A}<br><br>{B}<tr><td>Contact</table>",
        f"{A} {B}",
    ),
    "boxes as paragraphs": (
        f"<ul>{LINKS_HTML}</ul><div><div>{A} {C}</div><div>{B}</div></div>",
        f"{A} {C} {B}",
    ),
    "headline above the text": (
        f"<div><h1>Title</h1></div><div><p>{A}<p>Yes.<p>{B}</div><div>Imprint</div>",
        ARTICLE_TEXT,
    ),
    "page in a form": (
        f"<form><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
        ARTICLE_TEXT,
    ),
    "furniture inside the article": (
        f"<article><header><h1>Title</h1></header><p>{A}</p><div class='ad-slot'>{CHAT}</div><p>Yes.</p>"
        f"<ul>{LINKS_HTML}</ul><p hidden>{CHAT}</p><p>{B}</p><article>{CHAT}</article></article>"
        f"<article><h2>More</h2>{CHAT}</article>",
        ARTICLE_TEXT,
    ),
    "lists, quotes and tables": (
        f"<article><p>{A}<ul><li>one<li>two</ul><blockquote>Said</blockquote><table><tr><td>1<td>2</table></article>",
        f"{A} one two Said 1 2",
    ),
    "references and spaces": (
        "<article><p> caf&eacute;&#x20AC; &amp;lt;\n\t<b>bo</b>ld&nbsp;<!-- no -->end <script>'</p>'</script>",
        "café€ &lt; bold end",
    ),
    "broken markup": (
        f"</div><![bogus]><article><h1>Title</h2><p><b>{A}<p>Yes.</i></span><p>{B}",
        ARTICLE_TEXT,
    ),
    "plain text": (A, A),
    "only furniture": (
        f"<title>Site</title><nav>{LINKS_HTML}</nav><footer>{CHAT}</footer>",
        "",
    ),
    "very long": (
        "<article>" + f"<p>{A}<div class=ad>Buy</div>" * 5_000,
        " ".join([A] * 5_000),
    ),
    "very deep": ("<div>" * 5_000 + A, A),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = [(None, name, page) for name, (page, _) in CASES.items()]
    return extract_main_text(
        add_conflicting_columns(make_df(spark, pages * 2, PAGE_SCHEMA))
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_extracts_only_article_text(extracted, name):
    assert [row.text for row in extracted if row.url == name] == [CASES[name][1]] * 2


def test_preserves_extra_columns(extracted):
    assert_extra_columns_preserved(extracted)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in sample(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(query_main_texts(spark, sample_dir).collect()) == to_multiset(
        expected
    )


def test_trained_block_classifier_generalizes_to_sample_pages(spark, sample_dir):
    schema = pa.schema({"html": pa.string(), "text": pa.string()})
    train_examples = [
        case for name, case in CASES.items() if not name.startswith("very")
    ]
    costs = fit_block_classifier(make_df(spark, train_examples, schema))
    actual_df = extract_main_text(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), costs
    ).select("page_id", "text")
    assert to_multiset(actual_df.collect()) == to_multiset(
        query_main_texts(spark, sample_dir).select("page_id", "text").collect()
    )
    with pytest.raises(ValueError, match="both content and boilerplate"):
        fit_block_classifier(make_df(spark, [], schema))


def test_pairwise_costs_override_low_confidence_label(spark):
    pages_df = make_df(
        spark,
        [(1, "", f"<article><p>{A}<p><a href=x>The report</a><p>{B}</article>")],
        PAGE_SCHEMA,
    )
    for costs, link_is_content in [
        (CutCosts(), True),
        (CutCosts(adjacency=0, siblings=0), False),
    ]:
        assert label_blocks(pages_df, costs).first().blocks == [
            (A, True),
            ("The report", link_is_content),
            (B, True),
        ]


def test_min_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        unary_scores = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(10)]

        def compute_cost(labels):
            unary_cost = sum(
                abs(score)
                for score, label in zip(unary_scores, labels)
                if (score > 0) != label
            )
            return unary_cost + sum(
                weight for a, b, weight in edges if labels[a] != labels[b]
            ), sum(labels)

        assert tuple(solve_min_cut(unary_scores, edges)) == min(
            itertools.product([False, True], repeat=7), key=compute_cost
        )
