"""Tests for main-text extraction: parsing, decoding, and accuracy on held-out layouts."""

from __future__ import annotations

import re
from html import unescape
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors

from flowgauge.llm.corpus import read_table
from flowgauge.llm.pages.dom import parse
from flowgauge.llm.pages.extraction import (
    CUT_COST,
    REGION_COST,
    decode,
    extract_main_text,
)
from flowgauge.llm.pages.features import Forest, build_node_features
from flowgauge.llm.pages.layouts import generate_labelled_page
from flowgauge.llm.pages.model import TrainingConfig, train
from flowgauge.operators.frames import create_local_df
from tests.llm.support import generate_text
from tests.support import get_physical_plan, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string, text string"

# Hand-written templates. {title}, {body} and {sections} are the article; the rest is boilerplate.
HELD_OUT_LAYOUTS = [
    """<header><p>{text}</p><nav>{links}</nav></header><main><article><h1>{title}</h1>{body}
    </article><section id="comments"><h2>Comments</h2><p>{text}</p><p>{text}</p></section></main>
    <aside><p>{text}</p></aside><footer>{text}</footer>""",
    """<div id="cookie-bar">{text} <a href="/ok">OK</a></div><div class="topnav">{links}</div>
    <div class="wrapper"><div class="post"><h1>{title}</h1>{body}<div class="share-buttons">{links}
    </div></div><div class="sidebar"><p>{text}</p>{links}</div></div><div id="foot">{text}</div>""",
    """<table><tr><td colspan=2>{links}<tr><td class="menu">{links}<td><h1>{title}</h1>{body}
    <tr><td class="copyright">{text}</table>""",
    """<div class="c1">{links}</div><div class="c2"><div class="c3"><h1>{title}</h1>{body}</div>
    <div class="c4"><h3>More</h3>{links}</div></div><div class="c5">{links}</div>""",
    """<div class="layout has-sidebar"><article><header><h1>{title}</h1></header>
    <div class="adSlot">{text}</div><div class="entry-content">{body}</div><form><p>{text}</p>
    <input></form><div class="comments"><div class="comment"><p>{text}</p><p>{text}</p></div>
    <div class="comment"><p>{text}</p></div></div></article><aside>{text}</aside></div>""",
    """<form id="page"><div role="banner"><h1>Site</h1></div><div role="main"><h2>{title}</h2>{body}
    </div><div role="contentinfo"><p>{text}</p></div><input type="hidden"></form>""",
    """<nav>{links}</nav><h1>{title}</h1>{body}<footer><p>{text}</p></footer>""",
    """<div class="k9">{links}</div><div class="q2"><p>{text}</p><a href="/y">Yes</a></div><div
    class="z1"><div class="m4"><h1>{title}</h1>{body}</div><div class="u7"><h3>3 replies</h3><div>
    <b>Kim</b><p>{text}</p></div><div><b>Sam</b><p>{text}</p></div></div></div><div>{text}</div>""",
    "<h1>{title}</h1>{body}",
    """<nav>{links}</nav><main><h1>{title}</h1><div class="ad">{text}</div>{sections}</main>
    <aside><article><h2>Also</h2><p>{text}</p></article><article>{text}</article></aside>""",
    """<div class="header"><h1>Site</h1>{links}</div><div class="sidebar"><p>{text} {text}<p>{text}
    {text}<p>{text} {text}<p>{text} {text}</div><div class="post"><h2>{title}</h2>{body}</div>""",
]


class BoilerplateGenerator(Random):
    def __format__(self, spec):
        return generate_text(self.getrandbits(30), self.randint(5, 40)) + "."


def make_held_out_page(layout: str, seed: int) -> tuple[str, str]:
    rng = BoilerplateGenerator(seed)
    sizes = [rng.choice([3, 20, 40, 90]) for _ in range(rng.randint(2, 9))]
    blocks = [generate_text(n, size) + "." for n, size in enumerate(sizes, seed)]
    links = "".join(
        f'<a href="/{n}">{generate_text(n, 2)}</a> ' for n in range(rng.randint(2, 8))
    )
    body = "".join(f"<p>{block}</p>" for block in blocks)
    title = generate_text(-seed, 5)
    sections = "".join(f"<section><p>{block}</p></section>" for block in blocks)
    html = layout.format(
        title=title, body=body, sections=sections, links=links, text=rng
    )
    return html, "\n".join([title, *blocks])


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("pages") / "model")


@pytest.fixture(scope="module")
def classifier(spark, samples, model_folder):
    return train(read_table(spark, str(samples / "sf0.001"), "pages"), model_folder)


def extract_texts(spark, classifier, htmls):
    pages_df = create_local_df(
        spark, [(n, None, html, "extra") for n, html in enumerate(htmls)], PAGES_SCHEMA
    )
    return [text for _, _, text, _ in rows_of(extract_main_text(pages_df, classifier))]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;lt; <b>b</b>c\n\t&#233;&nbsp;</p>", ["a &lt; bc é"]),
        ("<p><b>a<br><p>b<div>c</div>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<div hidden><div>x</div>y</div>a<p style='display: none'>z</p><button>b</button>",
            ["a"],
        ),
        ("<div><span hidden>x</div>a</i></table><![bogus]>b < c", ["ab < c"]),
        ("<p hidden>x<p>a<ul><li hidden>y<li>b</ul>", ["a", "b"]),
    ],
)
def test_parse_extracts_visible_text_blocks(html, blocks):
    assert [text for _, text in parse(html).blocks] == blocks


def test_parse_closes_elements_with_omitted_end_tags():
    nodes = parse("<ul><li>a<li><p>b<ul><li>c</ul><li>d</ul><p>e<p>f").nodes
    assert [node.parent for node in nodes] == [-1, 0, 1, 1, 3, 3, 5, 1, 0, 0]


@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-4, 4)), min_size=1, max_size=8)
)
def test_decode_finds_optimal_labels_without_nested_regions(nodes):
    parents = [-1, *(parent % n for n, (parent, _) in enumerate(nodes[1:], 1))]
    log_odds = [value for _, value in nodes]

    def get_path_to_root(node):
        return [node, *get_path_to_root(parents[node])] if node >= 0 else []

    def score_labels(labels):
        region_roots = {
            n
            for n, parent in enumerate(parents)
            if labels[n] and not (n and labels[parent])
        }
        if any(
            len(region_roots.intersection(get_path_to_root(n))) > 1
            for n in region_roots
        ):
            return -np.inf
        n_cuts = sum(
            labels[parent] and not labels[n] for n, parent in enumerate(parents) if n
        )
        return (
            np.dot(labels, log_odds)
            - REGION_COST * len(region_roots)
            - CUT_COST * n_cuts
        )

    assert score_labels(decode(parents, log_odds)) == max(
        map(score_labels, product([0, 1], repeat=len(nodes)))
    )


def test_array_classifier_matches_saved_model_predictions(classifier, model_folder):
    features = build_node_features(Forest([parse(generate_labelled_page(-1))]))
    model = GBTClassificationModel.load(model_folder)
    probabilities = [
        model.predictProbability(Vectors.dense(row.tolist()))[1] for row in features
    ]
    assert 1 / (1 + np.exp(-classifier.log_odds(features))) == pytest.approx(
        probabilities
    )


@pytest.mark.parametrize("layout", range(len(HELD_OUT_LAYOUTS)))
def test_held_out_exact_match_rate_is_at_least_90_percent(spark, classifier, layout):
    htmls, articles = zip(
        *(make_held_out_page(HELD_OUT_LAYOUTS[layout], seed) for seed in range(1, 51))
    )
    texts = extract_texts(spark, classifier, htmls)
    assert sum(text == article for text, article in zip(texts, articles)) >= 45


def test_extracts_articles_from_unseen_sample_pages_without_shuffle(
    spark, samples, classifier
):
    pages_df = read_table(spark, str(samples / "sf0.1"), "pages")
    expected = []
    for page_id, url, html in rows_of(pages_df.select("page_id", "url", "html")):
        article = re.split("</?article>", html)[1]
        blocks = (
            " ".join(unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = extract_main_text(pages_df, classifier)
    assert rows_of(result_df) == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_null_empty_long_and_deeply_nested_pages(spark, classifier):
    blocks = [generate_text(n, 30) for n in range(5000)]
    long_html = "<article><p>" + "<p>".join(blocks)
    nested_html = "<div>" * 5000 + f"<article><h1>Title</h1><p>{blocks[0]}"
    htmls = [
        None,
        "",
        '<nav><a href="/">Home</a></nav>',
        blocks[0],
        long_html,
        nested_html,
    ]
    expected = ["", "", "", blocks[0], "\n".join(blocks), f"Title\n{blocks[0]}"]
    assert extract_texts(spark, classifier, htmls) == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, classifier, tmp_path):
    html, article = make_held_out_page(HELD_OUT_LAYOUTS[0], 1)
    for n_rows in (2, 0):
        pages_df = create_local_df(
            spark, [(None, None, html, "extra")] * n_rows, PAGES_SCHEMA
        )
        train(
            pages_df,
            str(tmp_path / str(n_rows)),
            TrainingConfig(layout_pages=20, trees=1),
        )
        result_df = extract_main_text(pages_df, classifier)
        assert rows_of(result_df) == [(None, None, article, len(article))] * n_rows
