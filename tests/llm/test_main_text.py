"""Tests for main text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import html
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.chain_crf import LinearChainCRF, forward_backward
from tallyhouse.llm.main_text import extract_main_text, train_extractor
from tallyhouse.llm.page_blocks import parse_page
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import generate_prose, create_df

PAGE_SCHEMA = "page_id long, html string, wanted string"
LAYOUTS = {
    "semantic": """<header><p>{noise}</p><nav>{links}</nav></header><main><article>
        <header><h1>{title}</h1></header>{first}<aside><p>{long}</p></aside>{second}
        <section id="comments"><article><p>{long}</p></article></section></article></main>
        <form><label>{noise}</label></form><footer>{noise}</footer>""",
    "named": """<div id="topMenu">{links}</div><div class="cookie-notice"><p>{long}</p></div>
        <div class="wrap has-sidebar"><div class="post-content"><h1>{title}</h1>{first}
        <div class="ad-slot">{noise}</div>{second}</div>
        <div class="sidebar"><p>{long}</p></div></div>
        <div class="comment"><div class="content"><p>{long}</p></div></div>""",
    "anonymous": """<div>{links}</div><div><h1>{title}</h1>{first}{second}
        <div><h3>2 Comments</h3><p>{long}</p></div></div>
        <div><h3>{title}</h3>{links}</div><div>&copy; {noise}</div>""",
    "wrapped": """<form><div class="sidebar-right"><nav>{links}</nav><h1>{title}</h1>
        <div class="entry">{first}{second}</div><article><p>{noise}</p></article></div></form>""",
    "tabular": """<table><tr><td>{links}<td><h1>{title}</h1>{first}{second}<tr><td>&copy; {noise}
        </table>""",
}


def generate_pages(layout: str, num_pages: int, seed: int = 0) -> list[tuple]:
    rng, pages = random.Random(seed), []
    for page_id in range(num_pages):
        title = generate_prose(rng, 5)
        body = [generate_prose(rng, rng.choice([3, 30, 80])) for _ in range(6)]
        first, second = (
            "".join(f"<p>{text}</p>" for text in half) for half in (body[:3], body[3:])
        )
        links = "<ul>" + f'<li><a href="/">{generate_prose(rng, 2)}</a>' * 4 + "</ul>"
        boilerplate = {
            "links": links,
            "noise": generate_prose(rng, 8),
            "long": generate_prose(rng, 60),
        }
        page = layout.format(title=title, first=first, second=second, **boilerplate)
        pages.append(
            (page_id, f"<html><title>x</title><body>{page}", " ".join([title, *body]))
        )
    return pages


def exact_match_rate(result_df) -> float:
    return np.mean([row.text == row.wanted for row in result_df.collect()])


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>e &amp;amp; &#x1F600;&am",
            ["ab c d", "e &amp; 😀&am"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- c -->a<div>b</div>c',
            ["a", "b", "c"],
        ),
        ("</div></p>a <![odd]> < b<span hidden>c</span><button>d</button>", ["a < b"]),
        ("<div><b>" * 20_000 + "deep", ["deep"]),
        (f"<p>&#{'9' * 5000}; cut <a href='/x", ["\N{REPLACEMENT CHARACTER} cut"]),
        (
            "<p>a</br>b<button>c<br></button>d<noframes>e</noframes><datalist>f",
            ["a bd"],
        ),
    ],
    ids=["inline", "unseen", "broken", "deep", "cut", "breaks"],
)
def test_parse_page_decodes_leaf_blocks_and_handles_malformed_html(page, blocks):
    assert [block.text for block in parse_page(page)[1]] == blocks


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    for length in (1, 2, 6, 6, 6):
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        label_seqs = np.array(list(product((0, 1), repeat=length)))
        weights = np.exp(
            [
                scores @ seq + sum(transitions[pair] for pair in pairwise(seq))
                for seq in label_seqs
            ]
        )
        model = LinearChainCRF(
            {str(n): score for n, score in enumerate(scores)}, transitions.tolist()
        )
        assert model.decode([[str(n)] for n in range(length)]) == list(
            label_seqs[weights.argmax()]
        )

        padded_scores = np.zeros((7, 1, 2))
        padded_scores[:length, 0, 1] = scores
        log_partition, marginals, transition_counts = forward_backward(
            padded_scores, transitions, np.arange(7)[:, None] < length
        )
        assert log_partition == pytest.approx(np.log(weights.sum()))
        assert marginals[:length, 0] == pytest.approx(
            weights @ label_seqs / weights.sum()
        )
        positive_pair_counts = (label_seqs[:, 1:] * label_seqs[:, :-1]).sum(axis=1)
        assert transition_counts[1, 1] == pytest.approx(
            weights @ positive_pair_counts / weights.sum()
        )


@pytest.fixture(scope="module")
def model(spark):
    training_pages = generate_pages(LAYOUTS["semantic"], 30) + generate_pages(
        LAYOUTS["named"], 30
    )
    return train_extractor(create_df(spark, PAGE_SCHEMA, training_pages))


def test_removes_embedded_widgets_and_keeps_article_content(spark, model):
    expected_by_snippet = {
        '<span class="advert">Buy now</span>': "",
        '<a class="sponsored" href="/x">Buy <b>now</b></a>': "",
        "<cookie-banner><p>We bake.</p></cookie-banner>": "",
        '<div aria-label="Advertisement">Buy now</div>': "",
        '<div style="DISPLAY : none">Unseen</div>': "",
        "<search>Find more</search>": "",
        '<h2 class="section-header">Part two</h2>': "Part two",
        '<table><tr class="header"><th>Year<th>Sum<tr><td>1<td>2</table>': "Year Sum 1 2",
        '<section aria-label="How to search"><p>Look twice.</p></section>': "Look twice.",
        '<div>It is a <a class="sponsored" href="/x">good</a> pan.</div>': "It is a good pan.",
        '<div><span class="comment"># add</span> x + y</div>': "# add x + y",
    }
    body = generate_prose(random.Random(2), 40)
    pages = []
    for page_id, (snippet, text) in enumerate(expected_by_snippet.items()):
        page = f"<article><h1>Title</h1><p>{body}</p>{snippet}<p>{body}</p></article>"
        pages.append((page_id, page, " ".join(f"Title {body} {text} {body}".split())))
    rows = extract_main_text(create_df(spark, PAGE_SCHEMA, pages), model).collect()
    assert [
        list(expected_by_snippet)[row.page_id] for row in rows if row.text != row.wanted
    ] == []


def test_weakly_supervised_crf_generalises_to_pages_without_semantic_markup(
    spark, model
):
    for name, layout in LAYOUTS.items():
        holdout_df = create_df(spark, PAGE_SCHEMA, generate_pages(layout, 40, seed=1))
        assert exact_match_rate(extract_main_text(holdout_df, model)) >= 0.95, name


def test_supervised_training_handles_misleading_layout(spark):
    layout = '<div><h1 class="k">{title}</h1><div class="k">{first}{second}<p class="q">{long}</div>'
    holdout_df = create_df(spark, PAGE_SCHEMA, generate_pages(layout, 30, seed=1))
    model = train_extractor(
        create_df(spark, PAGE_SCHEMA, generate_pages(layout, 60)),
        main_text_col="wanted",
    )
    assert exact_match_rate(extract_main_text(holdout_df)) < 0.5
    assert exact_match_rate(extract_main_text(holdout_df, model)) >= 0.95


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    result_df = queries.page_main_text(spark, folder).join(
        read_table(spark, folder, "pages"), "page_id"
    )
    for row in result_df.collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
