"""Test HTML parsing, tree CRF inference, and main text extraction on held-out synthetic pages."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm.main_text import ContentModel, extract_main_text, train_content_model
from fundtally.llm.page_trees import parse_page
from fundtally.llm.queries import page_main_texts
from fundtally.llm.tree_crf import Forest, TreeCrf
from tests.llm.corpus import to_multiset, generate_text, table

PAGES = "page_id bigint, url string, html string"
LABELLED = "html string, main_text string"


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and expected main text.

    Comments and adverts use the same kind of text as the article, so only their ancestor nodes distinguish them.
    """
    rng = Random(seed)

    def generate_paragraphs():
        texts = [
            generate_text(rng, rng.choice([4, 15, 60]))
            for _ in range(rng.randint(1, 4))
        ]
        return texts, "".join(f"<p>{text}</p>" for text in texts)

    title, (paragraphs, body) = generate_text(rng, 5), generate_paragraphs()
    wrapper = rng.choice(["<article>{}</article>", '<div class="post">{}</div>'])
    comments, advert = (
        f'<div id="{name}"><div>{generate_paragraphs()[1]}</div></div>'
        for name in ("comments", "ad")
    )
    parts = [
        wrapper.format(f"<h1>{title}</h1><div>{body}</div>{comments * (seed % 2)}"),
        advert,
        comments,
    ]
    menu = f'<nav><a href="/">{generate_text(rng, 2)}</a></nav>'
    return (
        f"<body>{menu}{''.join(rng.sample(parts, 3))}<footer>{generate_text(rng, 9)}",
        "\n".join([title, *paragraphs]),
    )


@pytest.fixture(scope="module")
def model(spark) -> ContentModel:
    return train_content_model(
        table(
            spark, [*map(made_up_page, range(80)), (None, "a"), ("a", None)], LABELLED
        )
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>e &amp;lt; &#233;&nbsp;&copy</div>",
            [("p", "ab c d"), ("p", "e &lt; é ©")],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>y -->z",
            [("#page", "z")],
        ),
        (
            "<head><meta><body><ul><li>a<li>b</ul>c",
            [("li", "a"), ("li", "b"), ("body", "c")],
        ),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<button>d</p>",
            [("p", "c")],
        ),
        ("<h1>e</h2>f", [("h1", "e"), ("#page", "f")]),
        ("<![odd]>1 < 2<svg><path/><text>x</text></svg>", [("#page", "1 < 2")]),
    ],
)
def test_parses_malformed_html(html, blocks):
    nodes, _ = parse_page(html)
    assert [
        (nodes[node.parent].tag, node.text) for node in nodes if node.text
    ] == blocks


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <td> <tr> <a href> <svg> <![ <!-- > &# x y".split(
                " "
            )
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes, features = parse_page(" ".join(fragments))
    assert len(features) == len(nodes)
    assert all(
        node.parent < i < node.stop <= nodes[node.parent].stop
        for i, node in enumerate(nodes)
        if i
    )


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    kinds = rng.integers(0, 2, 7)
    crf = TreeCrf(rng.normal(size=(7, 3)), rng.normal(size=(2, 3, 3)))
    expected = np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_scores = crf.transitions[kinds, states[parents], states][depths > 0]
        expected[range(7), states] += np.exp(
            crf.weights[range(7), states].sum() + edge_scores.sum()
        )
    marginals, _, log_partition = crf.infer(
        Forest(parents, depths, kinds, np.arange(7), np.ones(7, int))
    )
    assert np.allclose(marginals * np.exp(log_partition), expected)


def test_extracts_main_text_from_held_out_pages_and_edge_cases(spark, model):
    held_out = enumerate(map(made_up_page, range(100, 160)), 100)
    cases = [
        (page_id, "url", html, text.replace("\n", " "))
        for page_id, (html, text) in held_out
    ]
    long_text = generate_text(Random(1), 250_000)
    cases += [
        cases[0],
        (None, None, *cases[1][2:]),
        (1, None, None, ""),
        (2, "", "", ""),
        (3, "", "<div>" * 5000, ""),
    ]
    cases.append(
        (
            4,
            "",
            f"<body><article><h1>Long</h1><div><p>{long_text}</div></article><footer>Not this",
            f"Long {long_text}",
        )
    )
    result = extract_main_text(table(spark, [case[:3] for case in cases], PAGES), model)
    assert to_multiset(result) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(table(spark, [], PAGES), model).isEmpty()


def test_deep_nesting_does_not_hit_recursion_limit(model):
    [[(text, probability)]] = model.blocks([b"<div>" * 5000 + b"deep"])
    assert text == "deep" and 0 <= probability <= 1


def test_model_with_empty_training_set_extracts_no_text(spark):
    result = page_main_texts(
        table(spark, [(1, "url", "<p>text")], PAGES), table(spark, [], LABELLED)
    )
    assert result.collect() == [(1, "url", "", 0)]
