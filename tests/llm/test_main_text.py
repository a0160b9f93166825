from itertools import product
from random import Random

import numpy as np
import pytest

from stallwatch.llm.dom import DomForest
from stallwatch.llm.main_text import edge_marginals, fit, with_main_text
from stallwatch.operators.frames import create_local_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import add_conflicting_columns, generate_text

PAGE_SCHEMA = "html string, main_text string"


def page(rng: Random) -> tuple[str, str]:
    """Return the HTML and article text of a synthetic page that uses semantic tags or divs with class names."""

    def make_text():
        return generate_text(rng, rng.choice([1, 8, 40])) + f" {rng.getrandbits(30)}."

    use_semantic_tags = rng.random() < 0.5

    def render_section(tag, css_class, inner_html):
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if use_semantic_tags
            else f'<div class="{css_class}">{inner_html}</div>'
        )

    title, *paragraphs = blocks = [make_text() for _ in range(rng.randint(2, 7))]
    body = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
    body.insert(
        rng.randint(0, len(body)),
        f'<div class="advert">{make_text()}</div>' * rng.randint(0, 1),
    )
    comments = "".join(
        f"<div><b>{generate_text(rng, 2)}</b><p>{make_text()}</div>"
        for _ in range(rng.randint(0, 9))
    )
    sections = [
        render_section(
            "nav",
            "menu",
            "".join(f"<li><a href=/>{generate_text(rng, 2)}</a>" for _ in range(4)),
        ),
        render_section("article", "post", f"<h1>{title}</h1>{''.join(body)}"),
        f'<div id="comments">{comments}</div><form><p>{make_text()}<input></form>',
        render_section("aside", "sidebar", f"<p>{make_text()}</p>"),
        render_section("footer", "footer", make_text()),
    ]
    return f"<html><title>{title}</title><body>{''.join(sections)}", "\n\n".join(blocks)


@pytest.fixture(scope="module")
def weights(spark):
    rng = Random(1)
    return fit(
        create_local_df(
            spark,
            [*(page(rng) for _ in range(80)), (None, "x"), ("<p>x", None)],
            PAGE_SCHEMA,
        )
    )


def test_edge_marginals_match_brute_force():
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(1).normal(size=(7, 3, 3)) * 2
    expected = np.zeros_like(potentials)
    for states in map(np.array, product(range(3), repeat=7)):
        edges = np.arange(7), np.where(depth, states[parent], 0), states
        expected[edges] += np.exp(potentials[edges].sum())
    assert np.allclose(
        edge_marginals(parent, depth, potentials), expected / expected[0].sum()
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a &amp;\n\t b&nbsp;&#x263A;&lt;i&gt;<BR>c<p>un<b>broken</b> 1 < 2",
            ["a & b ☺<i> c", "unbroken 1 < 2"],
        ),
        (
            '<script>a("</p>")</script><style>b</style><!-- <p>c --><p title="x>y">d</p></div></p>e',
            ["d", "e"],
        ),
        (
            "<div>a<ul><li>b<li>c<ol><li>d</ol></ul>e</div><table><tr><td>f<td>g<tr><td>h",
            list("abcdefgh"),
        ),
        (
            "<p hidden>a</p><span style='display: none'><span>b</span>c</span>d<button>e</button><svg/>f",
            ["df"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        ("a&#" + "9" * 5000 + ";<a href='cut off", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["references", "not text", "implied ends", "hidden", "open script", "cut off"],
)
def test_parsed_text_matches_browser_rendering(html, texts):
    assert DomForest([html, html]).texts == texts * 2


def test_extracts_main_text_from_unseen_pages(spark, weights):
    rng = Random(2)
    extracted_df = with_main_text(
        create_local_df(spark, [page(rng) for _ in range(200)], PAGE_SCHEMA), weights
    )
    assert extracted_df.filter("text = main_text").count() >= 196


def test_handles_edge_case_pages(spark, weights):
    paragraphs = [f"Paragraph {i} goes on for a while." for i in range(20_000)]
    rows = [(None, ""), ("", ""), ("<div></div>", ""), page(Random(3)), page(Random(3))]
    rows.append(
        (
            "<article><h1>"
            + "</h1><p>".join(paragraphs[:2])
            + "<p>"
            + "<p>".join(paragraphs[2:]),
            "\n\n".join(paragraphs),
        )
    )
    rows.append(("<nav>" + "<div>" * 20_000 + "<a href=/>deep</a>", ""))
    assert_rows_equal(
        with_main_text(
            add_conflicting_columns(create_local_df(spark, rows, PAGE_SCHEMA)), weights
        ).select("html", "text"),
        rows,
    )


def test_handles_empty_tables(spark, weights):
    empty_df = create_local_df(spark, [], PAGE_SCHEMA)
    assert with_main_text(empty_df, weights).isEmpty()
    assert (
        with_main_text(
            create_local_df(spark, [page(Random(4))], PAGE_SCHEMA), fit(empty_df)
        )
        .first()
        .text
        == ""
    )
