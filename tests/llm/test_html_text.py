"""Tests for main text extraction from pages with and without semantic markup. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import hypothesis_settings, generate_text, read_sample_rows
from tests.support.compare import assert_same_rows
from tunelake.llm import queries
from tunelake.llm.html_text import composite_density, extract_main_text, main_text

A, B, C, D = (generate_text(seed, 60).replace("\n", " ") for seed in range(4))
NAV_LINKS = "".join(
    f'<li><a href="/{number}">Section {number}</a>' for number in range(8)
)
COOKIE_NOTICE = "We use cookies to improve your stay."

PAGES = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav><ul>{NAV_LINKS}</ul></nav><main><article><header><h1>Title</h1></header>"
        f"<p>{A}</p><aside>{C}</aside><div class='ad-slot'>{COOKIE_NOTICE}</div><h2>More</h2><p>Ok.</p><footer>By us</footer>"
        f"<section id=comments><article><p>{C}<p>{D}<p>{B}</article></section></article></main><form>{COOKIE_NOTICE}</form>",
        ["Title", A, "More", "Ok."],
    ),
    "unlabelled": (
        f"<div><ul>{NAV_LINKS}</ul></div><div>{COOKIE_NOTICE}</div><div><div><h1>Title</h1><p>{A}<p>Ok.<p>{B}</div>"
        f"<div><h3>Popular</h3><ul>{NAV_LINKS}</ul></div></div><div><div><a href=u>Kim</a><p>Nice one!</div></div>",
        ["Title", A, "Ok.", B],
    ),
    "table layout": (
        f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{A}<br><br>{B}<tr><td>{COOKIE_NOTICE}</table>",
        [A, B],
    ),
    "split by an advert": (
        f"<ul>{NAV_LINKS}</ul><div><h1>Title</h1><div class=text><p>{A}<p>{B}<p>{C}</div><div>Buy now!</div>"
        f"<div class=text><p>{D}</div></div>",
        ["Title", A, B, C, D],
    ),
    "mostly a list": (
        f"<div>{COOKIE_NOTICE * 3}</div><div><p>Steps:<ol>{'<li>Stir the soup again' * 30}</ol></div>",
        ["Steps:", *["Stir the soup again"] * 30],
    ),
    "wrapped in a form": (
        f"<form><div class=sidebar-layout><ul>{NAV_LINKS}</ul><div class=has-comments><h1>Title</h1><p>{A}</div></div>",
        ["Title", A],
    ),
    "shorter than its advert": (
        f"<div class=ad>{A}</div><article><p>Yes.</article><footer>{B}</footer>",
        ["Yes."],
    ),
    "shorter than its replies": (
        f"<main><article><h1>Title</h1><p>{A}</article><div><div><p>{B}</div><div><p>{C}</div><div><p>{D}</main>",
        ["Title", A],
    ),
    "links and hidden parts": (
        f"<div><p>{A} <a href=x>See this</a>.<ul>{NAV_LINKS}</ul><p hidden>{B}<p style='display: none'>{C}</div>",
        [f"{A} See this."],
    ),
    "references and raw text": (
        '<title>T</title><script>if (a<b) x="</p>"</script><style>p{}</style><!-- <p>old --><P title="a>b">'
        "R&amp;D\n  &lt;b&gt; caf&eacute; &#x1F3B5; un<b>break</b>able 1 < 2 &amp;amp;</P>",
        ["R&D <b> café 🎵 unbreakable 1 < 2 &amp;"],
    ),
    "misnested emphasis": (
        "<div><b><p>One</b> block<p>Another<b><br><p>Last",
        ["One block", "Another", "Last"],
    ),
    "no article": (f"<ul>{NAV_LINKS}</ul><footer>{A}</footer>", []),
    "no markup": (" just\ntext ", ["just text"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    page, expected_blocks = PAGES[name]
    assert main_text(page) == "\n".join(expected_blocks)


def test_tags_and_links_reduce_text_density():
    plain, tagged, linked, all_links = (
        composite_density(400, tags, link_chars, link_tags, 0.2)
        for tags, link_chars, link_tags in (
            (2, 0, 0),
            (20, 0, 0),
            (20, 200, 10),
            (20, 400, 20),
        )
    )
    assert plain > tagged > linked > all_links == 0


@pytest.mark.parametrize(
    "flood",
    ["<div>", "<b>", "</i>", "<a ", "<!--", '<p x="', "<![", "<li><ul>", "&#1", "1"],
)
def test_parses_repeated_malformed_markup_in_linear_time(flood):
    assert main_text(f"<article><p>{A}</p></article>&#{flood * 20_000}")


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;!-x",
                "<p>",
                "</p>",
                "<a href",
                "<td>",
                "<article>",
                "<script>",
                "&#",
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join([A] * 3000)
    rows = [
        (1, None, ""),
        (None, "", ""),
        (2, "<p>é🎵", "é🎵"),
        (2, "<p>é🎵", "é🎵"),
        (3, f"<p>{A}" * 3000, long_text),
    ]
    pages_df = spark.createDataFrame(
        [(*row[:2], "theirs") for row in rows], "page_id long, html string, text string"
    )
    result_df = extract_main_text(pages_df).select("page_id", "text", "n_chars")
    assert_same_rows(
        result_df, [(page_id, text, len(text)) for page_id, _, text in rows]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for row in read_sample_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
