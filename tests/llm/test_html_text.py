"""Tests for HTML main-text extraction. All pages here, including their comments and notices, are synthetic."""

import html
import random
import re

import numpy as np

from riskloom.llm import queries
from riskloom.llm.html_text import compute_content_threshold, extract_main_text
from riskloom.runtime import create_small_dataframe
from tests.llm import corpus

BLOCKS = [
    "A title",
    corpus.prose(1, 70),
    "Yes.",
    corpus.prose(2, 90),
    corpus.prose(3, 40),
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6))
    + "</ul>"
)
COMMENT_HTML = f"<p>{corpus.prose(4, 300)}</p>"
COMMENT_THREAD = "".join(
    f"<div><div><b>Reader {i}</b> on <i>1 May</i></div>{COMMENT_HTML}</div>"
    for i in range(3)
)
TEASERS = "".join(
    f'<div class="box{i}"><p>{corpus.prose(i, 90)}</p></div>' for i in range(5, 9)
)


def run_extraction(spark, pages):
    pages_df = create_small_dataframe(
        spark, enumerate(pages), "page_id int, html string"
    ).selectExpr("*", "'clash' AS text")
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


def test_query_extracts_article_from_every_sample_page(spark, sample_folder):
    expected = set()
    for page in corpus.read(sample_folder, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        expected.add((page["page_id"], page["url"], text, len(text)))
    assert (
        set(map(tuple, queries.page_texts(spark, sample_folder).collect())) == expected
    )


def test_extracts_same_article_across_layouts(spark):
    first_part, second_part = ARTICLE.split("<p>Yes.</p>")
    pages = [
        ARTICLE,
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{ARTICLE}</main><aside>{COMMENT_HTML}</aside>",
        f'<div id="cookieNotice">{COMMENT_HTML}</div><div>{ARTICLE}</div><div class="user-comments">{COMMENT_HTML}</div>',
        f'<article>{first_part}<div class="ad">Buy now</div><p>Yes.</p>{second_part}<form><p>Write to us</form></article>',
        f'<main><article>{ARTICLE}</article><section id="comments"><article>{COMMENT_HTML}</article></section></main>',
        f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}<p>Made by us, all rights reserved</div>",
        f"<body>{LINKS}{ARTICLE}{LINKS}<div><span><b>Imprint</b></span></div>",
        f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>Weather: fine</table>",
        f'<form><div class="page has-sidebar"><div>{ARTICLE}</div><div class="sidebar">Weather</div></div></form>',
        f"<title>x</title><style>p{{}}</style><script>s='</p>'</script><div hidden>{COMMENT_HTML}</div><!-- x -->{ARTICLE}",
        f'<div class="part">{first_part}</div><div class="ad">Buy now</div><div class="part"><p>Yes.</p>{second_part}</div>',
        f"<div><div>{ARTICLE}</div><section><h3>What readers say</h3>{COMMENT_THREAD}</section></div>",
        f"<main><div>{ARTICLE}</div>{TEASERS}</main>",
        ARTICLE.replace("</h1>", "</h1><div>").replace("</p>", ""),
        f'<a name="top">{ARTICLE}',
        f'<article class="post category-social tag-cookies">{ARTICLE.replace("h1", "h2")}</article>',
        f'<div class="post">{ARTICLE.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>")}</div>',
        f'<body class="single-post"><header><h1>Site</h1></header>{ARTICLE}',
        f'<main><header class="site-header"><h1>Site</h1></header>{ARTICLE}</main>',
    ]
    assert run_extraction(spark, pages) == ["\n".join(BLOCKS)] * len(pages)


def test_merges_sections_with_different_classes_and_excludes_teasers(spark):
    intro, body, end = (
        corpus.prose(seed, 100)[:size].strip()
        for seed, size in enumerate((400, 300, 300))
    )
    sections = (
        f"<section class=intro><h1>A title</h1>{intro}</section>"
        f"<section class=body>{body}</section><section class=end>{end}</section>"
    )
    teaser = f"<div><h3><a href=/next>Another story</a></h3><p>{corpus.prose(9, 30)}</p></div>"
    pages = [
        f"<main>{sections}</main>",
        f"<main>{sections}<div><h2>More to read</h2>{teaser}{teaser}</div></main>",
        f"<div>{sections.replace('section', 'div')}</div>{teaser}<div>Made by us, all rights reserved.</div>",
        f"<main><div><div><h1>A title</h1><p>{intro}</p></div></div><div class=body>{body}</div>{end}</main>",
    ]
    assert run_extraction(spark, pages) == [
        "\n".join(["A title", intro, body, end])
    ] * len(pages)


def test_handles_html_entities_whitespace_and_inline_markup(spark):
    page = "<article><p>a &amp;amp;\n\tb&nbsp;&#x1F600; un<i>broken</i> <a href=x>link</a></p><p> c<br>d </p></article>"
    assert run_extraction(spark, [page]) == ["a &amp; b 😀 unbroken link\nc\nd"]


def test_handles_empty_malformed_duplicate_and_very_large_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "just text": "just text",
        "</div></p><![odd]><p>one<p class>two</b></body><script>never closed": "one\ntwo",
        "<div>" * 20_000 + "deep": "deep",
        "<blockquote>never closed" * 50_000: "\n".join(["never closed"] * 50_000),
        f"<p title='&#{'9' * 5000};'>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};": "\ufffd A \ufffd",
        "<p>many words here</p>" * 60_000: "\n".join(["many words here"] * 60_000),
    }
    assert run_extraction(spark, [*expected_by_page, "just text"]) == [
        *expected_by_page.values(),
        "just text",
    ]


def test_tag_soup_yields_trimmed_blocks_in_document_order(spark):
    rng = random.Random(0)
    tags = "a article aside b body br div form h1 header li main p script section svg table td ul".split()
    attributes = [
        "",
        " class=post",
        " class=ad",
        " id=comments",
        " hidden",
        " href=x",
        " role=main",
        "/",
    ]

    def make_random_page():
        markup = (
            rng.choice([f"<{tag}{rng.choice(attributes)}>", f"</{tag}>"])
            for tag in rng.choices(tags, k=40)
        )
        return "".join(
            tag + f" {i} " * rng.choice([0, 1, 30]) for i, tag in enumerate(markup)
        )

    texts = list(
        filter(None, run_extraction(spark, [make_random_page() for _ in range(3000)]))
    )
    assert len(texts) > 2000
    for text in texts:
        assert re.fullmatch(r"\d+([ \n]\d+)*", text) and text.split() == sorted(
            text.split(), key=int
        )


def test_threshold_separates_two_clusters_but_does_not_split_one():
    assert (
        0.6
        < compute_content_threshold(np.array([0, 0.2, 0.6, 0, 5, 6, 4.5, 0.1]))
        < 4.5
    )
    assert compute_content_threshold(np.array([5, 6, 4.5])) < 4.5
