"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from fleetposture.llm.decision_tree import Split, fit_tree
from fleetposture.llm.html_blocks import extract_text_blocks
from fleetposture.llm.html_extraction import (
    load_bundled_labels,
    extract_main_text,
    fit_block_classifier,
)
from fleetposture.llm.queries import page_texts
from tests.llm.corpora import collect_by_id, table
from tests.llm.page_reading import bundled_tree, main_text

LONG_PARAGRAPH = "The harbour was quiet that morning, and the boats lay still on water that nobody had disturbed for many hours."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All news</a></ul>'

PAGES = {
    None: "",
    "": "",
    "<html><head><title>Only a title</title></head><body> </body></html>": "",
    f"<nav>{MENU_HTML}</nav><footer>{LONG_PARAGRAPH}</footer>": "",
    "<article><p>Fish &amp;amp; chips&nbsp;&#233;\n\t<b>bo</b>ld<br>on<br> <br>next<p>x &lt;p&gt; 1 < 2": (
        "Fish &amp; chips é bold on\nnext\nx <p> 1 < 2"
    ),
    '<main>One<script>w("</p>")</script> two<!--<p>no--><style>p</style><p hidden>no</p><![x[ y ]]></main>': "One two",
    f'<body class="has-sidebar"><header><h1>Site</h1></header><div class="cookieNotice">{LONG_PARAGRAPH}</div><article><header>'
    f'<h1>Title</h1></header><p>{LONG_PARAGRAPH}</p><div class="ad">{LONG_PARAGRAPH}</div><p>End.</p><form><p>{LONG_PARAGRAPH}</p></form>'
    f'<section id="comments"><article><p>{LONG_PARAGRAPH}</p></article></section></article><aside>{LONG_PARAGRAPH}</aside>': (
        f"Title\n{LONG_PARAGRAPH}\nEnd."
    ),
    f'<div>{MENU_HTML}</div><div><h1>Plain title</h1><p>{LONG_PARAGRAPH}</p><p>So it stayed.</p><p>{LONG_PARAGRAPH} <a href="/x">More</a></p>'
    '</div><div><a href="/a">Imprint</a> | <a href="/b">Contact</a></div><div>Made in 2020</div>': (
        f"Plain title\n{LONG_PARAGRAPH}\nSo it stayed.\n{LONG_PARAGRAPH} More"
    ),
    f"<form><nav>{MENU_HTML}</nav><article><h1>Wrapped</h1><p>{LONG_PARAGRAPH}</p></article></form>": f"Wrapped\n{LONG_PARAGRAPH}",
    f'<div>{LONG_PARAGRAPH}</div><div id="content"><h2>Named</h2><p>Short.</p></div><div>{LONG_PARAGRAPH}</div>': "Named\nShort.",
    f'<p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p><div class="entry"><a href="/1">Another story</a></div>': f"{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}",
    f"<main><table><tr><td class=nav><b>Menu<td>{LONG_PARAGRAPH}<tr class=ad><td>Buy<tr><td>End.</table>": f"{LONG_PARAGRAPH}\nEnd.",
    f"<main><p class=notice>Cookies<div>{LONG_PARAGRAPH}</div><dl><dt class=ad>Buy<dd>End.</dl>": f"{LONG_PARAGRAPH}\nEnd.",
    "<MAIN><P title='a > b' CLASS = 'ad' class=x>Buy</P><Script>1<2</SCRIPT ><script src=x />Seen<!-->": "Seen",
    f"<article>a &#{'9' * 5_000}; &#{'0' * 5_000}65; &#xD800;<![[ b ]]>": "a \ufffd A \ufffd",
    f"<p>{LONG_PARAGRAPH}" * 30_000: "\n".join([LONG_PARAGRAPH] * 30_000),
    "<article>" + "<div><p>Deep.</span>" * 20_000: "\n".join(["Deep."] * 20_000),
}

ARTICLE_HTML = f"<h2>Title</h2><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Title\n{LONG_PARAGRAPH}\n{LONG_PARAGRAPH}"
MISLEADING_PAGES = {
    f'<article class="post has-comments">{ARTICLE_HTML}</article>': ARTICLE_TEXT,
    f'<div class="layout with-sidebar"><article>{ARTICLE_HTML}</article><div class="sidebar">{LONG_PARAGRAPH}</div></div>': ARTICLE_TEXT,
    f"<form><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></form>": ARTICLE_TEXT,
    f'<main><h1>Title</h1><article class="post category-social"><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p></article></main>': ARTICLE_TEXT,
    f'<article>{ARTICLE_HTML}<section id="related-work"><h3>Others</h3><p>{LONG_PARAGRAPH}</p></section></article>': (
        f"{ARTICLE_TEXT}\nOthers\n{LONG_PARAGRAPH}"
    ),
    f'<article><h1><a href="/p">Title</a></h1><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p></article>': ARTICLE_TEXT,
    f'<article>{ARTICLE_HTML}<p>See <a href="/x">the full report of the harbour board</a>.</p></article>': (
        f"{ARTICLE_TEXT}\nSee the full report of the harbour board."
    ),
    f'<main><article>{ARTICLE_HTML}</article><section id="discussion"><h3>Discussion</h3><ol class="commentlist">'
    f"{f'<li><p>{LONG_PARAGRAPH}</p>' * 5}</ol></section></main>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<p>The <acronym>NATO</acronym> fleet</p></article>": f"{ARTICLE_TEXT}\nThe NATO fleet",
}

# Layouts that are not represented in the labelled training data.
HELD_OUT_PAGES = {
    f'<div class="header"><h1>Site</h1></div><div class="right-sidebar"><article>{ARTICLE_HTML}</article>'
    f"<aside>{LONG_PARAGRAPH}</aside></div>": ARTICLE_TEXT,
    f'<header class="main-header"><p>{LONG_PARAGRAPH}</p></header><div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main>': ARTICLE_TEXT,
    f'<div>{ARTICLE_HTML}</div><div id="comments"><h2>Comments</h2>{f"<article><p>{LONG_PARAGRAPH}</p></article>" * 6}</div>': ARTICLE_TEXT,
    f'<article>{ARTICLE_HTML}</article><aside><article><h1>Teaser</h1>{f"<p>{LONG_PARAGRAPH}</p>" * 4}</article></aside>': ARTICLE_TEXT,
    f'<div class="post"><div class="post-header"><h2>Title</h2></div><div class="post-body"><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>'
    f'<div class="post-footer">Posted at noon.</div></div><div class="readerComments"><p>{LONG_PARAGRAPH}</div>': ARTICLE_TEXT,
    f'<main><h2 id="ad-hoc-networks">Title</h2><p>{LONG_PARAGRAPH}</p><div class="inline-ad">{LONG_PARAGRAPH}</div><p>{LONG_PARAGRAPH}</p>': ARTICLE_TEXT,
    f'<form id="page"><div class="top-menu">{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div id="footer">{LONG_PARAGRAPH}</div></form>': ARTICLE_TEXT,
    f'<cookie-bar role="dialog">{LONG_PARAGRAPH}</cookie-bar><div role="main">{ARTICLE_HTML}<ul class="share-buttons">{MENU_HTML}</ul>': ARTICLE_TEXT,
}

COMMENT_TEXT = "I liked this piece very much and would like to read many more of its kind in the coming weeks, thank you."
COMMENT_HTML = f"<p>{COMMENT_TEXT}</p>"
CLUTTERED_PAGES = {
    f"<article>{ARTICLE_HTML}<section><h3>Comments</h3><article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article>": ARTICLE_TEXT,
    f"<article><article>{ARTICLE_HTML}</article><article><p>{LONG_PARAGRAPH}</article></article>": f"{ARTICLE_TEXT}\n{LONG_PARAGRAPH}",
    f"<main>{ARTICLE_HTML}<section><h3>3 Comments</h3>{COMMENT_HTML * 3}</section><p>{LONG_PARAGRAPH}</main>": f"{ARTICLE_TEXT}\n{LONG_PARAGRAPH}",
    f"<main>{ARTICLE_HTML}<section><h3>Comments</h3><p>{LONG_PARAGRAPH}</section></main>": f"{ARTICLE_TEXT}\nComments\n{LONG_PARAGRAPH}",
    f"<article><h1>Title</h1><h6>3 comments</h6><p>{LONG_PARAGRAPH}</article>": f"Title\n3 comments\n{LONG_PARAGRAPH}",
    f'<article>{ARTICLE_HTML}<div itemprop="comment">{COMMENT_HTML}</div><div aria-label="Reader comments">{COMMENT_HTML}</div>': ARTICLE_TEXT,
    f'<main>{ARTICLE_HTML}<div class="comment-thread">{COMMENT_HTML}</div><div class="ad-unit">{COMMENT_HTML}</div></main>': ARTICLE_TEXT,
    f'<div>{ARTICLE_HTML}</div><div id="sidebar-primary">{COMMENT_HTML}</div><div id="footer-info">{COMMENT_HTML}</div>': ARTICLE_TEXT,
    f'<article>{ARTICLE_HTML}<section id="cookie-recipes"><p>{LONG_PARAGRAPH}</section></article>': f"{ARTICLE_TEXT}\n{LONG_PARAGRAPH}",
    f'<article>{ARTICLE_HTML}<div style="DISPLAY: NONE">{COMMENT_HTML}</div><div style="visibility:hidden">{COMMENT_HTML}</div>': ARTICLE_TEXT,
    f"<header>{MENU_HTML}</header><div><h1>Title</h1></div><article><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</article>": ARTICLE_TEXT,
    f'<main><article>{ARTICLE_HTML}</article><h2>More</h2><article><h3><a href="/1">Another story</a></h3></article>': ARTICLE_TEXT,
    f"<div>{ARTICLE_HTML}</div><aside><h3>About us</h3>{COMMENT_HTML}</aside>": ARTICLE_TEXT,
    f'<div>{COMMENT_TEXT}</div><div itemprop="articleBody">{ARTICLE_HTML}</div>': ARTICLE_TEXT,
    f'<article>{ARTICLE_HTML}<div aria-hidden="true">{COMMENT_HTML}</div><p><i aria-hidden="true">* * *</i></article>': ARTICLE_TEXT,
    f'<div aria-hidden="true"><article>{ARTICLE_HTML}</article></div><div role="dialog">{COMMENT_HTML}</div>': ARTICLE_TEXT,
    f'<main aria-hidden="true"><p>{LONG_PARAGRAPH}</main><div role="dialog">{COMMENT_HTML}</div>': LONG_PARAGRAPH,
    f'<article>{ARTICLE_HTML}<span class="advert">Sale: <b>{COMMENT_TEXT}</b></span><p>{LONG_PARAGRAPH}</article>': f"{ARTICLE_TEXT}\n{LONG_PARAGRAPH}",
    f'<article>{ARTICLE_HTML}<p><span class="menu">File</span> opens it.</article>': f"{ARTICLE_TEXT}\nFile opens it.",
    f'<article>{ARTICLE_HTML}<pre><span class="comment"># to do</span></pre></article>': f"{ARTICLE_TEXT}\n# to do",
    f'<div><h2><span class="header">Title</span></h2><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>': ARTICLE_TEXT,
}


def generate_page(rng: random.Random) -> tuple[str, str]:
    """Return the HTML and expected text of a random article with random boilerplate before, inside and after it."""

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(
                LONG_PARAGRAPH[:-1].split(), k=rng.randint(min_words, max_words)
            )
        )

    def generate_boilerplate() -> str:
        tag, css_class = rng.choice(
            [
                *((tag, "") for tag in ("aside", "footer", "form", "nav")),
                *(
                    ("div", css_class)
                    for css_class in (
                        "sidebar",
                        "advert-wide",
                        "comment-list",
                        "cookie-message",
                        "site-footer",
                    )
                ),
            ]
        )
        fragments = [
            MENU_HTML,
            f"<h3>{generate_text(1, 4)}</h3>",
            f"<p>{generate_text(2, 12)}.</p>",
            f"<p>{generate_text(12, 40)}.</p>",
        ]
        return (
            f'<{tag} class="{css_class}">{"".join(rng.sample(fragments, rng.randint(1, 3)))}</{tag}>'
            * rng.randint(0, 1)
        )

    title = generate_text(1, 12)
    paragraphs = [
        f"{generate_text(15, 80)}.",
        *(f"{generate_text(3, 80)}." for _ in range(rng.randint(1, 4))),
    ]
    article = f"<h1>{title}</h1>" + "".join(
        f"<p>{paragraph}</p>{generate_boilerplate()}" for paragraph in paragraphs
    )
    tag = rng.choice(["article", "main", "div"])
    return (
        f"{generate_boilerplate()}<{tag}>{article}</{tag}>{generate_boilerplate()}",
        "\n".join([title, *paragraphs]),
    )


def make_pages(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


def test_extracts_text_from_semantic_plain_and_malformed_html(spark):
    pages_df = make_pages(
        spark, [(page_id, None, page) for page_id, page in enumerate(PAGES)]
    )
    actual = collect_by_id(
        extract_main_text(pages_df.withColumns({"blocks": lit(0), "text": lit(0)})),
        "page_id",
    )
    assert [actual[page_id].text for page_id in range(len(PAGES))] == list(
        PAGES.values()
    )


@pytest.mark.parametrize(
    "expected",
    [MISLEADING_PAGES, HELD_OUT_PAGES, CLUTTERED_PAGES],
    ids=["misleading", "unseen", "cluttered"],
)
def test_removes_boilerplate_and_keeps_content_with_similar_markup(spark, expected):
    actual = collect_by_id(
        extract_main_text(
            make_pages(
                spark, [(page_id, None, page) for page_id, page in enumerate(expected)]
            )
        ),
        "page_id",
    )
    assert {
        page: actual[page_id].text for page_id, page in enumerate(expected)
    } == expected


def test_generated_pages_match_reference_classifier_and_meet_accuracy_threshold(spark):
    pages, articles = zip(*(generate_page(random.Random(seed)) for seed in range(500)))
    pages_df = make_pages(
        spark,
        [
            (page_id, None, page)
            for page_id, page in enumerate(
                [*pages, *MISLEADING_PAGES, *CLUTTERED_PAGES]
            )
        ],
    )
    actual = dict(extract_main_text(pages_df).select("page_id", "text").collect())
    page_blocks = pages_df.select("page_id", extract_text_blocks(col("html"))).collect()
    assert actual == {
        page_id: main_text([block.asDict() for block in blocks])
        for page_id, blocks in page_blocks
    }
    assert sum(
        actual[page_id] == article for page_id, article in enumerate(articles)
    ) >= 0.95 * len(articles)


@pytest.mark.xfail(
    strict=True,
    reason="The tree takes the title of an unmarked list of links for a subheading",
)
def test_removes_heading_of_link_list_without_semantic_markup(spark):
    page = (
        0,
        None,
        f"<div>{ARTICLE_HTML}</div><div><h4>Archives</h4>{MENU_HTML}</div>",
    )
    assert (
        extract_main_text(make_pages(spark, [page]), bundled_tree()).first().text
        == ARTICLE_TEXT
    )


def test_counts_words_and_extracts_cjk_text_without_spaces(spark):
    title = "港口的早晨"
    paragraph = "那天早上港口很安静，船只停在水面上，好几个小时都没有人来打扰它们，渔民也都还没有起床。"
    pages_df = make_pages(
        spark,
        [
            (
                0,
                None,
                f"<div>{MENU_HTML}</div><div><h1>{title}</h1><p>{paragraph}<p>{paragraph}</div>{MENU_HTML}",
            )
        ],
    )
    assert [
        block.words
        for block in pages_df.select(extract_text_blocks(col("html"))).first()[0][2:4]
    ] == [2, 19]
    assert (
        extract_main_text(pages_df, bundled_tree()).first().text
        == f"{title}\n{paragraph}\n{paragraph}"
    )


def test_classifies_by_text_when_css_class_is_ambiguous(spark):
    rows = [
        (
            0,
            None,
            f'<article>{ARTICLE_HTML}<div class="related-reading">{body}</div></article>',
        )
        for body in (LONG_PARAGRAPH, MENU_HTML)
    ]
    assert [
        row.text for row in extract_main_text(make_pages(spark, rows)).collect()
    ] == [f"{ARTICLE_TEXT}\n{LONG_PARAGRAPH}", ARTICLE_TEXT]


def test_unclosed_markup_ends_parsing_without_hanging(spark):
    unclosed = ["<a ", "</a ", "<a b='", "<!--", "<?", "<!x", "<![", "<script></"]
    pages_df = make_pages(
        spark,
        [
            (None, None, f"<article>{LONG_PARAGRAPH}{markup * 200_000}")
            for markup in unclosed
        ],
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == [
        LONG_PARAGRAPH
    ] * len(unclosed)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    actual = collect_by_id(page_texts(spark, folder), "page_id")
    for page in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        expected = "\n".join(" ".join(words) for words in blocks if words)
        assert (actual[page.page_id].text, actual[page.page_id].n_chars) == (
            expected,
            len(expected),
        )


def test_page_is_parsed_once_and_not_reaggregated_per_block(spark):
    extracted_df = extract_main_text(
        make_pages(spark, [(1, None, LONG_PARAGRAPH)]),
        Split("beside_article", 0.5, True, False),
    )
    plan_lines = (
        extracted_df.select("text")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .splitlines()
    )
    assert sum("ArrowEvalPython" in line for line in plan_lines) == 1
    assert "marks_article" in plan_lines[0]
    assert "aggregate(" not in plan_lines[0]


def test_training_labels_determine_extracted_content(spark):
    links_only_tree = fit_block_classifier(
        load_bundled_labels(spark).withColumn(
            "is_content", expr("int(link_words = words)")
        )
    )
    page = (None, "u", f"{MENU_HTML}<article>{LONG_PARAGRAPH}</article>")
    assert [
        row.text
        for row in extract_main_text(
            make_pages(spark, [page, page]), links_only_tree
        ).collect()
    ] == ["Home\nAll news"] * 2
    assert fit_block_classifier(load_bundled_labels(spark).limit(0)) is False


def test_tree_selects_lowest_impurity_split_first():
    features = {"noise": np.array([1, 2, 1, 2]), "words": np.array([1, 3, 9, 20])}
    assert fit_tree(features, np.array([False, False, True, True]), 3) == Split(
        "words", 6.0, False, True
    )
