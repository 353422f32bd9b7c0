import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterframe.llm import extract_main_text
from clusterframe.llm.extraction import main_text
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_sorted_tuples,
    random_text,
    add_conflicting_columns,
)

# All pages in this module are synthetic, including the malformed ones.
TITLE, FIRST, SECOND, THIRD, JUNK = (
    random_text(length, length) for length in (5, 60, 45, 2, 90)
)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE = "\n".join([TITLE, FIRST, SECOND, THIRD])
LINKS = "".join(
    f'<li><a href="/{number}">Section {number}</a></li>' for number in range(8)
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside><p>{JUNK}</p></aside><footer>{JUNK}</footer>",
    "named": f'<div id="topMenu">{LINKS}</div><div class="cookie-notice">{JUNK}</div>'
    f'<div class="post has-sidebar">{BODY}</div><div id="comments">{f"<p>{JUNK}</p>" * 9}</div>',
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div><div><ul>{LINKS}</ul></div></div>"
    '<div>All rights reserved. <a href="/terms">Terms</a></div>',
    "long unnamed comments": f"<div><div>{BODY}</div><div>{f'<div>{JUNK}</div>' * 4}</div></div>",
    "comments under a heading": f"<div>{BODY}<div><h3>2 Comments</h3><p>{JUNK}</p></div></div>",
    "site name as heading": f"<div><h1>Site</h1><ul>{LINKS}</ul></div><div>{JUNK[:150]}</div>"
    f"<div>{BODY.replace('h1', 'h2')}</div>",
    "misleading name": f'<div class="page sidebar-left">{BODY.replace("h1", "h2")}</div>',
    "generated names": f'<div class="css-1ad3f">{BODY}<div class="ad300x250">{JUNK}</div></div>'
    f'<div class="sidebar2">{JUNK * 3}</div>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
    "table without headings": f"<table><tr><td>{LINKS.replace('li>', 'b>')}"
    f"<td>{BODY.replace('h1', 'p')}<tr><td>Imprint</table>",
    "interrupted": f'<main><h1>{TITLE}</h1><div><p>{FIRST}</p><div class="ad">{JUNK}</div>'
    f"<p>{SECOND}</p><form><label>Mail</label><input></form><ul>{LINKS}</ul>"
    f"<p>{THIRD}</div></main>",
    "unnamed teaser": f'<div><h1>{TITLE}</h1><p>{FIRST}</p><div><a href="/">{JUNK[:70]}</a></div>'
    f"<p>{SECOND}</p><p>{THIRD}</p></div>",
    "linked title and item": f'<div><div><h1><a href="/">{TITLE}</a></h1></div><p>{FIRST}</p>'
    f'<ul><li>{SECOND}<li><a href="/">{THIRD}</a></ul></div>',
    "comments inside": f'<article>{BODY}<section class="comments"><article><p>{JUNK * 5}</p>'
    "</article></section></article>",
    "compound names": f'<article>{BODY}<div id="ad-slot">{JUNK}</div>'
    f'<div class="comment-list"><h3>{THIRD}</h3><p>{JUNK}</p></div></article>',
    "wrapped in a form": f'<form id="page"><div><ul>{LINKS}</ul></div><div>{BODY}</div></form>',
    "own header": f"<article><header><h1>{TITLE}</h1></header><section><p>{FIRST}</section>"
    f"<section><p>{SECOND}<p>{THIRD}</section></article><article><p>{JUNK * 4}</p></article>",
    "header in a box": f'<nav>{LINKS}</nav><div><div class="story-header"><h1>{TITLE}</h1></div>'
    f"<div><p>{FIRST}<p>{SECOND}<p>{THIRD}</div></div>",
    "main by role": f"<div role=main>{BODY.replace('h1', 'p')}</div><div>{f'<p>{JUNK}' * 9}</div>",
    "labelled": f'<article>{BODY}<div aria-label="Advertisement">{JUNK}</div></article>',
    "nested articles": f"<article>{BODY}{f'<article><b>Someone</b><p>{JUNK}</article>' * 2}",
    "comments after a heading": f"<div>{BODY}<h3>Comments</h3>{f'<div>{JUNK}</div>' * 2}</div>",
    "hidden": f'<div>{BODY}<p hidden>{JUNK}</p><span style="display: none">{JUNK}</span></div>',
    "breaks": f'<div><h1>{TITLE}</h1>{FIRST}<br><br>{SECOND}<br>{THIRD}<a href="/cut',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Title</title><style>p{}</style><script>var t="</p>x"</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body><!-- x -->{LAYOUTS[layout]}")
        == ARTICLE
    )


BOILERPLATE = {
    "sign-up box": f"<div><p>{JUNK[:90]}</p><form><input><button>Go</button></form></div>",
    "consent box": f"<div><div>{JUNK[:200]}</div><div><button>Accept</button></div></div>",
    "labelled advert": f"<div><small>Advertisement</small><p>{JUNK[:90]}</p></div>",
    "advert with a prompt": f'<div>{JUNK[:90]}. <a href="/">Order now</a></div>',
    "copyright line": f"<div><p>&copy; 2025 {JUNK[:200]}</p></div>",
    "heading over a link": f'<div><h3>Read next</h3><p><a href="/">{JUNK[:70]}</a></p></div>',
}
POSTS = {
    "dated": f"<div><div>Someone, 3 May</div><p>{JUNK}</p></div>",
    "with a reply link": f'<li><b>Someone</b><p>{JUNK}</p><a href="#r">Reply</a>',
    "teasers": f'<div><h4><a href="/">{JUNK[:40]}</a></h4><p>{JUNK[:300]}</p></div>',
}
BOILERPLATE_LIKE_CONTENT = {
    "code with a button": (
        "<div><pre>x = 1</pre><button>Copy</button></div>",
        ["x = 1"],
    ),
    "checklist": ("<div><input type=checkbox> Buy milk</div>", ["Buy milk"]),
    "on adverts": ("<p>Advertisement: a history</p>", ["Advertisement: a history"]),
    "closing link": (
        '<div>It rained. See <a href="/">why</a></div>',
        ["It rained. See why"],
    ),
    "on comments": (f"<h2>Comments</h2><p>{SECOND}</p>", ["Comments", SECOND]),
    "timeline": (
        f"<div><div>3 May</div><p>{SECOND}</p></div>" * 2,
        ["3 May", SECOND] * 2,
    ),
}


@pytest.mark.parametrize("kind", BOILERPLATE)
def test_removes_boilerplate_without_class_or_id(kind):
    assert (
        main_text(f"<div>{BODY}{BOILERPLATE[kind]}</div>{BOILERPLATE[kind]}") == ARTICLE
    )


@pytest.mark.parametrize("kind", BOILERPLATE_LIKE_CONTENT)
def test_keeps_content_that_resembles_boilerplate(kind):
    markup, blocks = BOILERPLATE_LIKE_CONTENT[kind]
    assert main_text(f"<div>{BODY}{markup}</div>") == "\n".join([ARTICLE, *blocks])


@pytest.mark.parametrize("kind", POSTS)
def test_prefers_short_untitled_article_over_long_thread(kind):
    thread = f"<div><h3>Further voices</h3><div>{POSTS[kind] * 20}</div></div>"
    assert main_text(f"<div><p>{FIRST}</p></div>{thread}") == FIRST


def test_extracts_thread_when_no_article_precedes_it():
    page = f"{BOILERPLATE['consent box']}<div>{POSTS['dated'] * 3}</div>"
    assert main_text(page).split("\n").count(JUNK) == 3


def test_site_name_is_not_treated_as_title():
    page = (
        f"<div><h1>Some Site</h1>A motto</div><ul>{LINKS}</ul><div><p>{FIRST}</p></div>"
    )
    assert main_text(page) == FIRST
    assert (
        main_text(f"<div><h1>Rain</h1></div><ul>{LINKS}</ul><p>{FIRST}</p>")
        == f"Rain\n{FIRST}"
    )


def test_keeps_short_title_in_low_density_header():
    page = f"<nav>{LINKS}</nav><div><header><h1>Io</h1></header><div><p>{FIRST}</p></div></div>"
    assert main_text(page) == f"Io\n{FIRST}"


def test_keeps_only_siblings_that_meet_density_threshold():
    first = f"<div><p>{FIRST}</p><p>{FIRST}</p></div>"
    second = f"<div><p>{SECOND}</p></div>"
    sparse = '<div><div>Top</div><div><a href="/">Home</a></div></div>'
    page = f"<div><ul>{LINKS}</ul></div>{first}{sparse}{second}"
    assert main_text(page) == "\n".join([FIRST, FIRST, SECOND])


def test_keeps_low_density_section_with_table_but_drops_sidebar():
    dense = f"<div>{f'<p>{FIRST}</p>' * 9}</div>"
    sparse = f'<div><p>{SECOND}</p><p class="ad">{JUNK}</p><table>{"<tr><td>1" * 9}</table></div>'
    sidebar = f"<div><p>{JUNK[:200]}</p><ul>{LINKS}</ul></div>"
    page = f"<div><h1>{TITLE}</h1>{dense}{sparse}{sidebar}</div>"
    assert main_text(page) == "\n".join([TITLE, *[FIRST] * 9, SECOND, *"1" * 9])


def test_keeps_table_next_to_denser_blockquote():
    blockquote = f"<blockquote>{f'<p>{FIRST}</p>' * 3}</blockquote>"
    page = f"<div><h1>{TITLE}</h1><p>{THIRD}</p>{blockquote}<table><td>1<td>2</table></div>"
    assert main_text(page) == "\n".join([TITLE, THIRD, *[FIRST] * 3, "1", "2"])


def test_keeps_whole_table_when_one_row_has_highest_density():
    page = f"<div><h1>{TITLE}</h1><p>{THIRD}</p><table><tr><td>1<td>{FIRST}<tr><td>2</table></div>"
    assert main_text(page) == "\n".join([TITLE, THIRD, "1", FIRST, "2"])


PARAGRAPHS = [random_text(45, seed) for seed in range(100, 112)]
SITE_HEADER = "<header><h1>Site</h1></header>"
MISLEADING_NAMES = {
    "wrapper": SITE_HEADER
    + '<div class="content-sidebar-wrap"><article><h2>T</h2>{}</article></div>',
    "state": SITE_HEADER + '<article class="post comments-open"><h2>T</h2>{}</article>',
    "content": '<article><h1>T</h1><div class="entry-content share-enabled">{}</div></article>',
    "plainly wrong": '<article><h1>T</h1><div class="sidebar">{}</div></article>',
    "layout": SITE_HEADER
    + '<div class="right-sidebar"><div><h2>T</h2>{}</div></div><div>Imprint</div>',
    "inline wrapper": '<span class="sponsored"><h2>T</h2>{}</span>',
}


@pytest.mark.parametrize(
    "menu", ["", f"<nav>{LINKS}</nav>"], ids=["bare", "with a menu"]
)
@pytest.mark.parametrize("paragraphs", [2, 12])
@pytest.mark.parametrize("kind", MISLEADING_NAMES)
def test_keeps_densest_text_despite_misleading_class_names(kind, paragraphs, menu):
    texts = PARAGRAPHS[:paragraphs]
    page = MISLEADING_NAMES[kind].format("".join(f"<p>{text}</p>" for text in texts))
    assert main_text(menu + page) == "\n".join(["T", *texts])


@pytest.mark.parametrize("frame", ["article", "main", "div"])
@pytest.mark.parametrize(
    "opening",
    [
        'section id="side-effects"',
        'section id="the-far-side"',
        'div class="share-price"',
    ],
)
def test_keeps_section_with_boilerplate_like_class_or_id(frame, opening):
    section = f"<{opening}><h2>{THIRD}</h2><p>{SECOND}</p></{opening.split()[0]}>"
    page = f"<nav>{LINKS}</nav><{frame}>{BODY}{section}<p>{FIRST}</p></{frame}>"
    assert main_text(page) == "\n".join([ARTICLE, THIRD, SECOND, FIRST])


MENU = f"<nav>{LINKS}</nav>"
TEXT = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
SHORT_SECTIONS = {
    "section": '<section class="closing"><h2>One</h2><p>Two</p></section>',
    "section with a header": "<section><header><h2>One</h2></header><p>Two</p></section>",
    "wrapped blocks": '<div class="title"><h2>One</h2></div><div><p>Two</p></div>',
    "figure": "<figure><img><figcaption>One</figcaption></figure><p>Two</p>",
    "quotation with its source": "<blockquote><p>One</p><footer>Two</footer></blockquote>",
}
SECTION_HEADERS = {
    "row": '<table><tr class="header"><th>One<tr><td>Two</table>',
    "box": '<div class="section-header"><h2>One</h2></div><p>Two</p>',
}


@pytest.mark.parametrize("frame", ["article", "main", "div"])
@pytest.mark.parametrize("kind", SHORT_SECTIONS)
def test_keeps_short_section_next_to_densest_node(frame, kind):
    page = f"{MENU}<{frame}><h1>{TITLE}</h1><div>{TEXT}</div>{SHORT_SECTIONS[kind]}</{frame}>"
    assert main_text(page + SHORT_SECTIONS[kind]) == "\n".join(
        [TITLE, *PARAGRAPHS, "One", "Two"]
    )


@pytest.mark.parametrize("kind", SECTION_HEADERS)
def test_section_header_is_not_treated_as_page_header(kind):
    notice = f'<div class="notice"><h2>Note</h2><p>{JUNK}</div>'
    site_header = '<div class="header">Site'
    page = f"{notice}{site_header}</div><div>{BODY}{SECTION_HEADERS[kind]}</div>"
    assert main_text(page) == f"{ARTICLE}\nOne\nTwo"


@pytest.mark.parametrize(
    ("opening", "is_title"),
    [
        ("<main><h1>T</h1>", True),
        (f"{MENU}<h1>T</h1>", True),
        (f"{SITE_HEADER}<div><div><h1>T</h1></div>", True),
        ("<h1>T</h1>", False),
        (f"<h1>T</h1>{MENU}", False),
        (f"{MENU}<header><h1>T</h1></header>", False),
    ],
    ids=[
        "main part",
        "after the menu",
        "boxed",
        "first of all",
        "before the menu",
        "in a banner",
    ],
)
def test_detects_title_immediately_before_article(opening, is_title):
    page = f"{opening}<article>{TEXT}</article>"
    assert main_text(page) == "\n".join(["T"] * is_title + PARAGRAPHS)


@pytest.mark.parametrize(
    ("names", "heading", "stays"),
    [
        ('id="cookies"', "Cookies", True),
        ('id="social-navigation"', "2. Social navigation", True),
        ('id="cookies"', "Your privacy", False),
        ('id="cookies" class="notice"', "Cookies", False),
        ('id="newsletter"', "Newsletter", False),
        ('id="replies"', "Replies", False),
    ],
)
def test_id_matching_heading_is_weak_boilerplate_signal(names, heading, stays):
    section = f"<section {names}><h2>{heading}</h2><p>{SECOND}</p></section>"
    expected = [TITLE, *PARAGRAPHS] + [heading, SECOND] * stays
    assert main_text(
        f"<article><h1>{TITLE}</h1>{TEXT}{section}</article>"
    ) == "\n".join(expected)


def test_prefers_tiny_untitled_article_over_cookie_notice():
    assert (
        main_text(f'<div class="cookie">{JUNK[:200]}</div><article><p>Hello.')
        == "Hello."
    )


@pytest.mark.parametrize("words", [10, 40, 55, 400])
def test_boilerplate_detection_is_independent_of_block_length(words):
    text = random_text(words, 7)
    page = f"<article>{BODY * 9}<div><p>{{}} {text}</p></div></article>"
    assert main_text(page.format("Copyright 1976 law")).endswith(
        f"\nCopyright 1976 law {text}"
    )
    assert main_text(page.format("Advertisement:")) == "\n".join([ARTICLE] * 9)


@pytest.mark.parametrize("article", ["", "<article><h1></h1><p></p></article>"])
def test_boilerplate_only_page_returns_empty_text(article):
    advert = f'<div class="ad">{JUNK[:150]}</div>'
    footer = f"<footer>{JUNK}</footer>"
    assert main_text(f"<nav>{LINKS}</nav>{advert}{article}{footer}") == ""


def test_custom_element_is_inline_within_text_and_block_elsewhere():
    for tag in ("p", "div"):
        page = f"<{tag}>It was <relative-time>today</relative-time> that it rained.</{tag}>"
        assert main_text(page) == "It was today that it rained."
    assert main_text("<p><x-name>Io</x-name> is a moon") == "Io is a moon"
    assert (
        main_text(f"<x-part>{FIRST}</x-part><x-part>{SECOND}</x-part>")
        == f"{FIRST}\n{SECOND}"
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b &lt;i&gt;\n\t&#233;&#xE9; un<b>broken</b> <a href=x>link</a> &amp;amp;"
    assert main_text(page) == "a&b <i> éé unbroken link &amp;"


def test_handles_deeply_nested_and_long_pages_without_truncation():
    assert main_text("<div>" * 20_000 + BODY) == ARTICLE
    assert (
        main_text(f"<div>{BODY}</div><div>{POSTS['dated'] * 10_000}</div>") == ARTICLE
    )
    assert main_text(f"<p>{FIRST}" * 20_000) == "\n".join([FIRST] * 20_000)


MARKUP = "< > </ <![ <!-- --> & &#x <p> </p> <div </div> <a href=x> <li> <h1> <svg> <nav> <main> x"
BOILERPLATE_MARKUP = "<div> <header> <article> <input> <h3> </h3> Comments ©"
HTML_FRAGMENTS = [
    *MARKUP.split(),
    *BOILERPLATE_MARKUP.split(),
    " ",
    "<a href=x>",
    LINKS,
    "&#" + "9" * 5000,
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, max_examples=500)
def test_malformed_html_yields_non_empty_normalised_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, "<nav>x</nav>", ""),
        *[(None, BODY, "old")] * 2,
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == ["page_id", "html", "text", *CONFLICTING_COLUMNS]
    expected = [(1, ""), (2, ""), (3, ""), (None, ARTICLE), (None, ARTICLE)]
    assert to_sorted_tuples(result_df.select("page_id", "text")) == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()
