"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from nextcase.llm.html_text import extract_main_text, extract_page_text
from tests.helpers import assert_same_rows, make_df

LONG_TEXT = " ".join(
    [
        "The cider is pressed in the autumn and it rests for a year in the cellar of the farm."
    ]
    * 3
)
OTHER_LONG_TEXT = LONG_TEXT.replace("cider", "perry")
GERMAN_TEXT = " ".join(
    ["Der Most wird im Herbst gepresst und ruht für ein Jahr in dem Keller des Hofes."]
    * 3
)
MEDIUM_TEXT = "It is sold in the shops of the valley, and some of it is sent to the coast by rail."
KEYWORDS = " ".join(
    ["cider perry apples pears cheap best price order online delivery"] * 4
)
LINKS = "<ul>" + "<li><a href='/x'>Another story of the day</a></li>" * 3 + "</ul>"

BOILERPLATE = [
    f"<nav>{OTHER_LONG_TEXT}</nav>",
    f"<header><p>{OTHER_LONG_TEXT}</p></header>",
    f"<footer>{OTHER_LONG_TEXT}</footer>",
    f"<aside><article><p>{OTHER_LONG_TEXT}</p></article></aside>",
    f"<form><p>{OTHER_LONG_TEXT}</p><textarea>{OTHER_LONG_TEXT}</textarea></form>",
    f"<div class='box cookieNotice'>{OTHER_LONG_TEXT}</div>",
    f"<div class='ad-slot'>{OTHER_LONG_TEXT}</div>",
    f"<section id='comments'><h3>Replies</h3><div><p>{OTHER_LONG_TEXT}</p></div></section>",
    f"<div role='complementary'>{OTHER_LONG_TEXT}</div>",
    f"<div style='display: none'>{OTHER_LONG_TEXT}</div><p hidden>{OTHER_LONG_TEXT}</p>",
    f"<script>var p = '</p><p>{OTHER_LONG_TEXT}';</script><style>p {{margin: 0}}</style><!-- {OTHER_LONG_TEXT} -->",
    f"<noscript><p>{OTHER_LONG_TEXT}</p></noscript>",
    LINKS,
]


def to_html_paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            to_html_paragraphs(LONG_TEXT, KEYWORDS, GERMAN_TEXT),
            [LONG_TEXT, GERMAN_TEXT],
        ),
        (
            to_html_paragraphs(
                "Welcome", LONG_TEXT, "Short.", "Shorter", OTHER_LONG_TEXT, "Goodbye"
            ),
            [LONG_TEXT, "Short.", "Shorter", OTHER_LONG_TEXT],
        ),
        (
            to_html_paragraphs(LONG_TEXT, "Short.")
            + LINKS
            + to_html_paragraphs("Short.", OTHER_LONG_TEXT),
            [LONG_TEXT, OTHER_LONG_TEXT],
        ),
        (
            LINKS
            + to_html_paragraphs(MEDIUM_TEXT)
            + LINKS
            + to_html_paragraphs(MEDIUM_TEXT, "Short.", LONG_TEXT),
            [MEDIUM_TEXT, "Short.", LONG_TEXT],
        ),
        (
            f"{LINKS}<h2>Cider</h2>{to_html_paragraphs(LONG_TEXT)}<h2>More</h2>{LINKS}",
            ["Cider", LONG_TEXT],
        ),
        (
            to_html_paragraphs(
                LONG_TEXT,
                f"<a href='/'>{OTHER_LONG_TEXT}</a>",
                f"&copy; {OTHER_LONG_TEXT}",
            ),
            [LONG_TEXT],
        ),
        (
            f"<table><tr><td>{LINKS}<td>{LONG_TEXT}<br><br>Short.<br> <br>{OTHER_LONG_TEXT}</table>",
            [LONG_TEXT, "Short.", OTHER_LONG_TEXT],
        ),
    ],
    ids=[
        "stop words",
        "between good",
        "beside bad",
        "nearly good",
        "headings",
        "links",
        "layout table",
    ],
)
def test_classifies_blocks_by_text_and_context_without_semantic_markup(body, expected):
    assert (
        extract_page_text(f"<html><body>{body}</body></html>").split("\n") == expected
    )


@pytest.mark.parametrize("container", ["article", "main", "div"])
@pytest.mark.parametrize("furniture", BOILERPLATE, ids=range(len(BOILERPLATE)))
def test_removes_boilerplate_and_keeps_short_first_and_last_paragraphs(
    container, furniture
):
    article = f"<h1>Cider</h1>{to_html_paragraphs('First.', LONG_TEXT)}{furniture}{to_html_paragraphs(KEYWORDS, 'Last.')}"
    page = f"<title>Shop</title><body>{furniture}<{container}>{article}</{container}>{furniture}<div>Contact us</div>"
    assert extract_page_text(page).split("\n") == [
        "Cider",
        "First.",
        LONG_TEXT,
        KEYWORDS,
        "Last.",
    ]


def test_keeps_article_inside_wrapper_with_boilerplate_class():
    article = f"<header><h1>Cider</h1><p>By the editor</p></header>{to_html_paragraphs(LONG_TEXT)}<article>{OTHER_LONG_TEXT}</article>"
    page = f"<body class='nav'><form><div class='sidebar-layout'><article class='has-comments'>{article}</article>"
    assert extract_page_text(page) == f"Cider\n{LONG_TEXT}"


LAYOUTS = {
    "one container": "<div class='c1'><h1>Cider</h1>{paragraphs}</div>",
    "headline apart": "<div class='c1'><h1>Cider</h1></div><div class='c2'>{paragraphs}</div>",
    "headline in a header": "<div class='c1'><div class='post-header'><h1>Cider</h1></div>{paragraphs}</div>",
    "divisions for paragraphs": "<div class='c1'><h1>Cider</h1>{divisions}</div>",
    "line breaks in a cell": f"<table><tr><td>{LINKS}</td><td><h1>Cider</h1>{{lines}}</td><td>{MEDIUM_TEXT}</td></table>",
    "sections": f"<h1>Cider</h1><section><p>First.<p>{LONG_TEXT}</section><section><p>{GERMAN_TEXT}<p>Last.</section>",
    "in a form": "<form><div class='c1'><h1>Cider</h1>{paragraphs}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_unlabelled_notices_and_comments_without_article_tag(layout):
    texts = ["First.", LONG_TEXT, GERMAN_TEXT, "Last."]
    template_args = {
        "divisions": "".join(f"<div>{text}</div>" for text in texts),
        "lines": "<br>".join(texts),
    }
    article = LAYOUTS[layout].format(
        paragraphs=to_html_paragraphs(*texts), **template_args
    )
    header = f"<div class='c3'><h1><a href='/'>Shop</a></h1>{LINKS}</div><div class='c4'>{MEDIUM_TEXT}</div>"
    comments = f"<div class='c5'><h3>Two replies</h3>{f'<div><b>Reader</b><p>{OTHER_LONG_TEXT}</p></div>' * 2}</div>"
    page = f"<body>{header}<div>{article}</div>{comments}<div>Contact us</div>"
    assert extract_page_text(page).split("\n") == ["Cider", *texts]


SPLIT_LAYOUTS = {
    "siblings": "{intro}<div class='text'>{paragraphs}</div>",
    "wrapped body": "{intro}<div><div class='text'>{paragraphs}</div></div>",
    "wrapped lead": "<div>{intro}</div><div class='text'>{paragraphs}</div>",
    "declared body": "{intro}<article>{paragraphs}</article>",
    "loose paragraphs": "{intro}{paragraphs}",
    "divisions for paragraphs": "{intro}<div class='text'>{divisions}</div>",
    "unlike containers": "{intro}{containers}",
    "wrapped lead and containers": "<div>{intro}</div><div>{containers}</div>",
    "furniture between": f"{{intro}}<aside>{GERMAN_TEXT}</aside>{LINKS}<div class='text'>{{paragraphs}}</div>",
}


@pytest.mark.parametrize(
    "lead", [LONG_TEXT, MEDIUM_TEXT], ids=["long lead", "medium lead"]
)
@pytest.mark.parametrize("length", [2, 5, 30])
@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_keeps_lead_and_body_from_separate_containers(layout, length, lead):
    texts = [f"{OTHER_LONG_TEXT} {n}" for n in range(length)]
    article = SPLIT_LAYOUTS[layout].format(
        intro=f"<div class='intro'><h1>Cider</h1>{to_html_paragraphs(lead)}</div>",
        paragraphs=to_html_paragraphs(*texts),
        divisions="".join(f"<div>{text}</div>" for text in texts),
        containers="".join(
            f"<div class='c{n}'>{to_html_paragraphs(text)}</div>"
            for n, text in enumerate(texts)
        ),
    )
    for page in (
        article,
        f"<body><p>Welcome</p>{article}<div id='comments'>{GERMAN_TEXT}</div><div>Contact us</div>",
    ):
        assert extract_page_text(page).split("\n") == ["Cider", lead, *texts]


@pytest.mark.parametrize(
    "texts",
    [["First.", GERMAN_TEXT, "Last."], [MEDIUM_TEXT] * 5],
    ids=["short body", "short paragraphs"],
)
def test_keeps_body_after_lead_and_removes_unlabelled_comments(texts):
    article = f"<div class='intro'><h1>Cider</h1>{to_html_paragraphs(LONG_TEXT)}</div><div class='text'>{to_html_paragraphs(*texts)}</div>"
    comments = f"<div><h3>Two replies</h3>{f'<div><b>Reader</b>{to_html_paragraphs(OTHER_LONG_TEXT, OTHER_LONG_TEXT)}</div>' * 2}</div>"
    assert extract_page_text(article + comments).split("\n") == [
        "Cider",
        LONG_TEXT,
        *texts,
    ]


def test_keeps_lead_before_article_tag_and_drops_trailing_content():
    page = f"<h1>Cider</h1><div>{to_html_paragraphs(LONG_TEXT)}</div><article>{to_html_paragraphs(GERMAN_TEXT)}</article><div><p>{OTHER_LONG_TEXT}</div>"
    assert extract_page_text(page).split("\n") == ["Cider", LONG_TEXT, GERMAN_TEXT]


def test_extracts_paragraphs_after_headline_on_flat_page():
    page = f"<header><h1>Shop</h1></header><p>Welcome<h1>Cider</h1>{to_html_paragraphs('First.', LONG_TEXT, 'Last.')}<div>Contact"
    assert extract_page_text(page).split("\n") == [
        "Cider",
        "First.",
        LONG_TEXT,
        "Last.",
    ]


def test_boilerplate_only_page_returns_empty_text():
    page = f"<header><h1>Shop</h1></header>{''.join(BOILERPLATE)}<div><p>Contact us</p><p>Imprint</p></div>"
    assert extract_page_text(page) == ""


def test_teaser_is_not_selected_as_main_content():
    assert (
        extract_page_text(
            f"<div>{to_html_paragraphs(LONG_TEXT, OTHER_LONG_TEXT)}</div><article>Read on</article>"
        )
        == f"{LONG_TEXT}\n{OTHER_LONG_TEXT}"
    )


def test_decodes_entities_once_and_strips_inline_tags_without_adding_spaces():
    page = "<ARTICLE><P> caf&eacute;\n\t<b>cr<i>&#232;</b>me &amp;lt; &#x1F600;<br>1 < 2<p><a href=x>see</a> the notes"
    assert extract_page_text(page) == "café crème &lt; 😀\n1 < 2\nsee the notes"


def test_parses_long_deeply_nested_pages_without_truncation():
    page = (
        "<div>" * 30_000
        + "</span>" * 30_000
        + "<article>"
        + f"<p><b>{MEDIUM_TEXT}" * 20_000
        + "&#"
        + "9" * 5_000
    )
    assert extract_page_text(page) == "\n".join([MEDIUM_TEXT] * 20_000) + "\ufffd"


def test_ignores_markup_in_attributes_comments_and_scripts():
    hidden = "<!-- <p>a --><SCRIPT>'</p><!--'</Script ><![if x]><i title='>' HIDDEN>b</i><svg/><script src='c'/>"
    assert (
        extract_page_text(f'<article><p title="<p>" lang=en>One {hidden}two<br/>three')
        == "One two\nthree"
    )


@pytest.mark.parametrize("opening", ["<a ", "<a b='", "<!--", "<?", "<style></"])
def test_parsing_stops_at_unterminated_markup(opening):
    assert (
        extract_page_text(to_html_paragraphs(LONG_TEXT) + opening * 200_000)
        == LONG_TEXT
    )


TAGS = "p a li ul td tr h1 br main article nav form script title html body blockquote div header".split()
FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<![x",
    "<!--",
    "<?",
    "&#",
    "<",
    ">",
    "x",
    LONG_TEXT,
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_extraction_preserves_all_rows_and_other_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, to_html_paragraphs(LONG_TEXT)),
        (3, LINKS),
        (3, LINKS),
    ]
    pages_df = make_df(spark, "page_id long, html string", rows).withColumns(
        {"text": lit(7), "n_chars": lit("x")}
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, "" if page_id else LONG_TEXT, "x") for page_id, _ in rows],
    )
