"""Tests for main text extraction on synthetic HTML pages with known article content."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import random_sentences, with_conflicting_columns
from tillstar.llm.main_text import extract_main_text, main_text
from tillstar.operators.frames import create_literal_df

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><div class="cookies">{note}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="adSlot">{note}</div>
        <section id="comments">{comments}</section></article></main><aside><p>{note}</aside>
        <form><label>Your name, please:</label><textarea>Here.</textarea></form><footer>{note}""",
    "meaningless classes": """<div class="x1">{menu}</div><div class="x2">{note}</div>
        <div class="x3"><div class="x4"><h1>{title}</h1><div class="x5">{body}</div></div>
        <div class="x6"><h3>More</h3><p>{note}</p>{menu}</div><div class="x7">{comments}</div></div>
        <div class="x8"><p>{note}</p></div>""",
    "no classes": """<div>{menu}</div><div><div><h1>{title}</h1>{body}</div>
        <div><h3>More</h3><p>{note}</p></div><div>{comments}</div></div><div><p>{note}</p></div>""",
    "table": """<table><tr><td colspan=2>{note}<tr><td>{menu}<p>{note}<td><h1>{title}</h1>{body}
        </table><center>{note}</center>""",
    "misleading wrappers": """<form id="page"><div class="layout sidebar-left"><div>{menu}</div>
        <div class="post tag-social"><h1>{title}</h1>{body}<div>{menu}</div></div>
        <div class="sidebar">{comments}</div></div></form>""",
    "comments as articles": """<div><h1>{title}</h1>{body}</div>
        <div><article><p>{note}</article><article><p>{note}</article></div>""",
    "nested comments": "<article><h1>{title}</h1>{body}<article><p>{note}</article></article>",
    "teasers": """<div><article class="card"><h2><a href="/b">Next</a></h2><p>{note}</article></div>
        <article><h1><a href="/a">{title}</a></h1><section>{body}</section></article>""",
    "flat": """<div>{menu}</div><div>{note}</div><h1>{title}</h1>{body}<div>{comments}</div>
        <div><p>{note}</p></div>{menu}""",
    "one wrapper": """<div class="x1"><div class="x2">{note}</div>{menu}<h1>{title}</h1>{body}
        <div class="x3">{note}</div></div>""",
    "thread beside the text": """<div class="x1"><h1>{title}</h1>{body}
        <div class="x2"><h3>Six thoughts</h3>{comments}</div></div><div>{note}</div>""",
    "thread in the article": """<article><h1>{title}</h1>{body}
        <section><h3>Six thoughts</h3>{comments}</section></article>""",
    "second headline": """<div class="x1"><h1>{title}</h1>{body}</div>
        <div class="x2"><h1>About us</h1><p>{note}<p>{note}<p>{note}<p>{note}</div>""",
    "site name as headline": """<div class="x1"><div class="x2"><h1>Site</h1></div>{menu}
        <div class="x3"><h2>{title}</h2>{body}</div><div class="x4">{comments}</div></div>""",
    "entry header": """<header><h1>Site</h1></header><div class="post">
        <header class="entry-header"><h1>{title}</h1></header><div class="x1">{body}</div></div>""",
    "lesser heading": "<article><header><h2>{title}</h2></header>{body}</article><p>{note}",
    "state as class": """<div class="post comments-open"><h2>{title}</h2>{body}</div>
        <div class="comments">{comments}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    rng = random.Random(layout)
    for _ in range(50):
        title, *short_blocks = (
            random_sentences(rng, rng.randint(1, 6)) for _ in range(5)
        )
        paragraphs = [
            random_sentences(rng, rng.randint(40, 120))
            for _ in range(rng.randint(3, 9))
        ]
        body = "".join(f"<p>{text}" for text in paragraphs)
        body += "<h2>{}</h2><ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote>".format(
            *short_blocks
        )
        page = LAYOUTS[layout].format(
            title=title,
            body=body,
            note=random_sentences(rng, 15),
            menu="<ul>"
            + f'<li><a href="/">{random_sentences(rng, 4)}</a></li>' * 12
            + "</ul>",
            comments=f"<div><b>Reader:</b><div><p>{random_sentences(rng, 25)}</p></div></div>"
            * 6,
        )
        assert extract_main_text(page) == "\n\n".join(
            [title, *paragraphs, *short_blocks]
        )


@pytest.mark.parametrize(
    "page",
    [
        '<div><h1>{0}</h1><div class="x1"><p>{1}</div><div class="x2"><p>{2}<p>{3}<p>{4}</div>',
        '<div><h1>{0}</h1><div class="x1">By me</div><div class="x2"><p>{1}<p>{2}<p>{3}<p>{4}',
        "<div><h1>{0}</h1><p>{1}<p>{2}<section><p>{3}<h2>{4}</h2></section></div>",
        "<div><h1>{0}</h1><p>{1}<p>{2}<p>{3}<div><table><tr><td>{4}</table></div></div>",
        "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<div><p>{4}</div></article>",
    ],
)
def test_keeps_article_blocks_in_nested_containers(page):
    blocks = [
        random_sentences(random.Random(n_words), n_words)
        for n_words in (5, 50, 70, 60, 3)
    ]
    assert extract_main_text(page.format(*blocks)) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>Caf&eacute; &amp;&#32;&lt;b&gt;\n\t<i>to</i>go&#x21;", "Café & <b> togo!"),
        (
            "<p><b>One,<br>two.<br><p>Three.<br> <br>Four.",
            "One, two.\n\nThree.\n\nFour.",
        ),
        (
            '<title>T</title><script>s="</p>x"</script><style>p{}</style><!-- c --><p>A.',
            "A.",
        ),
        (
            '<p>Seen<span hidden><span>not</span> this</span>.<p style="display: none">No.',
            "Seen.",
        ),
        (
            '<p>Read <a href="/x">this</a> first, then go.</div></b>',
            "Read this first, then go.",
        ),
        (
            "<div>A long, long notice. It goes on, and on.</div><article>Hi</article>",
            "Hi",
        ),
        (
            "<div><div><p>One, two.</div><div><p>Three.</div></div>",
            "One, two.\n\nThree.",
        ),
        ('<nav>Home</nav><div class="ad">Buy now.</div><article></article>', ""),
        ("<p>Cut short.<div cla", "Cut short."),
        ("1 < 2 and no tags", "1 < 2 and no tags"),
        pytest.param(
            "&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}", id="endless reference"
        ),
        pytest.param("<div>" * 50_000 + "Deep.", "Deep.", id="deep"),
    ],
)
def test_extracted_text_matches_browser_rendering(html, text):
    assert extract_main_text(html) == text


def test_malformed_html_does_not_raise_or_add_text():
    rng = random.Random(0)
    tags = "div p h1 li ul td tr a b br article header form script".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad/>")
    ]
    fragments += ["<!-- x -->", "<![x]>", "<?x>", *[" word "] * 15]
    for _ in range(3000):
        assert set(
            extract_main_text("".join(rng.choices(fragments, k=30))).split()
        ) <= {"word"}


def test_handles_null_empty_duplicate_and_large_pages(spark):
    paragraphs = [f"Paragraph {number}, and so on." for number in range(50_000)]
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>Hi."),
        (2, "<p>Hi."),
        (3, "<p>" + "<p>".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, html string")
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, "Hi."),
        (2, "Hi."),
        (3, "\n\n".join(paragraphs)),
    ]
    assert_same_rows(pages_df.select("page_id", main_text()), expected)
    assert pages_df.limit(0).select(main_text()).collect() == []
