"""Tests for exact article text extraction from different HTML layouts. All sites are synthetic."""

import random

import pytest

from snapstrata.llm import html_extraction
from snapstrata.llm.html_extraction import infer_templates, extract_articles
from snapstrata.llm.html_page import Page
from snapstrata.llm.html_template import Template
from snapstrata.sources.literal import literal_rows
from tests.llm.corpus import WORDS
from tests.support import values

LAYOUTS = {
    "semantic": """<header><h1>The Daily Test</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1><p>By {name}</p></header>{paragraphs}<div class="share-bar">{name}</div>
        <p>Subscribe for more stories like this.</p></article>
        <section id="comments"><article><p>{chatter}</p></article></section></main><footer>{name}</footer>""",
    "nameless": """<div class="a1">{menu}</div><div class="b2">{legal}</div>
        <div class="c3"><div class="d4 post-{number}">
        <h1>{title}</h1><div class="e5">{paragraphs}<div class="f6">{advert}</div><ul class="g7">{menu}</ul></div></div>
        <div class="h8">{remarks}</div></div><div class="i9"><p>{name}</p></div>""",
    "tables": """<form action="/"><table><tr><td class="left">{menu}<td class="middle"><h1>{title}</h1>{paragraphs}
        <tr><td class="bottom">{advert}</table></form>""",
}
SHARED_QUOTE = "A sentence that many of the articles quote."


def generate_site(layout, num_pages, seed):
    """Yield a (url, html, expected article text) tuple for each page."""
    rng = random.Random(seed)

    def sample_words(min_words, max_words):
        return " ".join(rng.choices(WORDS, k=rng.randint(min_words, max_words)))

    for page_number in range(num_pages):
        title, *paragraphs = [
            sample_words(3, 6),
            *(sample_words(10, 40) for _ in range(rng.randint(1, 5))),
        ]
        paragraphs += [SHARED_QUOTE] * (page_number % 3 > 0)
        html = LAYOUTS[layout].format(
            title=title,
            number=page_number,
            paragraphs="".join(
                f"<p>{text}" + rng.choice(["", "</p>"]) for text in paragraphs
            ),
            menu="".join(
                f'<li><a href="/{i}">{sample_words(1, 4)}</a>' for i in range(6)
            ),
            name=sample_words(2, 3),
            chatter=sample_words(300, 400),
            legal="We use cookies. " * 80,
            advert=rng.choice(["Buy one thing.", "Buy another thing."]),
            remarks="".join(
                f'<div class="j0"><b>{sample_words(1, 1)}</b><p>{sample_words(20, 40)}</div>'
                for _ in range(page_number % 9)
            ),
        )
        yield f"https://{layout}.example.org/{seed}/{page_number}", html, "\n".join(
            [title, *paragraphs]
        )


def make_pages(spark, rows):
    return literal_rows(
        spark,
        [(i, *row[:2]) for i, row in enumerate(rows)],
        "page_id long, url string, html string",
    )


def test_templates_remove_boilerplate_not_identifiable_from_markup(spark):
    train_pages, test_pages = (
        [row for layout in LAYOUTS for row in generate_site(layout, count, count)]
        for count in (30, 2)
    )
    templates = infer_templates(make_pages(spark, train_pages))
    actual = values(
        extract_articles(make_pages(spark, train_pages + test_pages), templates),
        "page_id",
        "text",
        "n_chars",
    )
    assert [row[1:] for row in actual] == [
        (article, len(article)) for *_, article in train_pages + test_pages
    ]
    assert not any(
        Template().article(Page(html)) == article
        for url, html, article in train_pages
        if "tables" not in url
    )


@pytest.mark.parametrize("is_template_large", [False, True])
def test_infers_templates_for_rare_layouts_on_large_host(
    spark, monkeypatch, is_template_large
):
    if is_template_large:
        monkeypatch.setattr(html_extraction, "_WHOLE_TEMPLATE_BYTES", 0)
    pages = [
        *generate_site("tables", 700, 1),
        *generate_site("nameless", 30, 30),
        *generate_site("semantic", 30, 30),
    ]
    rows = [("//large.example.org", html) for _, html, _ in pages]
    actual = values(extract_articles(make_pages(spark, rows)), "page_id", "text")
    assert (
        sum(
            text != article
            for (_, text), (*_, article) in zip(actual, pages, strict=True)
        )
        == 0
    )


def test_preserves_recurring_content_items_and_unique_items_in_boilerplate_lists(spark):
    rows, expected = [], []
    for i in range(200):
        title, text = (
            f"Dish {i}",
            f"How to cook dish {i}, slowly and with a great deal of care.",
        )
        ingredients = [f"Ingredient {(i + offset) % 200}" for offset in range(5)]
        offers = [
            f"Offer {(i + offset) % 7}, which is only valid for today."
            for offset in range(5)
        ]
        unique_items = [f"No. {i}"]
        for host, items, expected_items in (
            ("recipes", ingredients, ingredients),
            ("offers", offers + unique_items, unique_items),
        ):
            rows.append(
                (
                    f"//{host}.example.org",
                    f"<article><h1>{title}</h1><p>{text}<ul><li>{'<li>'.join(items)}",
                )
            )
            expected.append("\n".join([title, text, *expected_items]))
    actual = values(extract_articles(make_pages(spark, rows)), "page_id", "text")
    assert (
        sum(
            text != article for (_, text), article in zip(actual, expected, strict=True)
        )
        == 0
    )


def test_preserves_paragraphs_on_host_with_mostly_duplicate_articles(spark):
    bodies = [f"Story {i % 3 if i < 36 else i} goes on and on." for i in range(40)]
    rows = [
        ("//reprints.example.org", f"<div><h1>Headline {i}</h1><p>{body}")
        for i, body in enumerate(bodies)
    ]
    texts = [
        text
        for _, text in values(
            extract_articles(make_pages(spark, rows)), "page_id", "text"
        )
    ]
    assert texts == [f"Headline {i}\n{body}" for i, body in enumerate(bodies)]


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate(spark):
    article_lines = [
        "One headline",
        "A first paragraph that every version has.",
        "And a second one, just as constant.",
    ]
    versions = [article_lines + [f"Update {i}."] * (i > 0) for i in range(6)]
    rows = [
        (
            "//versions.example.org",
            f"<article><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}",
        )
        for lines in versions
    ]
    other_articles = [
        [f"Headline {i}", f"Quite another story, number {i}."] for i in range(8)
    ]
    rows += [
        ("//reprint.example.org", f"<article><h1>{title}</h1><p>{text}")
        for title, text in other_articles
    ]
    rows += [
        (
            "//reprint.example.org",
            "<article><h1>{}</h1><p>{}<blockquote>{}".format(*article_lines),
        )
    ] * 4
    texts = [
        text
        for _, text in values(
            extract_articles(make_pages(spark, rows)), "page_id", "text"
        )
    ]
    assert texts == [
        "\n".join(lines) for lines in (*versions, *other_articles, *[article_lines] * 4)
    ]


def test_handles_edge_case_rows_and_host_with_identical_pages(spark):
    duplicate_html = "<div><h1>Title</h1><p>The same on every page.</p></div>"
    rows = [
        (None, "<p>No address"),
        ("not a url", None),
        *[("http://copies.example.org/", duplicate_html)] * 6,
    ]
    pages_df = make_pages(spark, rows).selectExpr(
        "nullif(page_id, 2) AS page_id", "url", "html", "1 AS text", "2 AS host"
    )
    texts = [
        text
        for _, text in values(
            extract_articles(pages_df.union(pages_df.limit(1))), "page_id", "text"
        )
    ]
    assert texts == [
        "Title\nThe same on every page.",
        "No address",
        "No address",
        "",
        *[texts[0]] * 5,
    ]
    assert extract_articles(pages_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("html", "article"),
    [
        ("", ""),
        ("<nav>Home</nav><div class='ad'>Buy</div><footer>Legal</footer>", ""),
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        (
            "<P>caf&eacute; &lt;b&gt;\n &#x41;<B>un</B>broken<BR>next",
            "café <b> Aunbroken\nnext",
        ),
        (
            '<script>x="</p>"</script><!-- <p>no --><p title="a>b">yes</p><style>p{}',
            "yes",
        ),
        (
            "<p>a <a href=/>link</a> <span hidden>no <span>thing</span> here</span>too<button>Go</button>",
            "a link too",
        ),
        (
            "<article><h1>T</h1><section><p>1</section><section><ul><li>a<li>b</ul></section><form>Mail",
            "T\n1\na\nb",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul><p>Bare text.",
            "Bare text.",
        ),
        (
            "<div class='post has-comments'><h2 id=related-work>A</h2><pre>b <i class=comment># c</i></pre>",
            "A\nb # c",
        ),
        (
            "<main><h1>T</h1><section id=a>One.</section><section id=b>Two, longer.</section>",
            "T\nOne.\nTwo, longer.",
        ),
        (
            "<div><h1>T</h1><div id=a>The story.</div><div class=b>Nice!</div><div class=b>No.</div>",
            "T\nThe story.",
        ),
        (
            "<article><h1>T</h1><p>Short.</article><article class=b><h2>More</h2><p>Teaser.</article>",
            "T\nShort.",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        ("<p><b>x" * 50_000, "\n".join("x" * 50_000)),
    ],
    ids=lambda text: ascii(text[:20]),
)
def test_falls_back_to_markup_heuristics_without_template(html, article):
    assert Template().article(Page(html)) == article
