"""Tests for wrapper inference and main-text extraction. All sites and pages are synthetic."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.articles import article_texts
from starmart.llm.extraction import extract_main_text, infer_host_wrappers
from starmart.llm.markup import TEXT, Node, parse_blocks
from starmart.llm.wrappers import infer_wrapper
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import corpus

PAGE_SCHEMA = "page_id bigint, url string, html string"
COOKIE_NOTICE = "We keep small files on your device to remember what you like. Reading on means yes."

# Each site maps to its (page, paragraph, reader comment) HTML templates.
SEMANTIC_SITE_TEMPLATES = {
    "semantic": (
        """<!DOCTYPE html><head><title>{title}</title><script>x="<p>no</p>"</script></head><body>
        <header><h1>The Site</h1><nav>{menu}</nav></header><div class="cookie-note">{notice}</div>
        <main><article><header><h1>{title}</h1></header>{start}<div class="ad">{advert}</div>{rest}
        <footer>{advert}</footer></article><section id="comments">{comments}</section></main>
        <aside>{advert}</aside><form><label>Mail</label><input></form><footer>{notice}</footer>""",
        "<p>{}</p>",
        "<article><b>{}</b><p>{}</p></article>",
    ),
    "in one form": (
        """<form><div class="page has-sidebar"><div id="mainMenu">{menu}</div>
        <div class="post-header"><h1>{title}</h1></div><div class="text">{start}{rest}</div>
        <div class="commentList">{comments}</div><div class="sidebar">{advert}</div></div>
        </form>""",
        "<P>{}",
        "<div><i>{}</i> {}</div>",
    ),
}
OPAQUE_SITE_TEMPLATES = {
    "meaningless classes": (
        """<div class="a1">{menu}</div><div class="a2"><p>{notice}</p></div><div class="a3">
        <div class="a4"><h1>{title}</h1><div class="a5">{start}<div class="a6">Paid content</div>
        {rest}{menu}<p class="a7">{notice}</p></div><div class="a8"><h3>Talk</h3>{comments}</div>
        </div><div class="a9"><p>{advert}</p>{menu}</div></div><div class="b1">{notice}</div>""",
        "<p>{}</p>",
        '<div class="c1"><div class="c2">{}</div><p>{}</p></div>',
    ),
    "bare divs": (
        """<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{start}{rest}</div>
        <div><ul>{comments}</ul></div><div><p>{notice}</p></div>""",
        "<div>{}</div>",
        "<li><h5>{}</h5><p>{}</p></li>",
    ),
    "table layout": (
        """<table><tr><td>{menu}<td><h2>{title}</h2>{start}{rest}<td>{advert}
        <tr><td><p>{notice}</table>""",
        "<p>{}</p>",
        "",
    ),
    "sections": (
        """<div class="x">{menu}</div><div class="y"><h1>{title}</h1><section>{start}</section>
        <section>{rest}</section></div><div class="z">{notice}</div>""",
        '<p class="t">{}</p>',
        "",
    ),
    "lead and captions": (
        """<div class="k"><h1>The Site</h1>{menu}</div><div class="m"><h2>{title}</h2>
        <div class="l">{start}</div><div class="b"><div class="c"><small>Advertisement</small>
        <p>{advert}</p></div>{rest}</div><div class="q"><h3>9 Replies</h3>{comments}</div></div>""",
        "<p>{}</p>",
        "<p><b>{}</b> {}</p>",
    ),
    "line breaks": (
        """<header>{menu}</header><div class="n"><header><h1>{title}</h1></header>{start}{rest}
        <div class="o"><a href="/buy">{advert}</a></div></div>""",
        "{}<br> <br/>",
        "",
    ),
}


def generate_page(
    rng: random.Random, templates: tuple[str, str, str]
) -> tuple[str, str]:
    """Generate a page from a site's templates and return its HTML and expected main text."""
    page_template, paragraph_template, comment_template = templates
    title = corpus.prose(rng, 1)
    paragraphs = [corpus.prose(rng, 4) for _ in range(rng.randint(2, 7))]
    links = "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in corpus.words(rng, 6)
    )
    authors = corpus.words(rng, rng.choice([0, 1, 3, 9]))
    html = page_template.format(
        title=title,
        start=paragraph_template.format(paragraphs[0]),
        rest="".join(map(paragraph_template.format, paragraphs[1:])),
        menu=f"<ul>{links}</ul>",
        notice=COOKIE_NOTICE,
        advert=corpus.prose(rng, 1),
        comments="".join(
            comment_template.format(name, corpus.prose(rng, 3)) for name in authors
        ),
    )
    return html, "\n\n".join([title, *paragraphs])


def token_stream(node: Node) -> str:
    child_tokens = "".join(map(token_stream, node.children))
    return TEXT if node.tag == TEXT else f"<{node.label}>{child_tokens}</{node.tag}>"


def test_wrapper_infers_text_slots_and_optional_and_repeated_groups():
    pages = ["<h1>A</h1><ul><li>x</ul>", "<h1>B</h1><p>new</p><ul><li>y<li>z</ul>"]
    expected = "<body><h1>#text</h1>(<p>#text</p>)?<ul>(<li>#text</li>)+</ul></body>"
    assert str(infer_wrapper(map(parse_blocks, pages))) == expected


HTML_FRAGMENTS = "<div> </div> <p> </p> <ul> <li> </ul> <h1> <td> <nav> </nav> <article> <a> x y".split()
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=12).map("".join)


@given(st.lists(TAG_SOUP, min_size=1, max_size=5))
def test_inferred_wrapper_matches_every_input_page(markup):
    pages = list(map(parse_blocks, markup))
    wrapper = str(infer_wrapper(pages))
    assert "|" not in wrapper and all(
        re.fullmatch(wrapper, token_stream(page)) for page in pages
    )
    assert len(article_texts(pages)) == len(pages)


@pytest.mark.parametrize("count", [4, 40])
@pytest.mark.parametrize("site", SEMANTIC_SITE_TEMPLATES | OPAQUE_SITE_TEMPLATES)
def test_extracts_article_without_boilerplate(site, count):
    rng = random.Random(count)
    templates = (SEMANTIC_SITE_TEMPLATES | OPAQUE_SITE_TEMPLATES)[site]
    markup, expected = zip(*[generate_page(rng, templates) for _ in range(count)])
    assert article_texts(list(map(parse_blocks, markup))) == list(expected)


@pytest.mark.parametrize("site", SEMANTIC_SITE_TEMPLATES)
def test_extracts_article_from_single_page_host(site):
    for seed in range(10):
        html, expected = generate_page(
            random.Random(seed), SEMANTIC_SITE_TEMPLATES[site]
        )
        assert article_texts([parse_blocks(html)]) == [expected]


def test_paragraph_shared_by_all_pages_is_treated_as_boilerplate():
    rng = random.Random(5)
    templates = ("<h1>{title}</h1>{start}{rest}<p>{notice}", "<p>{}", "")
    markup, expected = zip(*[generate_page(rng, templates) for _ in range(8)])
    assert article_texts(list(map(parse_blocks, markup))) == list(expected)


def test_handles_host_with_multiple_templates_and_near_duplicates():
    rng = random.Random(3)
    pages = [
        generate_page(rng, site)
        for site in [*(SEMANTIC_SITE_TEMPLATES | OPAQUE_SITE_TEMPLATES).values()] * 8
    ]
    pages += [(f"{pages[0][0]}<!-- {i} -->", pages[0][1]) for i in range(60)]
    assert article_texts([parse_blocks(html) for html, _ in pages]) == [
        text for _, text in pages
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&lt;i&gt;\n\t c</p>", "a &amp; b é<i> c"),
        ("<p>un<b>bro</b>ken<br>line<p title='a>b'>1 < 2", "unbroken line\n\n1 < 2"),
        (
            "<p>a<!-- <p>b --> c<button>Buy</button><span hidden>d<span>e</span>f</span>",
            "a c",
        ),
        ("<p>a<style>p{}</style></p><script>never closed <p>b", "a"),
        (
            "<p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        ("no markup at all", "no markup at all"),
        ("<nav>only a menu</nav>", ""),
        pytest.param("<div>" * 5_000 + "deep", "deep", id="deep"),
        pytest.param("<p>a<h2>b</h2>" * 20_000, "\n\n".join("ab" * 20_000), id="long"),
    ],
)
def test_extracts_text_from_edge_case_markup(html, expected):
    assert article_texts([parse_blocks(html)]) == [expected]


@pytest.mark.parametrize("depth", [100, 3_000])
@pytest.mark.parametrize("closing", ["", "</div>"])
def test_removes_boilerplate_from_deeply_nested_pages(depth, closing):
    rng = random.Random(7)
    markup, expected = zip(
        *[generate_page(rng, SEMANTIC_SITE_TEMPLATES["semantic"]) for _ in range(3)]
    )
    pages = [parse_blocks("<div>" * depth + html + closing * depth) for html in markup]
    assert article_texts(pages) == list(expected)
    assert str(infer_wrapper(pages)).count("<div>") == depth


@pytest.mark.parametrize("tag", ["div", "nav", "span"])
def test_deeply_nested_end_tags_do_not_close_outer_boilerplate(tag):
    nested = f"<{tag}>" * 3_000 + "x" + f"</{tag}>" * 3_000
    html = f"<article><p>story</p><{tag} class='ad'>{nested}buy</{tag}><p>end</p></article>"
    assert article_texts([parse_blocks(html)]) == ["story\n\nend"]


def test_splits_skewed_host_and_handles_edge_case_rows(scattered_spark):
    rng, rows, expected = random.Random(4), [], []
    for page_id, site in enumerate([*OPAQUE_SITE_TEMPLATES] * 12 + ["sections"] * 150):
        html, text = generate_page(rng, OPAQUE_SITE_TEMPLATES[site])
        rows.append((page_id, f"https://{site[:4]}.example.org:80/{page_id}", html))
        expected.append(text)
    rows += [rows[0], (None, None, "<p>lost"), (1, "::", None), (2, rows[0][1], "")]
    expected += [expected[0], "lost", "", ""]
    pages = corpus.with_conflicting_columns(make_df(scattered_spark, rows, PAGE_SCHEMA))
    actual = extract_main_text(pages, cohort_pages=40)
    assert_rows_equal(actual, [(*row[:2], text) for row, text in zip(rows, expected)])
    cohorts = collect_rows(
        infer_host_wrappers(pages, cohort_pages=40).filter("host = 'sect.example.org'")
    )
    assert len(cohorts) == 5 and all(
        "(<p.t>#text</p>)+" in wrapper for *_, wrapper in cohorts
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(extract_main_text(make_df(spark, [], PAGE_SCHEMA)), [])


def test_splits_pages_with_null_id_and_url_into_cohorts(scattered_spark):
    rng = random.Random(6)
    samples = [
        generate_page(rng, SEMANTIC_SITE_TEMPLATES["semantic"]) for _ in range(100)
    ]
    samples += samples[:1] * 100
    pages = make_df(
        scattered_spark, [(None, None, html) for html, _ in samples], PAGE_SCHEMA
    )
    sizes = [
        size
        for (size,) in collect_rows(
            infer_host_wrappers(pages, cohort_pages=40).select("pages")
        )
    ]
    assert sum(sizes) == 200 and max(sizes) < 60
    assert_rows_equal(
        extract_main_text(pages, cohort_pages=40),
        [(None, None, text) for _, text in samples],
    )
