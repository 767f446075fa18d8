"""Tests that extraction returns the full article without boilerplate. All pages are synthetic."""

import html
import math
import re
from random import Random

import pytest

from depositlens.llm import main_text as extraction
from depositlens.llm.jobs import page_articles, read_corpus_table
from depositlens.llm.main_text import (
    composite_density,
    extract_main_text,
    extract_article,
)
from tests.llm.corpora import generate_random_words, table, write_corpus
from tests.support.comparing import to_multiset, collect_rows

RNG = Random(1)
PARAGRAPHS = [" ".join(generate_random_words(RNG, count)) for count in (60, 2, 45, 80)]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_HALVES_HTML = [
    "".join(f"<p>{p}</p>" for p in half) for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
]
LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_random_words(RNG, 8)
)
ASIDE_TEXT = " ".join(generate_random_words(RNG, 20))
LONG_TEXT = " ".join(generate_random_words(RNG, 400))
ADVERT_HTML = (
    '<div><span><img src="a.png"></span><span>Buy</span><span>now</span><i></i></div>'
)

LAYOUTS = {
    "semantic tags": f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style>
        <script>var end = "</p>";</script></head><body><header><h1>Site</h1>{ASIDE_TEXT}</header>
        <nav><ul>{LINKS_HTML}</ul></nav><article><header><h1>Headline</h1></header>{ARTICLE_HTML}
        <footer>{ASIDE_TEXT}</footer></article><aside>{ASIDE_TEXT}</aside><footer>{ASIDE_TEXT}</footer>""",
    "named divs": f"""<div id="header">{ASIDE_TEXT}</div><div class="page has-sidebar">
        <div class="post"><h1>Headline</h1><div class="body">{ARTICLE_HTML}</div></div>
        <div class="rightSidebar"><p>{LONG_TEXT}</p></div></div>
        <div class="cookie-bar">{ASIDE_TEXT}</div>""",
    "unnamed divs": f"""<div><ul>{LINKS_HTML}</ul></div><div>{ASIDE_TEXT}</div><div><div><h2>Headline</h2>
        {ARTICLE_HTML}</div><div><p>{ASIDE_TEXT}</p><ul>{LINKS_HTML}</ul></div></div><div>{ASIDE_TEXT}</div>""",
    "unnamed comments": f"""<div class="a"><h1>Headline</h1>{ARTICLE_HTML}</div><div class="b">
        {f'<div><a href="/u">name</a><p>{ASIDE_TEXT}</p><a href="/r">answer</a></div>' * 6}</div>""",
    "long unnamed comments": f"""<div><h1>Headline</h1>{ARTICLE_HTML}<div><h3>Readers say</h3>
        {f'<div><b>name</b><p>{LONG_TEXT}</p></div>' * 9}</div></div>""",
    "many unnamed boxes": f"""{f'<div>{ASIDE_TEXT}</div>' * 12}<div class="x3ad9f"><h1>Headline</h1>
        {ARTICLE_HTML}<div><a href="/buy">{ASIDE_TEXT}</a></div></div>""",
    "paragraphs as divs": f"""<ul>{LINKS_HTML}</ul><div><div>Headline</div>
        {ARTICLE_HTML.replace('p>', 'div>')}</div><div>{ASIDE_TEXT}</div>""",
    "long comments": f"""<main><h1>Headline</h1>{ARTICLE_HTML}<section id="comments">
        {f'<article><p>{LONG_TEXT}</p></article>' * 3}</section></main>""",
    "furniture inside": f"""<article><h1>Headline</h1>{ARTICLE_HALVES_HTML[0]}<div class="ad">{ASIDE_TEXT}</div>
        <!-- {ASIDE_TEXT} --><form><label>{ASIDE_TEXT}</label><input></form><p hidden>{ASIDE_TEXT}</p>
        <p style="display: none">{ASIDE_TEXT}</p><ul>{LINKS_HTML}</ul>{ARTICLE_HALVES_HTML[1]}</article>""",
    "split in parts": f"""<ul>{LINKS_HTML}</ul><div><h1>Headline</h1><div class="t">{ARTICLE_HALVES_HTML[0]}</div>
        <div><ul>{LINKS_HTML}</ul></div><div class="t">{ARTICLE_HALVES_HTML[1]}</div></div>""",
    "layout table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>Headline</h1>{ARTICLE_HTML}<td>{ASIDE_TEXT}
        <tr><td>{ASIDE_TEXT}</table>""",
    "loose text": f"<ul>{LINKS_HTML}</ul><div>Headline<br>{'<br><br>'.join(PARAGRAPHS)}</div><p>{ASIDE_TEXT}",
    "wrapped in a form": f"<form><nav>{LINKS_HTML}</nav><div><h1>Headline</h1>{ARTICLE_HTML}</div></form>",
    "no end tags": f"<nav>{LINKS_HTML}</nav><div><h1>Headline</h2><p><b>{'<p>'.join(PARAGRAPHS)}",
    "no container": f"<h1>Headline</h1>{ARTICLE_HTML}",
    "a class that speaks of comments": f"""<ul>{LINKS_HTML}</ul><div>{ASIDE_TEXT}</div>
        <article class="post comments-open"><h2>Headline</h2>{ARTICLE_HTML}</article>""",
    "all in a form": f"<form><ul>{LINKS_HTML}</ul><div><h2>Headline</h2>{ARTICLE_HTML}</div></form>",
    "a class that speaks of a sidebar": f"""<ul>{LINKS_HTML}</ul><h1>Headline</h1>
        <div class="content sidebar-right">{ARTICLE_HTML}</div><div class="sidebar"><p>{ASIDE_TEXT}</div>""",
    **{
        f"thin advert in {tag}, {position}": f"<ul>{LINKS_HTML}</ul><{tag}><h1>Headline</h1>{body}</{tag}>"
        for tag in ("article", "div", "main")
        for position, body in {
            "among paragraphs": ADVERT_HTML.join(ARTICLE_HALVES_HTML),
            "beside them": f"<div>{ARTICLE_HTML}</div>{ADVERT_HTML}",
        }.items()
    },
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == ["Headline", *PARAGRAPHS]


def test_drops_sibling_section_below_density_threshold():
    sparse_html = "<i></i>" * 30 + "thin"
    sections = "".join(
        f'<div class="t">{section}</div>'
        for section in (ARTICLE_HTML * 5, sparse_html, ARTICLE_HTML)
    )
    assert (
        extract_article(
            f"<ul>{LINKS_HTML}</ul>{sections}<div>{ASIDE_TEXT}</div>"
        ).split("\n")
        == PARAGRAPHS * 6
    )


@pytest.mark.parametrize(
    "lead",
    [
        '<div class="lead">{}</div>',
        "<div><p>{}</p></div>",
        "<section><p>{}</p></section>",
    ],
)
@pytest.mark.parametrize(
    "wrapper", ["{}", f"<div>{{}}<ul>{LINKS_HTML}</ul></div>"], ids=["by", "above"]
)
def test_keeps_dense_section_regardless_of_class_and_depth(lead, wrapper):
    body = wrapper.format(f'<div class="body">{ARTICLE_HTML * 5}</div>')
    sparse_html = f'<div class="end">{"<i></i>" * 30}thin</div>'
    page = f"<ul>{LINKS_HTML}</ul>{lead.format(PARAGRAPHS[2])}{body}{sparse_html}<div>{ASIDE_TEXT}</div>"
    assert extract_article(page).split("\n") == [PARAGRAPHS[2], *PARAGRAPHS * 5]


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    ("part", "titles"),
    [
        ('<div class="s"><b>{}</b><p>{}</p></div>', [f"Step {n}" for n in range(1, 6)]),
        ('<div><p class="q">{}</p><p>{}</p></div>', ["Why?", "How much?", "And then?"]),
        ("<div><span>{}</span><p>{}</p></div>", ["Monday", "Tuesday"]),
        (
            '<section id="{0}"><h2>{0}</h2><p>{1}</p></section>',
            ["side-effects", "market-share", "related-work", "social-history"],
        ),
    ],
)
def test_keeps_content_that_resembles_boilerplate(tag, part, titles):
    sections = "".join(part.format(title, ASIDE_TEXT) for title in titles)
    page = f"<ul>{LINKS_HTML}</ul><{tag}><h1>Headline</h1>{ARTICLE_HTML}<div>{sections}</div></{tag}>"
    lines = [line for title in titles for line in (title, ASIDE_TEXT)]
    assert extract_article(page).split("\n") == ["Headline", *PARAGRAPHS, *lines]


def generate_random_tree(rng, depth=0):
    """Build a (tag, children) tree with no ids, classes or links, so only density identifies the article."""
    if depth == 3 or (depth and rng.random() < 0.5):
        tag, sizes = rng.choice([("p", range(40, 90)), ("span", range(3))])
        texts = (
            " ".join(generate_random_words(rng, size))
            for size in rng.choices(sizes, k=6)
        )
        return "div", [(tag, [text]) for text in texts] * (1 if tag == "p" else 5)
    tag = "div" if depth else rng.choice(["article", "div", "main"])
    return tag, [generate_random_tree(rng, depth + 1) for _ in range(rng.randint(2, 3))]


def markup(node):
    """Render a tree as HTML, with arbitrary classes so siblings do not look like templated posts."""
    if isinstance(node, str):
        return node
    content = "".join(map(markup, node[1]))
    return f'<{node[0]} class="c{len(content)}">{content}</{node[0]}>'


def reference_main_text(body):
    """Return the text blocks selected by a naive recursion over densities and density sums."""

    def child_elements(node):
        return [child for child in node[1] if not isinstance(child, str)]

    def count_chars(node):
        return len(node) if isinstance(node, str) else sum(map(count_chars, node[1]))

    def count_tags(node):
        return sum(1 + count_tags(child) for child in child_elements(node))

    def density(node):
        return composite_density(
            count_chars(node), 0, count_tags(node), 0, extraction.MIN_LINK_RATIO
        )

    def list_paths(node):
        return [
            [node],
            *(
                [node, *path]
                for child in child_elements(node)
                for path in list_paths(child)
            ),
        ]

    def extract_blocks(node, in_content):
        in_content, is_dense = (
            in_content or node is content_path[-1],
            density(node) >= threshold,
        )
        tag = node[1][0][0]
        texts = [child[1][0] for child in node[1]]
        if not is_dense and (tag == "span" or not in_content):
            return []
        if tag in ("p", "span"):
            return texts if tag == "p" else ["".join(texts)]
        in_content = in_content or not any(
            node is ancestor for ancestor in content_path
        )
        return [text for child in node[1] for text in extract_blocks(child, in_content)]

    content_path = max(
        list_paths(body), key=lambda path: sum(map(density, child_elements(path[-1])))
    )
    threshold = min(map(density, content_path))
    return extract_blocks(body, False)


def test_density_selection_matches_reference(monkeypatch):
    rng = Random(2)
    boilerplate = ("div", [("span", ["x"])] * 20)
    trees = [
        ("body", [boilerplate, generate_random_tree(rng), boilerplate])
        for _ in range(60)
    ]
    expected = {markup(tree): "\n".join(reference_main_text(tree)) for tree in trees}
    expected = {page: text for page, text in expected.items() if "</p>" in page}

    def count_matches():
        return sum(extract_article(page) == text for page, text in expected.items())

    assert count_matches() == len(expected) > 50
    for constant in (0.0, 1.0):
        monkeypatch.setattr(
            extraction, "composite_density", lambda *_, value=constant: value
        )
        assert count_matches() < len(expected) / 10


def test_decodes_entities_and_normalizes_whitespace():
    page = """<article><p>  Fish &amp;\n\t<b>chi</b>ps &#x263A;&nbsp;&lt;b&gt; <a href="/">here</a>
        </p><p> </p><ul><li>one<li>two</ul>
        <blockquote>said<p>twice</p>over</blockquote></article>"""
    assert (
        extract_article(page) == "Fish & chips ☺ <b> here\none\ntwo\nsaid\ntwice\nover"
    )


@pytest.mark.parametrize(
    "unfinished", ["<a ", "<a b='", "<!--", "<![", "<script>", "</"]
)
def test_parses_unterminated_markup_in_linear_time(unfinished):
    assert extract_article("<p>kept</p>" + unfinished * 200_000) == "kept"


def test_handles_stray_brackets_and_oversized_character_references():
    page = f"""<P title="a > b" data-x='<p>'>1 < 2<svg/> <a href=/x/>&#{"0" * 9000}65;</a>
        <SCRIPT>if (a<b) "<!--"</script >&#{"9" * 9000};<!-->!<span CLASS=ad>buy</span>"""
    assert extract_article(page) == "1 < 2 A \N{REPLACEMENT CHARACTER}!"


def test_density_matches_formula_and_decreases_with_links():
    expected = (
        100
        / 4
        * math.log(100 / 20 * 4 / 2, math.log(100 / 80 * 20 + 0.1 * 100 + math.e))
    )
    assert composite_density(100, 20, 4, 2, 0.1) == pytest.approx(expected)
    assert (
        composite_density(100, 0, 4, 0, 0.1)
        > expected
        > composite_density(100, 100, 4, 4, 0.1)
    )


def test_edge_case_pages(spark, tmp_path):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "no markup 😀", "no markup 😀"),
        (4, "<nav>only</nav><footer>furniture</footer>", ""),
        (5, "<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        (6, "<![odd[x]]><p class>a<p id=''>b", "a\nb"),
        (7, "<p>line</p>" * 30_000, "\n".join(["line"] * 30_000)),
        (
            8,
            f"<article>{'<p>one' * 20}</article><article>{'<p>two' * 20}",
            "\n".join(["one"] * 20),
        ),
    ] * 2
    data_dir = write_corpus(
        spark, tmp_path, pages=[(page_id, None, page) for page_id, page, _ in cases]
    )
    expected = [(page_id, None, text, len(text)) for page_id, _, text in cases]
    assert to_multiset(page_articles(spark, data_dir)) == to_multiset(expected)
    assert extract_main_text(table(spark, "pages", [])).count() == 0


def test_extracts_article_element_from_generated_pages(spark, sample_book):
    def get_article_text(page):
        blocks = re.split(
            r"<[^>]+>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = collect_rows(
        read_corpus_table(spark, sample_book, "pages").select("page_id", "html")
    )
    actual = dict(
        collect_rows(page_articles(spark, sample_book).select("page_id", "text"))
    )
    assert actual == {page_id: get_article_text(page) for page_id, page in pages}
