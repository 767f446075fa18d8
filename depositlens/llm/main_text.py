"""Extract the main text of web pages using composite text density.

Implements Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each element
gets a density: characters per tag, penalized by its link ratio. The element with the highest sum of
child densities is the main content node. The minimum density on its path to the body is the
threshold that other article sections, and nested containers, must meet.

Density alone cannot distinguish a long reader comment or a legal notice from an article, so elements
whose class, id or structure suggests boilerplate are downweighted. The densest subtree under those
weights and its ancestors are treated as content regardless of their class or id. The remaining
boilerplate candidates then count as link text and are excluded from the output.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from depositlens.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    parse_html,
)
from depositlens.llm.furniture import (
    LIKELY_BOILERPLATE_WEIGHT,
    is_semantic_boilerplate,
    is_hidden,
    get_class_id_weight,
)
from depositlens.llm.workers import Columns, map_batches

# On a page with no links, the character count would cancel out and density would depend only on tags.
MIN_LINK_RATIO = 0.05

_CONTENT_ROOT_TAGS = ("article", "body", "main")
_POST_TAGS = ("article", "div", "li")
_BYLINE_TAGS = ("address", "cite", "time")
_STRUCTURAL_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "pre",
    "table",
    "ul",
}
_HEADLINE_BONUS = 2
_LANDMARK_BONUS = 4
_MIN_MENU_LINKS = 3
_MENU_LINK_RATIO = 0.8
_UNNAMED_PART_RATIO = 0.5
_TABLE_TAGS = ("table", "tbody", "td", "tfoot", "th", "thead", "tr")
# Keywords that identify the heading of a comment thread.
_THREAD_TITLE_PATTERN = re.compile(
    r"(?i)\b(?:[ck]omm?ent|discussion|readers|repl(?:y|ies)|responses)"
)


@dataclass(slots=True)
class _ElementStats:
    """Statistics and flags for an element's subtree. `tags` and `links` exclude the element itself."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    loose_density: float = 0.0
    density_sum: float = 0.0
    weight: float = 1.0
    unseen: bool = False
    furniture: bool = False
    only_looks_posted: bool = False
    in_article: bool = False
    in_main: bool = False
    holds_headline: bool = False
    holds_main: bool = False
    holds_prose: bool = False
    holds_structure: bool = False

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars


_PageStats = dict[Element, _ElementStats]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each (`page_id`, `url`, `html`) row.

    Blocks are emitted in document order, one per line, with character references decoded and
    whitespace collapsed. Null, empty and boilerplate-only pages yield an empty string. Pages may be
    malformed and of any length or depth; ties between subtrees go to the first one.
    Null ids, null URLs and duplicate rows are preserved, and other columns are ignored. Empty input
    returns an empty DataFrame.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [extract_article(html or "") for html in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    inputs = pages.select(col("page_id").cast("long"), "url", "html")
    return map_batches(inputs, extract_batch, "page_id long, url string, text string")


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page_stats = _compute_text_stats(parse_html(html))
    _mark_boilerplate(page_stats)
    _mark_comment_threads(page_stats)
    _compute_density(page_stats)
    if any(stats.weight < 1 for stats in page_stats.values()):
        _resolve_boilerplate_candidates(page_stats)
        _compute_density(page_stats)
    blocks = (
        " ".join(block.split())
        for block in _iter_block_texts(_select_article_parts(page_stats), page_stats)
    )
    return "\n".join(filter(None, blocks))


def composite_density(
    chars: int, link_chars: int, tags: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a factor that is high with no links and 0 with only links."""
    if link_chars >= chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


def _compute_text_stats(elements: list[Element]) -> _PageStats:
    """Compute character counts and landmark flags for each visible element."""
    page_stats = {element: _ElementStats() for element in elements}
    for element in elements[1:]:
        stats, parent_stats = page_stats[element], page_stats[element.parent]
        stats.unseen = parent_stats.unseen or is_hidden(element)
        stats.in_article = parent_stats.in_article or element.tag == "article"
        stats.in_main = parent_stats.in_main or element.tag == "main"
    page_stats = {
        element: stats for element, stats in page_stats.items() if not stats.unseen
    }
    for element, stats in reversed(page_stats.items()):
        stats.chars += element.loose_chars
        if element.parent:
            parent_stats = page_stats[element.parent]
            parent_stats.chars += stats.chars
            parent_stats.holds_headline |= stats.holds_headline or element.tag == "h1"
            parent_stats.holds_main |= stats.holds_main or element.tag == "main"
    return page_stats


def _mark_boilerplate(page_stats: _PageStats) -> None:
    """Flag boilerplate by tag and role, and set weights by class and id. Article wrappers are exempt."""
    (_, body_stats), *descendants = page_stats.items()
    for element, stats in descendants:
        wraps_article = stats.holds_main or (
            stats.holds_headline and 2 * stats.chars > body_stats.chars
        )
        if not wraps_article or element.tag in ("header", "nav"):
            stats.furniture = is_semantic_boilerplate(element, stats.in_article)
            stats.weight = get_class_id_weight(element, stats.in_article)
        stats.furniture |= page_stats[element.parent].furniture


def _mark_comment_threads(page_stats: _PageStats) -> None:
    """Lower the weight of unnamed comments: after prose, siblings of one kind with a byline each.

    The steps of a guide have that shape too. So unless the bylines are signed, or a heading speaks
    of comments, the siblings only look posted, and stay if they turn out to lie in the article.
    """
    follows_prose = False
    for element, stats in page_stats.items():
        if follows_prose and not stats.furniture and len(element.children) > 1:
            posts = [
                child
                for child in element.below
                if child in page_stats and child.tag in _POST_TAGS
            ]
            is_uniform = len(posts) > 1 and len({post.kind for post in posts}) == 1
            if is_uniform and not stats.holds_headline:
                _downweight_thread(
                    element,
                    [_find_byline(post, page_stats) for post in posts],
                    page_stats,
                )
        is_prose = (
            stats.chars
            if element.tag == "p"
            else element.tag == "div" and element.loose_chars
        )
        follows_prose |= not stats.furniture and bool(is_prose)


def _find_byline(post: Element, page_stats: _PageStats) -> Element | None:
    """Return the post's first non-empty child if it looks like a byline, otherwise None.

    A byline is not a heading or plain paragraph, precedes a block, and has at most half the post's text.
    """
    parts = [
        child for child in post.below if child in page_stats and page_stats[child].chars
    ]
    if (
        len(parts) < 2
        or 2 * page_stats[parts[0]].chars > page_stats[post].chars
        or parts[0].tag in HEADING_TAGS
    ):
        return None
    # List items within an article often start with a bold term, which is not a byline.
    is_term = post.tag == "li" and parts[0].tag in ("b", "strong")
    is_sentence = parts[0].kind == ("p", None) and not parts[0].below
    is_prose = any(child.kind == ("p", None) for child in parts[0].below)
    has_body = any(part.tag in BLOCK_TAGS for part in parts[1:])
    return parts[0] if has_body and not (is_term or is_sentence or is_prose) else None


def _downweight_thread(
    thread: Element, bylines: list[Element | None], page_stats: _PageStats
) -> None:
    if not all(bylines):
        return
    has_attribution = all(
        any(
            part.tag in _BYLINE_TAGS or "href" in part.attributes
            for part in byline.subtree()
        )
        for byline in bylines
    )
    titles = (child.text() for child in thread.below if child.tag in HEADING_TAGS)
    is_confirmed = has_attribution or any(map(_THREAD_TITLE_PATTERN.search, titles))
    byline_texts = [byline.text().strip() for byline in bylines]
    is_faq_or_steps = all(
        text.endswith("?") or str(n) in text for n, text in enumerate(byline_texts, 1)
    )
    if is_confirmed or not is_faq_or_steps:
        for stats in (page_stats[byline.parent] for byline in bylines):
            stats.only_looks_posted, stats.weight = (
                stats.weight == 1 and not is_confirmed,
                LIKELY_BOILERPLATE_WEIGHT,
            )


def _compute_density(page_stats: _PageStats) -> None:
    """Compute link counts, densities and density sums in place, and flag link menus as boilerplate."""
    for stats in page_stats.values():
        stats.link_chars = stats.tags = stats.links = 0
        stats.holds_prose = stats.holds_structure = False
    for element, stats in reversed(page_stats.items()):
        stats.furniture |= (
            stats.link_chars > _MENU_LINK_RATIO * stats.chars
            and _is_menu(element, page_stats)
        )
        is_link = stats.furniture or (
            element.tag == "a" and "href" in element.attributes
        )
        if is_link:
            stats.link_chars = stats.chars
        stats.holds_structure |= element.tag in _STRUCTURAL_TAGS and stats.chars > 0
        stats.holds_prose |= stats.plain_chars > stats.link_chars and _is_paragraph(
            element, page_stats
        )
        if element.parent:
            parent_stats = page_stats[element.parent]
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.links += stats.links + is_link
            parent_stats.holds_prose |= stats.holds_prose and not is_link
            parent_stats.holds_structure |= stats.holds_structure and not is_link
    body_stats = next(iter(page_stats.values()))
    link_ratio = max(body_stats.link_chars / max(body_stats.chars, 1), MIN_LINK_RATIO)
    for element, stats in page_stats.items():
        stats.density = composite_density(
            stats.chars, stats.link_chars, stats.tags, stats.links, link_ratio
        )
        # Treat text directly inside a container as one child paragraph.
        if element.tag in CONTAINER_TAGS or element.tag == "td":
            stats.loose_density = composite_density(
                element.loose_chars, 0, 1, 0, link_ratio
            )
        stats.density_sum = stats.loose_density
        if element.parent:
            stats.furniture |= page_stats[element.parent].furniture
            page_stats[element.parent].density_sum += stats.density


def _is_menu(element: Element, page_stats: _PageStats) -> bool:
    """Return whether a link-heavy element is a list of links or a container without prose."""
    if element.tag in ("ul", "ol"):
        return page_stats[element].links >= _MIN_MENU_LINKS
    if element.tag not in ("div", "section") or page_stats[element].holds_headline:
        return False
    text_children = (
        child
        for child in element.below
        if child in page_stats and page_stats[child].plain_chars
    )
    # Boilerplate counts as link text, but must not cause the surrounding text to be dropped.
    has_boilerplate = any(
        page_stats[child].furniture for child in element.below if child in page_stats
    )
    can_drop = not (has_boilerplate and element.loose_chars)
    return can_drop and all(child.tag in HEADING_TAGS for child in text_children)


def _is_paragraph(element: Element, page_stats: _PageStats) -> bool:
    """Return whether the element is a text block, or a container with direct text and no empty children."""
    if element.tag not in CONTAINER_TAGS:
        return element.tag in TEXT_BLOCK_TAGS
    visible_children = (
        child for child in element.below if child in page_stats and child.tag != "br"
    )
    return element.loose_chars > 0 and all(
        page_stats[child].chars for child in visible_children
    )


def _resolve_boilerplate_candidates(page_stats: _PageStats) -> None:
    """Find the content node by weighted density, and flag downweighted elements off its path as boilerplate."""
    weights = {}
    for element, stats in page_stats.items():
        weights[element] = stats.weight * weights.get(element.parent, 1)
    weighted_chars = dict.fromkeys(page_stats, 0.0)
    density_sums = dict.fromkeys(page_stats, 0.0)
    for element, stats in reversed(page_stats.items()):
        weighted_chars[element] += element.loose_chars * weights[element]
        density_sums[element] += stats.loose_density * weights[element]
        if element.parent and stats.chars:
            weighted_chars[element.parent] += weighted_chars[element]
            density_sums[element.parent] += (
                stats.density * weighted_chars[element] / stats.chars
            )
    # A downweighted element needs several blocks to qualify as the article; a notice or field has only one.
    eligible = (
        e
        for e in page_stats
        if weights[e] == 1 or (page_stats[e].holds_prose and _has_multiple_blocks(e))
    )
    path = _find_densest_path(
        {element: density_sums[element] for element in eligible}, page_stats
    )

    path_elements = set(path)
    article_elements = {next(filter(_is_container, path))}
    article_elements.update(element for element in path if element.tag == "article")
    for element, stats in page_stats.items():
        if element.parent in article_elements:
            article_elements.add(element)
        is_exempt = element in path_elements or (
            stats.only_looks_posted and element in article_elements
        )
        stats.furniture |= stats.weight < 1 and not is_exempt


def _find_densest_path(
    density_sums: dict[Element, float], page_stats: _PageStats
) -> list[Element]:
    """Return the path from the element with the highest density sum up to the body.

    Scores are boosted for the parent of an `h1` and for elements within `main` or `article`.
    """

    def score(element: Element) -> float:
        stats = page_stats[element]
        has_h1_child = stats.holds_headline and any(
            child.tag == "h1" for child in element.below
        )
        bonus = _HEADLINE_BONUS if has_h1_child and element.parent else 1
        return (
            density_sums[element]
            * bonus
            * (_LANDMARK_BONUS if stats.in_main or stats.in_article else 1)
        )

    path = [
        max(
            (element for element in density_sums if not page_stats[element].furniture),
            key=score,
        )
    ]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _select_article_parts(page_stats: _PageStats) -> list[Element | str]:
    """Return the article's subtrees in document order, flagging low-density containers as boilerplate."""
    path = _find_densest_path(
        {element: stats.density_sum for element, stats in page_stats.items()},
        page_stats,
    )
    threshold = min(page_stats[element].density for element in path)
    for element, stats in page_stats.items():
        is_low_density = element.tag in CONTAINER_TAGS and stats.density < threshold
        stats.furniture |= is_low_density and not (
            stats.holds_prose or stats.holds_structure
        )

    # A paragraph, list or table is only part of an article, so start from its enclosing container.
    content = _unwrap_article(next(filter(_is_container, path)), page_stats)
    while (
        content.tag not in _CONTENT_ROOT_TAGS
        and page_stats[content.parent].chars == page_stats[content].chars
    ):
        content = content.parent
    parts, current = deque([content]), content
    while current.tag not in _CONTENT_ROOT_TAGS:
        selected = [
            part
            for part in current.parent.children
            if part is current
            or _is_article_continuation(content, part, page_stats, threshold)
        ]
        index = selected.index(current)
        parts.extendleft(reversed(selected[:index]))
        parts.extend(selected[index + 1 :])
        current = current.parent
    return list(parts)


def _unwrap_article(content: Element, page_stats: _PageStats) -> Element:
    """Descend from a wrapper to the article, since sibling containers can make a wrapper outscore a short one.

    The article is a multi-block container that has the headline or most of the text, with no sibling
    paragraphs and no similar sibling of the same class.
    """
    while content.tag != "article" and not content.loose_chars:
        text_children = [
            child
            for child in content.below
            if child in page_stats and page_stats[child].plain_chars
        ]
        if not text_children or not all(
            child.tag in CONTAINER_TAGS for child in text_children
        ):
            break
        largest = max(text_children, key=lambda child: page_stats[child].plain_chars)
        is_dominant = (
            page_stats[largest].holds_headline
            or 2 * page_stats[largest].plain_chars > page_stats[content].plain_chars
        )
        same_kind = [
            child
            for child in text_children
            if child.kind == largest.kind and page_stats[child].tags > 1
        ]
        if (
            not is_dominant
            or largest not in same_kind
            or (len(same_kind) > 1 and largest.attributes.get("class"))
        ):
            break
        content = largest
    return content


def _is_article_continuation(
    content: Element, part: Element | str, page_stats: _PageStats, threshold: float
) -> bool:
    """Return whether a sibling of the content node, or of one of its ancestors, belongs to the article.

    Headings, and the direct text, paragraphs and tables of an `article`, are naturally low in density
    and need not meet the threshold.
    """
    if part not in page_stats:
        return page_stats[content].in_article and isinstance(part, str)
    stats = page_stats[part]
    if stats.in_article and (part.tag not in CONTAINER_TAGS or stats.holds_structure):
        return True
    if part.parent is content.parent and (
        part.tag in HEADING_TAGS or part.tag == content.tag == "section"
    ):
        return stats.density > 0
    return stats.density >= threshold and (
        stats.in_article or not _is_unmarked_boilerplate(content, part, page_stats)
    )


def _is_unmarked_boilerplate(
    content: Element, part: Element, page_stats: _PageStats
) -> bool:
    """Detect unlabeled boilerplate such as a tagline: bare text in a page-level wrapper or layout table."""
    stats = page_stats[part]
    body_stats = next(iter(page_stats.values()))
    in_layout = (
        part.parent.tag in _TABLE_TAGS
        or page_stats[part.parent].chars == body_stats.chars
    )
    is_substantial = (
        stats.tags > 1
        and stats.density_sum >= _UNNAMED_PART_RATIO * page_stats[content].density_sum
    )
    if not in_layout or is_substantial or part.attributes.get("class"):
        return False
    if (
        part.tag in TEXT_BLOCK_TAGS
        and part.tag not in _TABLE_TAGS
        and part.parent.tag != "body"
    ):
        return False
    return not any(
        e.tag in BLOCK_TAGS and e.tag not in _TABLE_TAGS for e in part.subtree()[1:]
    )


def _is_container(element: Element) -> bool:
    """Return whether the element is a block container, including layout table cells."""
    return (
        _has_multiple_blocks(element)
        if element.tag == "td"
        else element.tag in CONTAINER_TAGS
    )


def _has_multiple_blocks(element: Element) -> bool:
    return (
        sum(child.tag in BLOCK_TAGS or child.tag == "br" for child in element.below) > 1
    )


def _iter_block_texts(
    parts: list[Element | str], page_stats: _PageStats
) -> Iterator[str]:
    """Yield the raw text of each block in the given subtrees, skipping boilerplate."""
    stack: list[Element | str | None] = [None, *parts[::-1]]
    fragments: list[str] = []
    while stack:
        item = stack.pop()
        if item is None:
            yield "".join(fragments)
            fragments = []
        elif isinstance(item, str):
            fragments.append(item)
        elif item in page_stats:
            children = [] if page_stats[item].furniture else item.children[::-1]
            stack += (
                [None, *children, None]
                if item.tag in BLOCK_TAGS or item.tag == "br"
                else children
            )
