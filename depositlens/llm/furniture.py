"""Markup-based boilerplate detection: menus, notices, ads, forms and reader comments."""

from __future__ import annotations

import re

from depositlens.llm.dom import HEADING_TAGS, Element

# Tags that render no prose, followed by the tags, roles and class tokens that indicate boilerplate.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies foot footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share side sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Tokens that only describe the position or structure of a boilerplate element.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box container header left links list main posts right section "
    "site top wrap wrapper".split()
)

# Text weights for elements where all, or only some, of the class and id names suggest boilerplate.
LIKELY_BOILERPLATE_WEIGHT = 0.02
POSSIBLE_BOILERPLATE_WEIGHT = 0.25

# Modifier classes such as `has-sidebar` or `tag-cookies` do not identify an element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|\S*\b(?:has|no|with))[-_]\S+"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated names such as `x3ad9f` only match keywords by accident.
_GENERATED_NAME_PATTERN = re.compile(r"\b[^\W_]*\d[a-zA-Z][^\W_]*")


def is_hidden(element: Element) -> bool:
    """Return whether a browser would render none of the element's text as page content."""
    style = (element.attributes.get("style") or "").replace(" ", "").lower()
    return (
        element.tag in _HIDDEN_TAGS
        or "hidden" in element.attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def is_semantic_boilerplate(element: Element, in_article: bool) -> bool:
    """Return whether the tag or role indicates boilerplate. Headers in articles are content."""
    return (
        element.tag in _BOILERPLATE_TAGS
        or (element.tag == "header" and not in_article)
        or element.attributes.get("role") in _BOILERPLATE_ROLES
    )


def get_class_id_weight(element: Element, in_article: bool) -> float:
    """Return the element's text weight: 1, or less if a class or the id suggests boilerplate.

    Forms count only as possible boilerplate because a form may wrap an entire page.
    """
    if "form" in (element.tag, element.attributes.get("role")):
        return POSSIBLE_BOILERPLATE_WEIGHT
    # Inside a code block, classes such as `comment` are only used for syntax highlighting.
    if (
        not element.attributes
        or element.tag == "main"
        or element.parent.tag in ("code", "pre")
    ):
        return 1.0
    token_sets = [
        _tokenize_name(name) for name in element.attributes.get("class", "").split()
    ]
    id_tokens = _tokenize_name(element.attributes.get("id", ""))
    if id_tokens and not _is_heading_slug(id_tokens, element):
        token_sets.append(id_tokens)
    keywords = _BOILERPLATE_WORDS if in_article else _BOILERPLATE_WORDS | {"header"}
    matches = [not tokens.isdisjoint(keywords) for tokens in token_sets]
    return (
        1.0
        if not any(matches)
        else LIKELY_BOILERPLATE_WEIGHT if all(matches) else POSSIBLE_BOILERPLATE_WEIGHT
    )


def _tokenize_name(name: str) -> set[str]:
    name = _GENERATED_NAME_PATTERN.sub("", _MODIFIER_CLASS_PATTERN.sub("", name))
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


def _is_heading_slug(id_tokens: set[str], element: Element) -> bool:
    """Whether an id, such as `side-effects`, is probably made from the words of a heading."""
    if element.tag in HEADING_TAGS or element.tag == "p":
        return True
    is_section = element.tag == "section" or any(
        c.tag in HEADING_TAGS for c in element.below[:1]
    )
    return is_section and not id_tokens <= _BOILERPLATE_WORDS | _LAYOUT_WORDS
