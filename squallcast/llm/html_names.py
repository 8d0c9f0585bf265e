"""Classify HTML elements as content or boilerplate from their tag names and attributes."""

import re

# Tag names grouped by layout role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote tr td th caption figcaption summary address".split()
)
LAYOUT_TAGS = frozenset(
    """html body main article section div center header footer nav aside menu form fieldset dialog details figure
    hgroup ul ol dl table thead tbody tfoot""".split()
)
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select template svg canvas object audio video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner nav navbar navigation
    menu breadcrumb breadcrumbs pagination pager masthead footer sidebar cookie cookies consent notice popup modal
    newsletter subscribe share sharing social related comment comments replies respond disqus""".split()
)
_SITE_HEADERS = (["header"], ["site", "header"], ["page", "header"])
# A class with one of these words describes the element's state or topic, as in "has-sidebar".
_STATE_WORDS = frozenset(
    "has no with without is show open closed enabled disabled tag category".split()
)

# Tags or roles that mark a page's main content, most specific first.
CONTENT_MARKERS = ("article", "main")

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")


def classify_start_tag(
    tag: str, attributes: str, in_article: bool
) -> tuple[bool, str, str]:
    """Return a start tag's boilerplate flag, its marker from ``CONTENT_MARKERS`` (if any), and its class attribute."""
    is_boilerplate = tag in BOILERPLATE_TAGS or (tag == "header" and not in_article)
    marker = tag if tag in CONTENT_MARKERS else ""
    if not attributes or tag in ("html", "body"):
        return is_boilerplate, marker, ""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    classes = attrs.get("class", "")
    if role in CONTENT_MARKERS or attrs.get("itemprop") == "articleBody":
        marker = marker or (role if role in CONTENT_MARKERS else "main")
    # Ignore inline classes (mostly syntax highlighting) and heading ids (generated from the heading text).
    names = classes.split() if tag in BLOCK_TAGS or tag == "ins" else []
    names += [attrs.get("id", "")] if tag in LAYOUT_TAGS else []
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    has_boilerplate_attr = role in _BOILERPLATE_ROLES or any(
        _is_boilerplate_name(name, in_article) for name in names
    )
    return is_boilerplate or is_hidden or has_boilerplate_attr, marker, classes


def _is_boilerplate_name(name: str, in_article: bool) -> bool:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if words in _SITE_HEADERS:
        return not in_article
    return _STATE_WORDS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(words)
