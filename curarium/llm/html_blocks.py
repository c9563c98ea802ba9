"""Lenient HTML parser that splits a page into text blocks and a tree of container elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time track tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
ITEM_TAGS = frozenset("li dt dd tr td th option".split())
TEXT_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "li dt dd ul ol dl pre blockquote figure figcaption caption address".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form search menu dialog button select template svg canvas object audio video".split()
)
WIDGET_TAGS = frozenset("button select svg template".split())
ARTICLE_TAGS = frozenset(["article", "main"])
# Keywords in a class, id or role that indicate adverts, general boilerplate or the main content.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup recommended related replies reply respond share sharing sidebar signup social subscribe toolbar topbar "
    "widget".split()
)
# These keywords are also common words, so they indicate boilerplate only alongside layout or boilerplate keywords.
AMBIGUOUS_WORDS = frozenset(
    "alert banner dialog header menu notice recommended related reply share sharing social widget".split()
)
LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container content div entry icon icons inner item items "
    "left link links list main media outer page panel post posts reader right section site stories story this "
    "tools top user wrap wrapper".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes describe a layout or topic rather than the element itself.
MODIFIER_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-")
# The same applies to these suffixes when the element's tag, role, id or another class marks it as content.
STATE_SUFFIXES = (
    "-open",
    "-closed",
    "-enabled",
    "-disabled",
    "-on",
    "-off",
    "-free",
    "-left",
    "-right",
)
# Link density above which an element is classified as a link list.
LINK_LIST_SHARE = 0.9

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    rf"|<({'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_ATTRIBUTE_HINT = re.compile("class|hidden|style", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A node in the parsed element tree.

    Attributes:
        step: Path segment made of the tag and sorted classes (or id), with numbers masked: ``div.entry.post-#``.
        furniture: Number of boilerplate elements, such as menus and adverts, among this element and its ancestors.
        says_content: Whether its own tag, class, id or role marks it as content.
        in_article: Whether it or an ancestor is an ``article`` or ``main`` element, by tag or by role.
        is_byline: Whether it is inside an article's header but outside that header's headings.
        in_content: Whether it or an ancestor is marked as content.
        is_doubtful: Whether its class, id or role is ambiguous, suggesting either boilerplate or an article section.
        is_link_list: Whether it is a list or container that consists almost entirely of links.
    """

    tag: str
    step: str
    parent: Element | None = None
    furniture: int = 0
    says_content: bool = False
    in_article: bool = False
    is_byline: bool = False
    in_content: bool = False
    is_doubtful: bool = False
    is_link_list: bool = False


class Block(NamedTuple):
    """The text between two block boundaries. ``linked`` counts its characters inside links and labels."""

    text: str
    linked: int
    element: Element


class _Token(NamedTuple):
    """A tag and the text after it. Comments, scripts and the start of the page have an empty ``tag``."""

    tag: str
    closing: bool
    attributes: str
    text: str

    @property
    def opens(self) -> bool:
        """Whether this tag opens an element with content. A slash ending an unquoted value is not self-closing."""
        if not self.tag or self.closing or self.tag in VOID_TAGS:
            return False
        return (
            self.attributes[-1:] != "/"
            or _ATTRIBUTE.sub("x", self.attributes)[-1] != "/"
        )


def _tokenize(html: str) -> Iterator[_Token]:
    parts = iter([None, None, None, None, *_MARKUP.split(html.removeprefix("\ufeff"))])
    for _, closing, name, attributes, text in zip(*[parts] * 5, strict=True):
        yield _Token(
            name.lower() if name else "", bool(closing), attributes or "", text
        )


def _parse_attributes(text: str) -> dict[str, str]:
    return {name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(text)}


def _extract_classes(attributes: dict[str, str]) -> list[str]:
    return [
        name
        for name in attributes.get("class", "").split()
        if not name.startswith(MODIFIER_PREFIXES)
    ]


def _split_name_words(names: list[str]) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(" ".join(names))}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _is_inline_boilerplate(token: _Token) -> bool:
    """Return whether the token is a widget, or a hidden or advertising inline element.

    Only advert keywords are checked, because an inline ``comment`` or ``related`` link is content.
    """
    if token.tag not in INLINE_TAGS or not _BOILERPLATE_ATTRIBUTE_HINT.search(
        token.attributes
    ):
        return token.tag in WIDGET_TAGS
    attributes = _parse_attributes(token.attributes)
    return _is_hidden(attributes) or not ADVERT_WORDS.isdisjoint(
        _split_name_words(_extract_classes(attributes))
    )


def _strip_inline_boilerplate(tokens: Iterator[_Token]) -> Iterator[_Token]:
    """Remove widgets, inline adverts and hidden inline text without splitting the surrounding block.

    Unclosed elements are left in place, because removing them could also remove the article.
    """
    for start_token in tokens:
        if not (_is_inline_boilerplate(start_token) and start_token.opens):
            yield start_token
            continue
        buffered = [start_token]
        open_tags = Counter([start_token.tag])
        for token in tokens:
            buffered.append(token)
            if (
                token.closing
                and not open_tags[token.tag]
                and token.tag not in INLINE_TAGS
            ):
                break
            open_tags[token.tag] += token.opens - token.closing
            if not open_tags[start_token.tag]:
                buffered = [_Token("", False, "", token.text)]
                break
        yield from buffered


def _match_boilerplate_words(name: str, may_be_title: bool) -> tuple[set[str], bool]:
    """Return the definite boilerplate keywords in a class or id, and whether any boilerplate keyword matched.

    ``related-posts`` is boilerplate, but ``related-work`` may be a section, and page builders label any text a widget.
    """
    words = _split_name_words([name])
    matches = words & BOILERPLATE_WORDS
    if words <= BOILERPLATE_WORDS | LAYOUT_WORDS:
        return matches - {"widget"}, bool(matches)
    return set() if may_be_title else matches - AMBIGUOUS_WORDS, bool(matches)


def _open_element(tag: str, attribute_text: str, parent: Element) -> Element:
    segment = tag
    role = tag
    words = set()
    definite_words = set()
    has_hint = False
    is_hidden = False
    if attribute_text:
        attributes = _parse_attributes(attribute_text)
        classes, role, is_hidden = (
            _extract_classes(attributes),
            attributes.get("role", tag).lower(),
            _is_hidden(attributes),
        )
        # A heading's id repeats its text rather than describing its role. The same is often true of a section's id.
        element_id = "" if tag in PARAGRAPH_TAGS else attributes.get("id", "")
        stable_classes = [name for name in classes if not name.endswith(STATE_SUFFIXES)]
        if stable_classes != classes and not CONTENT_WORDS.isdisjoint(
            _split_name_words([tag, *stable_classes, role, element_id])
        ):
            classes = stable_classes
        labels = classes or attributes.get("id", "").split()
        segment = ".".join(
            [tag, *sorted({re.sub(r"\d+", "#", name.lower()) for name in labels})]
        )
        words = _split_name_words([*classes, role, element_id])
        if not words.isdisjoint(BOILERPLATE_WORDS):
            for name in (*classes, role, element_id):
                matches, has_match = _match_boilerplate_words(
                    name, name == element_id and tag == "section" and parent.in_content
                )
                definite_words = definite_words | matches
                has_hint = has_hint or has_match
    # Forms are classified after parsing, once it is known whether they wrap the page's content.
    boilerplate_signals = (
        set()
        if "main" in (tag, role)
        else definite_words | ({tag, role} & BOILERPLATE_TAGS) - {"form"}
    )
    is_byline = (
        parent.is_byline or "header" in boilerplate_signals
    ) and tag not in HEADING_TAGS
    if parent.in_article or tag in HEADING_TAGS:
        boilerplate_signals.discard("header")
    boilerplate_depth = parent.furniture + bool(
        is_hidden or boilerplate_signals or role == "form" != tag
    )
    is_content = tag in ARTICLE_TAGS or not words.isdisjoint(CONTENT_WORDS)
    in_article = parent.in_article or tag in ARTICLE_TAGS or role in ARTICLE_TAGS
    is_byline = is_byline and parent.in_article
    in_content = parent.in_content or is_content
    is_ambiguous = (
        has_hint
        and not definite_words
        and tag not in HEADING_TAGS
        and {tag, role}.isdisjoint(ARTICLE_TAGS)
    )
    return Element(
        tag,
        segment,
        parent,
        boilerplate_depth,
        is_content,
        in_article,
        is_byline,
        in_content,
        is_ambiguous,
    )


def _classify_containers(elements: list[Element], blocks: list[Block]) -> None:
    """Flag link lists, and mark forms as boilerplate unless they wrap the page's content."""
    non_link_chars = Counter()
    excess_link_chars = Counter()
    title_ancestors = set()
    for text, link_chars, element in blocks:
        non_link_chars[element] += len(text) - link_chars
        excess_link_chars[element] += link_chars - LINK_LIST_SHARE * len(text)
    for element in reversed(elements[1:]):
        can_be_link_list = not (
            element.says_content
            or element.tag in PARAGRAPH_TAGS
            or element.tag in ITEM_TAGS
        )
        element.is_link_list = (
            can_be_link_list
            and excess_link_chars[element] > 0
            and element not in title_ancestors
        )
        if element.furniture == element.parent.furniture and not element.is_link_list:
            non_link_chars[element.parent] += non_link_chars[element]
            excess_link_chars[element.parent] += excess_link_chars[element]
            if (
                element in title_ancestors
                or element.tag == "h1"
                or (element.tag in ARTICLE_TAGS and non_link_chars[element])
            ):
                title_ancestors.add(element.parent)
    body, form_elements = elements[0], set()
    for element in elements:
        if element.tag == "form":
            wraps_page = (
                element in title_ancestors
                if body in title_ancestors
                else 2 * non_link_chars[element] > non_link_chars[body]
            )
            if not wraps_page or (
                element.parent.in_article and element not in title_ancestors
            ):
                form_elements.add(element)
        if element in form_elements or element.parent in form_elements:
            form_elements.add(element)
            element.furniture += 1


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements and text blocks, both in document order. The first element is the body.

    Character references are decoded, whitespace is collapsed, and ``<br>`` ends a block. Scripts,
    styles and comments produce no text. Missing or unmatched end tags and any nesting depth are tolerated.
    """
    body = Element("body", "body")
    elements, stack, open_tags = [body], [body], Counter()
    blocks: list[Block] = []
    text_buffer: list[str] = []
    link_chars, in_link = 0, False

    def close_element() -> str:
        closed_tag = stack.pop().tag
        open_tags[closed_tag] -= 1
        return closed_tag

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            blocks.append(Block(text, min(link_chars, len(text)), stack[-1]))
        text_buffer.clear()
        link_chars = 0

    for token in _strip_inline_boilerplate(_tokenize(html)):
        tag, closing, attributes, text = token
        if tag in INLINE_TAGS:
            if tag in ("a", "label"):
                in_link = not closing and (
                    tag == "label" or "href" in attributes.lower()
                )
        elif tag:
            if text_buffer:
                flush_block()
            if closing and open_tags[tag]:
                in_link = False
                while close_element() != tag:
                    pass
            elif token.opens and tag not in ("html", "head", "body"):
                while stack[-1].tag in PARAGRAPH_TAGS or (
                    tag in ITEM_TAGS and stack[-1].tag == tag
                ):
                    close_element()
                stack.append(_open_element(tag, attributes, stack[-1]))
                elements.append(stack[-1])
                open_tags[tag] += 1
        if text:
            text_buffer.append(unescape(text))
            link_chars += len(text) if in_link else 0
    flush_block()
    _classify_containers(elements, blocks)
    return elements, blocks
