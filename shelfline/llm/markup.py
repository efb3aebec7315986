"""Extract text lines from a web page and classify them as article or boilerplate by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from itertools import count, groupby, takewhile
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by purpose, and the keywords matched in class, id and role attributes.
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _parse_name_set(
    "p pre blockquote li dt dd td th caption figcaption"
)
BLOCK_TAGS = PROSE_TAGS | _parse_name_set(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul"
)
VOID = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
BOILERPLATE_TAGS = _parse_name_set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object select svg "
    "template video"
)
BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo comment "
    "comments replies reply disqus related recommended complementary contentinfo dialog alert"
)
# These also appear on whole-page wrappers, so an article nested inside one is still kept.
LAYOUT_KEYWORDS = _parse_name_set(
    "banner breadcrumb breadcrumbs consent cookie cookies footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup search share sharing sidebar "
    "signup social subscribe toolbar topbar widget"
)
# A name matches only if its non-keyword words are all listed here: `related-posts` matches, but
# `related-work` does not.
QUALIFIER_WORDS = _parse_name_set(
    "area bar block bottom box button buttons container form global header inner item items left "
    "link links list main outer page panel post posts primary right secondary section side site "
    "slot top unit wrap wrapper"
)

#: Line roles according to the markup: outside the article, possibly part of it, or inside it.
OUTSIDE, UNDECLARED, INSIDE = range(3)

TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.I | re.S | re.X,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
WORD_CHAR_PATTERN = re.compile(r"\w")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# References this long are outside the Unicode range, and Python refuses to parse very long integers.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Line(NamedTuple):
    text: str
    role: int


class _Element(NamedTuple):
    """An open element. Integer fields hold the id of an ancestor or the element itself; 0 if none."""

    tag: str = ""
    block: str = ""
    article: int = 0
    main: bool = False
    furniture: bool = False
    named_furniture: int = 0
    named_layout: int = 0
    header: bool = False
    link: bool = False

    @property
    def named(self) -> int:
        return max(self.named_furniture, self.named_layout)


class _Block(NamedTuple):
    place: int
    text: str
    element: _Element
    only_links: bool


def extract_text_lines(page: str) -> list[Line]:
    """Return each text block and its role in page order, unescaped and with whitespace collapsed.

    Only prose within an explicitly marked article is `INSIDE`. Malformed HTML is handled much as a
    browser would handle it. A single `<br>` becomes a space; two in a row end the block.
    """
    parser, position = _BlockParser(), 0
    for token in TOKEN_PATTERN.finditer(page):
        if token.start() > position:
            parser.text(page[position : token.start()])
        position = token.end()
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(page[position:])
    parser.end_line()
    roles = _assign_roles(parser.blocks)
    return [
        Line(block.text, roles.get(block.place, OUTSIDE)) for block in parser.blocks
    ]


def _assign_roles(blocks: list[_Block]) -> dict[int, int]:
    """Return the role of each block that may belong to the article, keyed by block index.

    A boilerplate or layout keyword never excludes an article that contains the title. If filtering
    would leave nothing, fall back to also keeping the matched element that contains the title, and
    any article whose own element matched a keyword.
    """
    content_blocks = [block for block in blocks if not block.element.furniture]
    title_container_ids = {
        block.element.named for block in content_blocks if block.element.block == "h1"
    }

    def should_keep(element: _Element, is_fallback: bool) -> bool:
        if (
            not element.named
            or element.article
            and element.named in title_container_ids
        ):
            return True
        return is_fallback and element.named in (*title_container_ids, element.article)

    attempts = (
        [b for b in content_blocks if should_keep(b.element, fallback)]
        for fallback in (False, True)
    )
    return next(filter(None, map(_assign_region_roles, attempts)), {})


def _assign_region_roles(blocks: list[_Block]) -> dict[int, int]:
    """Assign roles to marked articles, or else to the main region or page, excluding link lists."""
    leading_blocks = takewhile(lambda block: not block.element.article, blocks)
    has_leading_prose = any(
        block.element.block in ("h1", "p") for block in leading_blocks
    )
    roles = {}
    for article_id, group in groupby(blocks, lambda block: block.element.article):
        article_blocks = list(group)
        if article_id and not (has_leading_prose and _is_teaser(article_blocks)):
            roles |= {
                b.place: INSIDE if b.element.block in PROSE_TAGS else UNDECLARED
                for b in article_blocks
            }

    def allows_link_only_text(element: _Element) -> bool:
        return (
            element.block in HEADING_TAGS
            or element.main
            and element.block in PROSE_TAGS
        )

    text_blocks = [
        block
        for block in blocks
        if not block.only_links or allows_link_only_text(block.element)
    ]
    main_blocks = [block for block in text_blocks if block.element.main]
    return roles or {block.place: UNDECLARED for block in main_blocks or text_blocks}


def _is_teaser(article_blocks: list[_Block]) -> bool:
    tags = {block.element.block for block in article_blocks}
    return "h1" not in tags and (
        article_blocks[0].only_links or tags.isdisjoint(PROSE_TAGS)
    )


class _BlockParser:
    """Tracks open elements and collects each block's text separately from its inline boilerplate."""

    def __init__(self):
        self.blocks: list[_Block] = []
        self._stack = [_Element()]
        self._open = Counter()
        self._numbers = count(1)
        self._parts = defaultdict(list)
        self._after_break = False

    def text(self, raw_text: str) -> None:
        element = self._stack[-1]
        # Non-prose text in an article's header is the byline, so treat it as boilerplate.
        if element.header and element.block not in PROSE_TAGS:
            element = element._replace(furniture=True)
        text = (
            html.unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts[element.furniture, element.named].append((text, element))
        self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        if tag in BLOCK_TAGS:
            self.close("p", implied=True)
            if (block_tag := self._stack[-1].block) in CLOSED_BY_SIBLING.get(tag, ()):
                self.close(block_tag)
            self.end_line()
        is_self_closing = tag not in BLOCK_TAGS and attributes.endswith(
            ('"/', "'/", " /")
        )
        if tag not in VOID and not is_self_closing:
            self._stack.append(
                _create_child_element(
                    self._stack[-1], tag, attributes, next(self._numbers)
                )
            )
            self._open[tag] += 1

    def close(self, tag: str, implied: bool = False) -> None:
        if tag in BLOCK_TAGS and not implied:
            self.end_line()
        while self._open[tag]:
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_line()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_line(self) -> None:
        for fragments in self._parts.values():
            if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
                non_link_text = "".join(
                    fragment for fragment, element in fragments if not element.link
                )
                only_links = not WORD_CHAR_PATTERN.search(non_link_text) and any(
                    e.link for _, e in fragments
                )
                self.blocks.append(
                    _Block(len(self.blocks), text, fragments[0][1], only_links)
                )
        self._parts.clear()
        self._after_break = False

    def _line_break(self) -> None:
        if self._after_break:
            self.end_line()
        else:
            self.text(" ")
            self._after_break = True


def _create_child_element(
    parent: _Element, tag: str, attributes: str, element_id: int
) -> _Element:
    use_hints = attributes and tag not in ("html", "body")
    hints, is_hidden = (
        _parse_attribute_hints(attributes, bool(parent.article))
        if use_hints
        else ((), False)
    )
    is_article = tag == "article" or "articlebody" in hints
    is_main = tag == "main" or "role=main" in hints
    is_region = is_article or is_main
    in_region = parent.article or parent.main
    is_header = tag == "header" or "header" in hints
    is_layout = (
        tag == "form"
        or not LAYOUT_KEYWORDS.isdisjoint(hints)
        or is_header
        and not in_region
    )
    return _Element(
        tag,
        block=tag if tag in BLOCK_TAGS else parent.block,
        article=parent.article or element_id * is_article,
        main=parent.main or is_main,
        furniture=parent.furniture or is_hidden or tag in BOILERPLATE_TAGS,
        named_furniture=(
            parent.named_furniture
            if BOILERPLATE_KEYWORDS.isdisjoint(hints)
            else element_id
        ),
        named_layout=(
            0 if is_region else element_id if is_layout else parent.named_layout
        ),
        header=not is_region and (parent.header or is_header),
        link=tag == "a"
        and "href" in attributes.lower()
        or parent.link
        and tag not in BLOCK_TAGS,
    )


def _parse_attribute_hints(attributes: str, in_article: bool) -> tuple[set[str], bool]:
    """Return an element's keyword hints and whether it is hidden.

    A class, id or role name contributes its words only if all of them are recognized.
    """
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    hints = {values.get("itemprop", "").lower(), f"role={values.get('role')}"}
    for attribute in ("class", "id", "role"):
        for name in values.get(attribute, "").split():
            name_words = {word.lower() for word in NAME_WORD_PATTERN.findall(name)}
            if (
                not name_words
                - QUALIFIER_WORDS
                - BOILERPLATE_KEYWORDS
                - LAYOUT_KEYWORDS
            ):
                # Within an article, ids are often generated from headings such as "Search".
                hints |= (
                    name_words - LAYOUT_KEYWORDS
                    if in_article and attribute == "id"
                    else name_words
                )
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return hints, is_hidden or bool(
        HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
