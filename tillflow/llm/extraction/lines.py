"""Parse an HTML page into lines of text, removing markup and boilerplate elements.

Pages often have no line breaks, so lines are derived from the markup: one per text block, plus a blank
line per tag wherever the text moves to a different layout container.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from enum import IntEnum
from typing import NamedTuple

# HTML tags, grouped by their role in the layout.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center div footer form header main nav section".split()
)
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address br caption details dialog dl fieldset figcaption figure hgroup hr menu ol summary table ul".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _PROSE_TAGS | _ITEM_TAGS | _OTHER_BLOCK_TAGS
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog fieldset footer label menu nav noscript object select svg template video".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())
# Classes with these prefixes describe an element's state or topic, not its type.
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(?P<slash>/?) (?P<name>[A-Za-z][^\s/>]*+) (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate references to eight digits, which is already out of range; Python rejects integers with thousands.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A line's ``text``, its ``block`` tag name, and a ``layout`` signature shared by containers of the same type.

    ``mark`` identifies the nearest enclosing article or main element, if any. All of its lines share its layout.
    """

    text: str = ""
    block: str = ""
    layout: tuple = ()
    mark: object = None


def extract_page_lines(page: str) -> list[Line]:
    """Return all non-boilerplate lines of a page, regardless of position. Menu items become blank lines."""
    return _LineParser(page).lines


class _Region(IntEnum):
    """How strongly the markup indicates that a line is main content."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(eq=False)
class _LayoutContainer:
    """A layout element with a running count of its lines."""

    depth: int = 0
    kind: tuple = ()
    lines: int = 0


@dataclass(frozen=True)
class _ElementContext:
    """Parser state for an open element, including the state inherited from its ancestors."""

    name: str = ""
    block: str = ""
    frame: _LayoutContainer = field(default_factory=_LayoutContainer)
    mark: _LayoutContainer | None = None
    region: _Region = _Region.PAGE
    furniture: bool = False
    in_form: bool = False
    in_link: bool = False

    def enter(self, name: str, attributes: dict[str, str]) -> _ElementContext:
        region = _classify_region(name, attributes)
        is_content_root = region > self.region or name == "article"
        # A header belongs to its parent container instead of starting a new one.
        is_container = is_content_root or (
            name in _LAYOUT_TAGS and name not in ("body", "header")
        )
        container = (
            _LayoutContainer(self.frame.depth + 1, (name, attributes.get("class")))
            if is_container
            else self.frame
        )
        return _ElementContext(
            name=name,
            block=name if name in _BLOCK_TAGS else self.block,
            frame=container,
            mark=container if is_content_root else self.mark,
            region=max(region, self.region),
            furniture=region != _Region.MAIN
            and (self.furniture or _is_boilerplate(name, attributes, self.region)),
            in_form=self.in_form or name == "form",
            in_link=self.in_link or (name == "a" and "href" in attributes),
        )


class _LineParser:
    """Parses an HTML page into ``lines``."""

    def __init__(self, page: str):
        self.lines: list[Line] = []
        self._open = [_ElementContext()]
        self._open_names: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._only_links = True
        # The previous line's context, and the container depth after each block tag since that line.
        self._last, self._depths = self._open[0], []
        for text, tag in _tokenize_html(page):
            self._add_text(text)
            if tag and tag["slash"]:
                self._end(tag["name"].lower())
            elif tag:
                self._start(tag["name"].lower(), tag["attributes"])
        self._end_line()

    def _add_text(self, text: str) -> None:
        context = self._open[-1]
        if text and not (context.furniture or context.in_form):
            self._pieces.append(
                html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
            )
            self._only_links &= context.in_link or not any(
                map(str.isalnum, self._pieces[-1])
            )

    def _start(self, name: str, attribute_text: str) -> None:
        if name in _BLOCK_TAGS and name != "br" and self._open[-1].block == "p":
            self._end("p")
        if (name in _ITEM_TAGS and self._open[-1].block == name) or (
            name == "a" and self._open[-1].in_link
        ):
            self._end(name)
        if name in ("article", "h1", "main") and self._open[-1].in_form:
            self._unwrap_form()
        context = self._open[-1].enter(name, _parse_attributes(attribute_text))
        self._cross(context, self._open[-1])
        if name not in _VOID_TAGS and not (
            attribute_text.endswith("/") and name != "a"
        ):
            self._open.append(context)
            self._open_names[name] += 1

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
        remaining = self._open_names[name] - 1
        while 0 <= remaining < self._open_names[name]:
            self._cross(self._open[-1], self._open[-2])
            self._open_names[self._open.pop().name] -= 1

    def _unwrap_form(self) -> None:
        """Clear ``in_form`` on open elements, since a form wrapping the article is a layout container, not an input form."""
        for depth in itertools.takewhile(
            lambda i: self._open[i].in_form, reversed(range(len(self._open)))
        ):
            self._open[depth] = replace(self._open[depth], in_form=False)

    def _cross(self, element: _ElementContext, parent: _ElementContext) -> None:
        """Handle an element's start or end. Boilerplate adds no blank lines, so an ad doesn't split an article."""
        if element.name in _BLOCK_TAGS:
            self._end_line()
            if not (element.furniture or element.in_form):
                self._depths.append(parent.frame.depth)

    def _end_line(self) -> None:
        context = self._open[-1]
        text = " ".join("".join(self._pieces).split())
        is_menu_item = self._only_links and context.block not in _PROSE_TAGS
        self._pieces, self._only_links = [], True
        if not text:
            return
        if self._moves_on(context):
            self.lines += [Line()] * len(self._depths)
        container = context.mark or context.frame
        line = (
            Line()
            if is_menu_item
            else Line(
                text, context.block, (container.depth, *container.kind), context.mark
            )
        )
        self.lines.append(line)
        context.frame.lines += 1
        self._last, self._depths = context, []

    def _moves_on(self, context: _ElementContext) -> bool:
        """Return True unless this line and the previous one are in the same container, nested ones or repeated wrappers."""
        previous = self._last.frame
        current = context.frame
        min_depth = min(previous.depth, current.depth)
        is_nested = self._last.mark is context.mark and 0 < min_depth <= min(
            self._depths, default=min_depth
        )
        is_same_layout = (previous.depth, previous.kind, self._last.block) == (
            current.depth,
            current.kind,
            context.block,
        )
        return not (
            previous is current or is_nested or (is_same_layout and previous.lines == 1)
        )


def _tokenize_html(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield each text run with the tag that follows it, if any. Comments, declarations and raw text elements are skipped."""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        text = page[position : markup.start()]
        name = (markup["name"] or "").lower()
        position = markup.end()
        if (
            name in _RAW_TEXT_TAGS
            and not markup["slash"]
            and not markup["attributes"].endswith("/")
        ):
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
        yield text, markup if name and name not in _RAW_TEXT_TAGS else None
    yield page[position:], None


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(text)
    }


def _classify_region(name: str, attributes: dict[str, str]) -> _Region:
    if name == "article" or attributes.get("itemprop") == "articleBody":
        return _Region.ARTICLE
    return _Region.MAIN if "main" in (name, attributes.get("role")) else _Region.PAGE


def _is_boilerplate(name: str, attributes: dict[str, str], region: _Region) -> bool:
    if name in _BOILERPLATE_TAGS or (name == "header" and region == _Region.PAGE):
        return True
    if not attributes or name in ("html", "body"):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    # Ignore ids on prose tags: a heading's id is derived from its text, so it can contain any word.
    keys = ("class", "role") if name in _PROSE_TAGS else ("class", "id", "role")
    labels = [label for key in keys for label in attributes.get(key, "").split()]
    type_labels = " ".join(
        label for label in labels if not label.startswith(_MODIFIER_PREFIXES)
    )
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", type_labels)}
    return not words.isdisjoint(_BOILERPLATE_KEYWORDS) or (
        "header" in words and region == _Region.PAGE
    )
