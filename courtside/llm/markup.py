"""Convert HTML to lines of text, inserting blank lines at layout boundaries."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Every alternative matches to the end of the input if unterminated, so malformed markup is scanned only once.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML elements grouped by layout role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p"}
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address aside blockquote body br caption dd details dl dt figcaption figure footer form".split()
    )
    | frozenset("header hr li nav ol pre summary table th tr ul".split())
)
# Elements implicitly closed by the next tag of the same type, mapped to the nested scopes that prevent this.
_IMPLICIT_CLOSE_SCOPES = {
    "li": ("ul", "ol"),
    "dt": ("dl",),
    "dd": ("dl",),
    "tr": ("table",),
    "td": ("table",),
    "th": ("table",),
    "a": (),
}

# Words in class names, ids and roles that indicate boilerplate.
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo
    cookie cookies copyright dialog foot footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Names with these prefixes are modifiers (e.g. "has-sidebar") and don't identify the element's role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_LAYOUT_WORDS = frozenset("container content layout page wrap wrapper".split())

# Weight multipliers for text inside an article or main element, and for text under the page's headline.
_MARKED_WEIGHT = 10
_HEADLINE_WEIGHT = 4
_MENU_LINK_SHARE = 2 / 3


class Line(NamedTuple):
    """The text of one block and its main-content score, the weighted length of its non-link text.

    ``emphasis`` is a multiplier that boosts lines under the page's headline when locating the start of the content.
    """

    text: str
    weight: int
    emphasis: int = 1


@dataclass(slots=True)
class _Element:
    tag: str
    first_line: int
    may_wrap_page: bool = False
    is_box: bool = False
    holds_blocks: bool = False
    after_paragraph: int | None = None
    names: frozenset[str] = frozenset()
    first_parts: dict[tuple, int] | None = None


def _name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return {
        word
        for words in tokenized_names
        if words and words[0] not in _MODIFIER_WORDS
        for word in words
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = _HIDING_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )


class _PageParser:
    """Event-driven HTML parser that collects text lines and records which ones follow a layout gap."""

    def __init__(self):
        self.lines: list[Line] = []
        self.gaps: list[int] = []
        self.headlines: set[int] = set()
        self.joined: dict[int, int] = {}
        self._headings: set[int] = set()
        self._last_prose = -1
        self._open = [_Element("", 0)]
        self._depths: dict[str, list[int]] = {}
        self._skipped: list[_Element] = []
        self._texts: list[str] = []
        self._lengths = Counter()

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element among ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def text(self, raw: str) -> None:
        if raw and not self._skipped:
            self._texts.append(text := unescape(raw))
            self._lengths["linked" if self._depths.get("a") else "plain"] += len(
                text.strip()
            )

    def _end_line(self) -> None:
        if not self._texts:
            return
        text = " ".join("".join(self._texts).split())
        if text:
            link_density = (
                0
                if self._depth(*_HEADING_TAGS)
                else self._lengths["linked"] / self._lengths.total()
            )
            weight = round(len(text) * (1 - link_density))
            if link_density > _MENU_LINK_SHARE and not self._depth("p"):
                text, weight = "", 0
            if self._depth(*_HEADING_TAGS):
                self._headings.add(len(self.lines))
            elif text:
                self._last_prose = len(self.lines)
            if self._depth("h1"):
                self.headlines.add(len(self.lines))
            if self._depth("article", "main"):
                weight = max(1, weight * _MARKED_WEIGHT)
            self.lines.append(Line(text, weight))
        self._texts.clear()
        self._lengths.clear()

    def _is_furniture(self, tag: str, words: set[str]) -> bool:
        if tag in ("html", "body", "main") or self._depth("pre", "code"):
            return False
        if tag == "article":
            return bool(self._depth("article") or words & _COMMENT_WORDS)
        boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        allow_header = (
            tag in _HEADING_TAGS
            or words & _ARTICLE_WORDS
            or self._depth("article", "main")
        )
        return bool(
            boilerplate_markers - {"header"} if allow_header else boilerplate_markers
        )

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self.end("p")
        if tag in _IMPLICIT_CLOSE_SCOPES and self._depth(tag) > self._depth(
            *_IMPLICIT_CLOSE_SCOPES[tag]
        ):
            self.end(tag)
        self._open[-1].holds_blocks |= tag in _BLOCK_TAGS
        if tag in _VOID_TAGS or (raw_attributes.endswith("/") and tag != "a"):
            return

        attributes = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag == "a" and "href" not in attributes:
            return
        if tag in _HEADING_TAGS:
            attributes.pop("id", None)
        while (
            tag in ("main", "h1") and self._skipped and self._skipped[-1].may_wrap_page
        ):
            self._skipped.pop()

        element = _Element(tag, len(self.lines))
        if not self._skipped or self._skipped[-1].may_wrap_page:
            words = _name_words(attributes) if attributes else set()
            element.may_wrap_page = tag == "form" or bool(words & _LAYOUT_WORDS)
            element.names = frozenset(words)
            element.is_box = tag in _CONTAINER_TAGS and "header" not in words
            if self._is_furniture(tag, words) or (
                tag not in ("html", "body") and _is_hidden(attributes)
            ):
                self._skipped.append(element)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def end(self, tag: str) -> None:
        if depth := (
            self._depth(*_HEADING_TAGS) if tag in _HEADING_TAGS else self._depth(tag)
        ):
            self.close_from(depth)

    def close_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and all of its descendants."""
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag in _BLOCK_TAGS or not element.tag:
                self._end_line()
            self._open.pop()
            if element.tag:
                self._depths[element.tag].pop()
                self._lay_out(element, self._open[-1])

    def _lay_out(self, element: _Element, parent: _Element) -> None:
        parent.holds_blocks |= element.holds_blocks
        if self._skipped and self._skipped[-1] is element:
            self._skipped.pop()
        elif element.first_line == len(self.lines):
            return
        elif element.is_box and element.holds_blocks and not self._depth("article"):
            if element.first_line - 1 not in self.headlines:
                self.gaps.append(element.first_line)
            self.gaps.append(len(self.lines))
            self._join_parts(element, parent)
        elif element.tag in _PARAGRAPH_TAGS and parent.is_box:
            # Content between two paragraphs of the same container is part of the same text, so drop its gaps.
            if parent.after_paragraph is not None:
                del self.gaps[parent.after_paragraph :]
            parent.after_paragraph = len(self.gaps)

    def _join_parts(self, element: _Element, parent: _Element) -> None:
        """Record the line range of siblings to merge: sections of ``main``, or similar containers with headings."""
        has_heading_and_body = (
            element.first_line in self._headings
            and self._last_prose > element.first_line
        )
        if element.tag == "section" and (has_heading_and_body or self._depth("main")):
            group_key = ("section",)
        elif element.tag == "div" and has_heading_and_body:
            group_key = ("div", element.names)
        else:
            return
        parent.first_parts = parent.first_parts or {}
        if (
            group_start := parent.first_parts.setdefault(group_key, element.first_line)
        ) < element.first_line:
            self.joined[group_start] = len(self.lines)


def strip_markup(html: str, gap_lines: int) -> list[Line]:
    """Return one line per text block in document order, with ``gap_lines`` blank lines around each block container.

    Scripts, styles, hidden elements and anything marked up as a menu, header, footer, sidebar, notice, ad, form
    or user comment are dropped. Unclosed and unmatched tags are tolerated. No blank lines are inserted between
    containers that belong to the same text.
    """
    parser = _PageParser()
    position = 1 if html.startswith("\ufeff") else 0
    for match in _MARKUP.finditer(html):
        parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, raw_attributes = match.groups()
        if tag and closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attributes)
    parser.text(html[position:])
    parser.close_from(0)

    lines = []
    gaps = set(parser.gaps)
    emphasis = 1
    joined_until = 0
    for line_number, (text, weight, _) in enumerate(parser.lines):
        if line_number in gaps and line_number >= joined_until:
            lines += [Line("", 0)] * gap_lines
            emphasis = 1
        joined_until = max(joined_until, parser.joined.get(line_number, 0))
        if line_number in parser.headlines:
            emphasis = _HEADLINE_WEIGHT
        lines.append(Line(text, weight, emphasis))
    return lines
