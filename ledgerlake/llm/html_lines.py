"""Parse a page into lines, one per text block, using the standard library's HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Standard HTML elements, grouped by layout and purpose.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset("article body div main section td".split())
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p".split())
SIBLING_CLOSED_TAGS = frozenset("dd dt li p td th tr".split())

# Tokens in a role, class or id attribute that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_FEED_CHUNK_SIZE = 1 << 16


class Container(NamedTuple):
    """An element that groups lines. Siblings with the same tag and class share a ``kind``."""

    number: int = 0
    kind: tuple = ()
    is_article: bool = False


class BoilerplateElement(NamedTuple):
    """An element whose markup identifies it as boilerplate.

    A form tag or class name is only a ``hint``, because some sites wrap entire pages in them.
    """

    number: int
    hint: bool


class Line(NamedTuple):
    """A block of visible text, with its markup counts and enclosing boilerplate element."""

    text: str
    tags: int
    link_chars: int
    furniture: BoilerplateElement | None
    headline: bool
    container: Container
    prose: bool


class _Element(NamedTuple):
    tag: str = ""
    unseen: bool = False
    furniture: BoilerplateElement | None = None
    in_link: bool = False
    in_headline: bool = False
    container: Container = Container()


def parse_html_lines(html: str) -> list[Line]:
    """Return a page's lines in document order. Malformed HTML is parsed on a best-effort basis."""
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHUNK_SIZE):
        parser.feed(html[start : start + _FEED_CHUNK_SIZE])
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    """A streaming parser that tracks open elements and the current line without building a DOM."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._numbers = count(1)
        self._parts: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self._close_implied(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as browsers do; some Python versions raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        is_article_header = tag == "header" and parent.container.is_article
        is_boilerplate = (
            tag in BOILERPLATE_TAGS and not is_article_header
        ) or _has_boilerplate_name(tag, attrs)
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        skip_text = (
            tag in INVISIBLE_TAGS
            or is_hidden
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        # An element marked as main is not boilerplate, even if a form wraps the whole page.
        is_main = tag == "main" or attrs.get("role") == "main"
        container = parent.container
        boilerplate = parent.furniture
        if is_boilerplate and (boilerplate is None or boilerplate.hint):
            boilerplate = BoilerplateElement(
                next(self._numbers), tag == "form" or tag not in BOILERPLATE_TAGS
            )
        if tag in CONTAINER_TAGS and not container.is_article:
            kind = (container.number, tag, attrs.get("class"))
            container = Container(next(self._numbers), kind, tag == "article")
        return _Element(
            tag,
            parent.unseen or skip_text,
            None if is_main else boilerplate,
            parent.in_link or (tag == "a" and "href" in attrs),
            parent.in_headline or tag == "h1",
            container,
        )

    def _close_implied(self, tag: str) -> None:
        """Implicitly close a paragraph at a new block, or a list item or cell at its sibling."""
        current_tag = self._open[-1].tag
        if tag != "br" and (
            current_tag == "p" or (current_tag == tag and tag in SIBLING_CLOSED_TAGS)
        ):
            self._close(current_tag)

    def _close(self, tag: str) -> None:
        while True:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text:
            element = self._open[-1]
            is_prose = any(self._open_tags.get(tag) for tag in PROSE_TAGS)
            context = (
                element.furniture,
                element.in_headline,
                element.container,
                is_prose,
            )
            self.lines.append(Line(text, self._tags, self._link_chars, *context))
            self._tags = self._link_chars = 0


def _has_boilerplate_name(tag: str, attrs: dict[str, str | None]) -> bool:
    if not attrs or tag in ("html", "body"):
        return False
    names = _STATE_CLASS.sub(
        "", " ".join(attrs.get(key) or "" for key in ("role", "class", "id"))
    )
    tokens = [token.lower() for token in _NAME_PARTS.findall(names)]
    return not BOILERPLATE_NAMES.isdisjoint(tokens) or tokens in (
        ["header"],
        ["site", "header"],
    )
