"""Parse a web page into visible text blocks with their markup metadata."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, which do not start a new text block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as text.
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
OPTIONAL_END_TAGS = frozenset("dd dt li td th".split())
# Elements that can contain a page's main text.
CONTAINER_TAGS = frozenset("article body div main section td".split())

# Elements, roles and words in class names or ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies search share "
    "sidebar social sponsor sponsored subscribe widget".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+")
# A numeric character reference can be arbitrarily long and exceed Python's int conversion limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A run of visible text, its element, the preceding tags, and whether it is mostly links."""

    text: str
    tag: str
    markup: str
    is_links: bool


class Region(NamedTuple):
    """A container or boilerplate (``furniture``) element spanning the blocks in [`first`, `end`).

    Elements with the same tag, class and depth share a `style`.
    """

    kind: str
    style: str
    first: int
    end: int


def parse_blocks(html: str) -> tuple[list[Block], list[Region]]:
    """Return a page's blocks in document order and its regions, innermost first.

    Any string is accepted. Character references are decoded, and whitespace within a block is
    collapsed to single spaces.
    """
    parser = _PageParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.blocks, parser.regions


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._open: list[tuple[str, str | None, str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._unseen = 0
        self._in_link = False
        self._link_chars = 0
        self._text: list[str] = []
        self._markup: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_invisible = tag in INVISIBLE_TAGS or _is_hidden(attributes)
        token = ".".join([f"<{tag}", *(attributes.get("class") or "").split()])
        self._in_link |= tag == "a" and "href" in attributes
        if tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            self._end_block()
            top = self._open[-1][0] if self._open else None
            if (
                top == "p"
                and tag not in VOID_TAGS
                or top == tag
                and tag in OPTIONAL_END_TAGS
            ):
                self._close_top()
            self._markup.append(token)
        if tag not in VOID_TAGS and (
            is_invisible or self._unseen or tag not in INLINE_TAGS
        ):
            kind = "unseen" if is_invisible else self._kind(tag, attributes)
            self._open.append((tag, kind, token, len(self.blocks)))
            self._open_tags[tag] += 1
            self._unseen += is_invisible

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._close_top() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_top()
        self._end_block()

    def _kind(self, tag: str, attributes: dict[str, str | None]) -> str | None:
        markers = {tag} & BOILERPLATE_TAGS
        if attributes and tag not in ("html", "body", "main"):
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            markers |= {
                word.lower() for word in _NAME_WORD.findall(names)
            } & BOILERPLATE_WORDS
        if self._open_tags["article"] or self._open_tags["main"]:
            markers.discard("header")
        # Per the HTML standard, a nested article is a comment on the outer one or a teaser.
        if markers or tag == "article" and self._open_tags["article"]:
            return "furniture"
        role = attributes.get("role")
        return (
            role
            if role in ("article", "main")
            else tag if tag in CONTAINER_TAGS else None
        )

    def _close_top(self) -> str:
        self._end_block()
        tag, kind, token, first_block = self._open.pop()
        self._open_tags[tag] -= 1
        if kind == "unseen":
            self._unseen -= 1
        elif not self._unseen:
            self._markup.append(f"</{tag}")
            if kind and first_block < len(self.blocks):
                style = f"{len(self._open)}{token}"
                self.regions.append(Region(kind, style, first_block, len(self.blocks)))
        return tag

    def _end_block(self) -> None:
        if self._text and not self._unseen:
            if text := " ".join("".join(self._text).split()):
                is_mostly_links = 2 * self._link_chars > len(text)
                tag = self._open[-1][0] if self._open else ""
                self.blocks.append(
                    Block(text, tag, " ".join(self._markup), is_mostly_links)
                )
                self._markup = []
            self._text, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "")
    return "hidden" in attributes or "display:none" in style
