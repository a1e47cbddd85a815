"""Parse an HTML page into a flat list of text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_TYPE = "struct<text: string, words: int, link_density: double, heading: int, furniture: int, placement: int>"

# Elements that neither begin nor end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp"
    " small source span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea"
    " title video".split()
)
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond search"
    " share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets".split()
)
# These indicate boilerplate only outside an article, since an article may have its own header.
_HEADER_WORDS = frozenset({"head", "header"})
# Article markers, from weakest to strongest: a matching class or id, the main element, and explicit article markup.
_ARTICLE_NAME = re.compile(
    r"(article|blog|entry|main|page|post|story)[-_]?(body|content|text)|article|content|main"
)
_ARTICLE_MARKS = {"main": 2, "article": 3, "articleBody": 3}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names with these prefixes (e.g. "has-sidebar") describe an element's contents or topic rather than its role.
_QUALIFIER = re.compile(r"\b(category|has|no|tag|with)[-_]\S*")


@dataclass
class _BoilerplateCandidate:
    """An element marked up as boilerplate. Treated as a wrapper if it holds the title and most of the page's words."""

    is_header: bool
    words: int = 0
    holds_title: bool = False


@dataclass
class _Element:
    """An open element and the state that applies to the text inside it."""

    tag: str = ""
    unseen: bool = False
    in_link: bool = False
    heading: int = 0
    article_mark: int = 0
    furniture: _BoilerplateCandidate | None = None

    def child(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        """Create a child element that inherits state from this one."""
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        relevant_names = (
            "" if tag in ("html", "body", "main") else _QUALIFIER.sub("", names)
        )
        words = {word.lower() for word in _NAME_WORD.findall(relevant_names)}
        is_header = not self.article_mark and (
            tag == "header" or bool(words & _HEADER_WORDS)
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or is_header or bool(words & _BOILERPLATE_WORDS)
        )
        markers = [
            _ARTICLE_MARKS.get(name, 0)
            for name in (tag, attributes.get("role"), attributes.get("itemprop"))
        ]
        style = (attributes.get("style") or "").replace(" ", "")
        return _Element(
            tag,
            self.unseen
            or tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or "display:none" in style,
            self.in_link or (tag == "a" and "href" in attributes),
            _HEADINGS.get(tag, self.heading if tag in _INLINE else 0),
            max(
                self.article_mark,
                *markers,
                any(map(_ARTICLE_NAME.fullmatch, names.lower().split())),
            ),
            _BoilerplateCandidate(is_header) if is_boilerplate else self.furniture,
        )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, int, float, _Element]] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._break_line()
        elif tag not in _INLINE and tag not in _NON_TEXT_TAGS:
            if not self._open[-1].unseen or self._open[-1].tag == "p":
                self._close("p")
            if self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(self._open[-1].tag)
            if not self._open[-1].unseen:
                self.end_block()
        elif tag == "a":
            self._close("a")
        if tag not in _VOID:
            self._open.append(self._open[-1].child(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if (
            tag not in _INLINE
            and tag not in _NON_TEXT_TAGS
            and not self._open[-1].unseen
        ):
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. Some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        self.handle_data(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        """Flush the buffered text as a block, attributed to the element that contains its longest fragment."""
        fragments, self._pieces = self._pieces, []
        if words := "".join(text for text, _ in fragments).split():
            link_chars = sum(
                len("".join(text.split()))
                for text, element in fragments
                if element.in_link
            )
            _, element = max(fragments, key=lambda fragment: len(fragment[0].strip()))
            text = " ".join(words)
            self.blocks.append(
                (text, len(words), link_chars / (len(text) - len(words) + 1), element)
            )
            if candidate := element.furniture:
                candidate.words += len(words)
                candidate.holds_title |= element.heading == 1 and (
                    element.article_mark > 0 or not candidate.is_header
                )


def parse_blocks(html: str) -> list[dict]:
    """Return a page's text blocks in order, with character references decoded and whitespace collapsed.

    ``link_density`` is the fraction of a block's characters inside links, and ``heading`` is its heading level or 0.
    ``furniture`` is 1 if the markup identifies the block as boilerplate. ``placement`` is 1 inside the page's strongest
    article marker, -1 outside it, and 0 if the page has no article marker.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    total_words = sum(word_count for _, word_count, _, _ in parser.blocks)

    def is_boilerplate(element: _Element) -> bool:
        candidate = element.furniture
        return candidate is not None and not (
            candidate.holds_title and 2 * candidate.words > total_words
        )

    best_marker = max(
        (
            element.article_mark
            for *_, element in parser.blocks
            if not is_boilerplate(element)
        ),
        default=0,
    )
    return [
        {
            "text": text,
            "words": word_count,
            "link_density": link_density,
            "heading": element.heading,
            "furniture": int(is_boilerplate(element)),
            "placement": (
                (1 if element.article_mark == best_marker else -1) if best_marker else 0
            ),
        }
        for text, word_count, link_density, element in parser.blocks
    ]
