"""Segment an HTML page into a flat list of text blocks and compute numeric features for each block."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "container_link_density",
    "is_heading",
    "region",
    "in_densest",
)

# Region labels inferred from markup, from least to most likely to be main content. FURNITURE is boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML tag groups: inline (do not end a block), void (no content), ignored (no visible text) and paragraph-like.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_SIBLING_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_SIBLING_TAGS["tr"] = {"td", "th", "tr"}

# Tag names, roles and id/class keywords that sites commonly use to label page regions.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer form gdpr header label "
    "login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_REGION_WORDS = {
    FURNITURE: _BOILERPLATE_WORDS,
    ARTICLE: {"article", "entry", "post", "story"},
    MAIN: {"content", "main"},
}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENT_END = re.compile(r"--!?>|\Z")

# Truncate long character references: eight digits already exceed the Unicode range, and int() rejects thousands.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Used to estimate word counts for languages written without spaces.
_CHARS_PER_WORD = 12


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element that spans the blocks in ``[start, end)``."""

    tag: str
    parent: "_Element | None"
    region: int
    is_unseen: bool
    start: int
    end: int = 0

    def container(self) -> "_Element":
        return self.parent if self.tag in _PARAGRAPH_TAGS else self

    def n_blocks(self) -> int:
        return self.end - self.start


@dataclass(frozen=True, slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _classify_region(tag: str, attributes: dict[str, str | None]) -> int:
    names = " ".join(
        attributes.get(name) or "" for name in ("id", "class", "role")
    ).split()
    # Skip auto-generated names such as "x7ad3f", which can contain keywords by chance.
    names = [name for name in names if not re.search("[0-9][A-Za-z]", name)]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    return next(
        (
            region
            for region, keywords in _REGION_WORDS.items()
            if tag in keywords or words & keywords
        ),
        UNMARKED,
    )


class _BlockParser(HTMLParser):
    """Parses a page into text blocks. Unmatched end tags are ignored, and an unclosed element ends with its parent."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, html: str):
        super().__init__()
        self.current = _Element("", None, UNMARKED, False, 0)
        self.elements = [self.current]
        self.blocks = []
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        # Treat marked sections as comments, as browsers do; HTMLParser raises on unknown ones.
        html = _LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<! ["))
        # The newline flushes trailing text. close() would also emit an incomplete tag as text, in quadratic time.
        self.feed(html + "\n")
        self._end_block()
        while self.current.parent:
            self._leave()
        self.current.end = len(self.blocks)

    def _end_block(self) -> None:
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            link_density = self.link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                _Block(
                    text,
                    max(len(words), len(text) // _CHARS_PER_WORD),
                    link_density,
                    self.current,
                )
            )
        self.pieces, self.link_chars = [], 0

    def _leave(self) -> str:
        closed_element, self.current = self.current, self.current.parent
        closed_element.end = len(self.blocks)
        self.open_tags[closed_element.tag] -= 1
        return closed_element.tag

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Return the comment's end offset using browser rules; an unclosed comment runs to the end of the page."""
        return _COMMENT_END.search(self.rawdata, start + len("<!")).end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.in_link = "href" in attributes
        elif tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            if not self.current.is_unseen:
                self._end_block()
            while self.current.tag == "p" or self.current.tag in _SIBLING_TAGS.get(
                tag, ()
            ):
                self._leave()
        # Track inline elements inside hidden content too, so their end tags do not close a hidden ancestor early.
        is_invisible = (
            self.current.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        )
        if tag not in _VOID_TAGS and (is_invisible or tag not in _INLINE_TAGS):
            self.current = _Element(
                tag,
                self.current,
                _classify_region(tag, attributes),
                is_invisible,
                len(self.blocks),
            )
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.in_link = False
        elif tag not in _INLINE_TAGS and not self.current.is_unseen:
            self._end_block()
            self.in_link = False
        if self.open_tags[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.current.is_unseen:
            self.pieces.append(data)
            self.link_chars += len("".join(data.split())) if self.in_link else 0


def _propagate_regions(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate regions to descendants, ignoring boilerplate labels on the main content's wrappers and headers."""
    markers = [block.element.tag == "h1" for block in blocks]
    if not any(markers):
        markers = [
            block.element.container().tag in ("article", "main") for block in blocks
        ]
    cum_markers = [0, *accumulate(markers)]
    cum_words = [0, *accumulate(block.unlinked_words() for block in blocks)]
    for element in elements[1:]:
        start = element.start
        end = element.end
        parent_region = element.parent.region
        is_primary = (
            parent_region == ARTICLE
            or 2 * (cum_words[end] - cum_words[start]) > cum_words[-1]
        )
        wraps_content = (
            element.region == FURNITURE
            and is_primary
            and cum_markers[end] > cum_markers[start]
        )
        own_region = (
            UNMARKED
            if wraps_content or element.tag in ("html", "body", *_HEADING_TAGS)
            else element.region
        )
        element.region = (
            FURNITURE
            if FURNITURE in (own_region, parent_region)
            else max(own_region, parent_region)
        )


def _find_densest_element_blocks(
    elements: list[_Element], blocks: list[_Block]
) -> set[int]:
    """Return the block indices of the element with the most unlinked words, halving their weight per nesting level.

    Content regions and a leading headline boost the score, since user comments can be longer than the article.
    The result also includes the element's enclosing article and any sizeable siblings with the same region label.
    """
    weights = dict.fromkeys(elements, 0.0)
    for block in blocks:
        weights[block.element] += block.unlinked_words() * block.element.region**2
    for element in reversed(elements[1:]):
        skip_decay = element.n_blocks() in (1, element.parent.n_blocks())
        weights[element.parent] += weights[element] / (1 if skip_decay else 2)

    def score_element(element: _Element) -> float:
        leading_blocks = blocks[element.start : min(element.start + 2, element.end)]
        has_headline = any(
            block.element.tag == "h1" and not block.link_density
            for block in leading_blocks
        )
        return weights[element] * (
            3 if has_headline and 1 < element.n_blocks() < len(blocks) else 1
        )

    densest = max(reversed(elements), key=score_element)
    while densest.parent and densest.parent.region == ARTICLE:
        densest = densest.parent
    selected = [densest]
    if densest.parent and densest.region > densest.parent.region:
        siblings = (
            other
            for other in elements
            if other.parent is densest.parent and other.region == densest.region
        )
        selected += [
            other for other in siblings if 5 * weights[other] >= weights[densest]
        ]
    return {idx for section in selected for idx in range(section.start, section.end)}


def extract_text_blocks(html: str | None) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the text and ``FEATURES`` of each block on a page, in document order.

    Any non-inline tag ends a block. Character references are decoded, and whitespace is collapsed to
    single spaces. Scripts, styles, comments, form controls and hidden elements produce no text, nor does an
    incomplete tag at the end of the page.
    ``in_densest`` is 0.5 when the densest element spans the whole page, including link-heavy blocks such as menus.
    """
    parser = _BlockParser(html or "")
    elements, blocks = parser.elements, parser.blocks
    _propagate_regions(elements, blocks)
    densest_indices = _find_densest_element_blocks(elements, blocks)
    is_flat = len(densest_indices) == len(blocks) and any(
        block.link_density > 0.5 for block in blocks
    )
    cum_words = [0, *accumulate(block.words for block in blocks)]
    cum_link_words = [
        0,
        *accumulate(block.words * block.link_density for block in blocks),
    ]
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]

    def get_features(idx: int, element: _Element) -> tuple[float, ...]:
        start = element.container().start
        end = element.container().end
        return (
            *padded_stats[idx + 1],
            *padded_stats[idx],
            *padded_stats[idx + 2],
            (cum_link_words[end] - cum_link_words[start])
            / (cum_words[end] - cum_words[start]),
            element.tag in _HEADING_TAGS,
            element.region,
            (idx in densest_indices) / (1 + is_flat),
        )

    return [block.text for block in blocks], [
        get_features(idx, block.element) for idx, block in enumerate(blocks)
    ]
