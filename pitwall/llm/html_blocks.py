"""Split HTML into a flat list of text blocks in a single pass, without building a DOM.

A block is the text between two block-level tags. It records its word and linked-word counts, plus
two properties inferred from the markup: its element `kind` and its page `zone`. `html_text` uses
these as classifier features; this module only drops content that is not rendered as body text.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

BLOCK_SCHEMA = (
    "struct<text: string, words: int, linked_words: int, kind: int, zone: int>"
)

# Zones, from least to most likely to hold main text: boilerplate such as menus and ads; outside the
# marked main content; on a page with no marked main content; in the main content; in the article.
FURNITURE, OUTSIDE, UNMARKED, MAIN, ARTICLE = range(5)
# Element kinds: other, list item or table cell, paragraph, subheading (h2-h6), and title (h1).
OTHER, ITEM, PARAGRAPH, HEADING, TITLE = range(5)

_BLOCK_KIND_BY_TAG = {
    **dict.fromkeys("li dt dd td th caption figcaption".split(), ITEM),
    **dict.fromkeys("p pre blockquote".split(), PARAGRAPH),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING),
    "h1": TITLE,
}
# HTML tag categories: block-level, void (no end tag), raw text (no nested markup), and non-text.
_BLOCK_LEVEL_TAGS = {
    *_BLOCK_KIND_BY_TAG,
    *"address article aside body center details dialog div dl fieldset figure footer form".split(),
    *"header hgroup hr html legend main menu nav ol section summary table tbody tfoot".split(),
    *"thead tr ul".split(),
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Tags, ARIA roles and class/id keywords that identify boilerplate and main content.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = {
    *"ad ads adsense advert advertisement advertising adverts alert aside banner".split(),
    *"breadcrumb breadcrumbs byline comment comments complementary consent contentinfo".split(),
    *"cookie cookies copyright dialog disqus foot footer gdpr header masthead menu modal".split(),
    *"nav navbar navigation newsletter notice pager pagination popup promo related".split(),
    *"replies reply search share sharing side sidebar social sponsor sponsored subscribe".split(),
    *"tags toolbar topbar widget".split(),
}
_MAIN_CONTENT_KEYWORDS = set("article content entry main post story".split())
# Comment section headings in English, German, French and Spanish. A `bare` match is ambiguous, as
# it could also be a section heading within the article.
_COMMENT_WORDS_PATTERN = "comments?|kommentare?|commentaires?|comentarios?"
_COMMENTS_HEADING = re.compile(
    rf"""(?: (?P<bare> {_COMMENT_WORDS_PATTERN})
           | (?: [0-9]+ | no | one | readers?['’]? | user) [ ] (?: {_COMMENT_WORDS_PATTERN} | reply | replies)
           | (?: {_COMMENT_WORDS_PATTERN} | replies) [ ]? \([0-9]+\)
           | (?: leave | add | post | write) [ ] a [ ] (?: comment | reply) ) :?""",
    re.IGNORECASE | re.VERBOSE,
)

_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?(?: --!?> | \Z))
           | (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as `has-sidebar` or `tag-social` describe the page, not a region of it.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Thai, kana and CJK ideographs are written without spaces, so count two characters as one word.
_UNSEGMENTED_CHAR_PAIR = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u4e00-\u9fff]{2}")
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Treat a boilerplate region as a layout wrapper if it contains the title and at least this fraction
# of the page's words.
_WRAPPER_SHARE = 0.8


class Block(NamedTuple):
    """A block of visible, whitespace-normalized text and its features."""

    text: str
    words: int
    linked_words: int
    kind: int
    zone: int


def cut_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in order, tolerating missing, unmatched and unterminated tags."""
    html, page, pos = html or "", _PageState(), 0
    while markup := _MARKUP.search(html, pos):
        page.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            page.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
        else:
            page.open(tag, attributes)
    page.add_text(html[pos:])
    return page.blocks()


@dataclass(eq=False)
class _Region:
    """An element with a candidate zone (`claim`). `words` and `has_title` cover its subtree."""

    claim: int
    parent: "_Region | None" = None
    name: str = ""
    words: int = 0
    has_title: bool = False
    zone: int = UNMARKED


class _Element(NamedTuple):
    """An open element and the state inherited by its text.

    `block` is the stack index of the innermost block-level element. `comments_under` is the tag of
    the heading, if any, that started a comment section within this element.
    """

    name: str
    block: int
    region: _Region
    linked: bool = False
    unseen: bool = False
    comments_under: str = ""


class _PageState:
    """Parser state: the completed blocks and the stack of open elements."""

    def __init__(self):
        self._regions = [_Region(UNMARKED)]
        self._open = [_Element("", 0, self._regions[0])]
        self._places = defaultdict(list)
        self._texts = []
        self._linked_words = 0
        self._found = []

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].unseen:
            self._texts.append(unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text)))
            if self._open[-1].linked:
                self._linked_words += _count_words(self._texts[-1])

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            self._close_innermost("p")
            if _BLOCK_KIND_BY_TAG.get(tag) == ITEM:
                self._close_innermost(tag)
            elif _BLOCK_KIND_BY_TAG.get(tag, OTHER) >= HEADING:
                self._end_comments(tag)
        elif tag == "a":
            self.close("a")
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag != "a" and tag not in _BLOCK_LEVEL_TAGS
        ):
            self.add_text(" " * (tag == "br"))
            return
        parent, depth = self._open[-1], len(self._open)
        candidate_zone, is_hidden = _classify_element(tag, attributes)
        region = parent.region
        # Inside code, classes such as `comment` are only used for syntax highlighting.
        if candidate_zone != UNMARKED and not (
            self._places["pre"] or self._places["code"]
        ):
            if tag in _BLOCK_LEVEL_TAGS or candidate_zone == FURNITURE:
                self._end_block()
                self._regions.append(region := _Region(candidate_zone, region, tag))
        block_depth = depth if tag in _BLOCK_LEVEL_TAGS else parent.block
        is_linked = parent.linked or (tag == "a" and "href" in attributes.lower())
        self._places[tag].append(depth)
        self._open.append(
            _Element(tag, block_depth, region, is_linked, parent.unseen or is_hidden)
        )

    def close(self, tag: str) -> None:
        n_blocks_before = len(self._found)
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        if not self._places[tag]:
            self.add_text(" " * (tag == "br"))
            return
        depth = self._places[tag][-1]
        innermost = self._open[-1]
        # An inline end tag such as </b> or </i> does not close blocks opened inside the element.
        if (
            tag in _BLOCK_LEVEL_TAGS
            or tag in _NON_TEXT_TAGS
            or tag == "a"
            or depth > innermost.block
        ):
            if self._open[depth - 1].region is not innermost.region:
                self._end_block()
            while len(self._open) > depth:
                self._places[self._open.pop().name].pop()
            if (
                _BLOCK_KIND_BY_TAG.get(tag) == HEADING
                and len(self._found) > n_blocks_before
            ):
                self._begin_comments(tag, self._found[-1][0])

    def blocks(self) -> list[Block]:
        self._end_block()
        _resolve_zones(self._regions)
        return [Block(*fields, region.zone) for *fields, region in self._found]

    def _begin_comments(self, heading_tag: str, text: str) -> None:
        """Mark a comment section heading and the rest of its parent element as boilerplate."""
        parent = self._open[-1]
        match = _COMMENTS_HEADING.fullmatch(text)
        if (
            not match
            or parent.comments_under
            or (match["bare"] and self._places["article"])
        ):
            return
        self._regions.append(region := _Region(FURNITURE, parent.region))
        self._open[-1] = parent._replace(region=region, comments_under=heading_tag)
        self._found[-1] = (*self._found[-1][:-1], region)

    def _end_comments(self, heading_tag: str) -> None:
        """End the comment section at a heading of equal or higher rank than its opening heading."""
        parent = self._open[-1]
        if heading_tag <= parent.comments_under:
            self._open[-1] = parent._replace(
                region=parent.region.parent, comments_under=""
            )

    def _close_innermost(self, tag: str) -> None:
        if self._open[self._open[-1].block].name == tag:
            self.close(tag)

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            element = self._open[-1]
            n_words = _count_words(text)
            kind = _BLOCK_KIND_BY_TAG.get(self._open[element.block].name, OTHER)
            region = element.region
            # A heading in an article's own <header> is its title, not boilerplate.
            if (
                kind >= HEADING
                and region.name == "header"
                and region.parent.claim == ARTICLE
            ):
                region = region.parent
            region.words += n_words
            region.has_title |= kind == TITLE
            self._found.append(
                (text, n_words, min(self._linked_words, n_words), kind, region)
            )
        self._texts, self._linked_words = [], 0


def _count_words(text: str) -> int:
    return len(text.split()) + (
        0 if text.isascii() else len(_UNSEGMENTED_CHAR_PAIR.findall(text))
    )


def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's candidate zone and whether it is hidden."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    marked_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    # Treat <html> and <body> as visible, since pages only hide them until their scripts have run.
    is_hidden = tag in _NON_TEXT_TAGS or (marked_hidden and tag not in ("html", "body"))
    keywords = set()
    if attrs and tag not in ("html", "body", "main", "a"):
        identifiers = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        )
        keywords = set(
            map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", identifiers)))
        )
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_KEYWORDS:
        return FURNITURE, bool(is_hidden)
    if tag == "article":
        return ARTICLE, bool(is_hidden)
    return (
        MAIN if tag == "main" or keywords & _MAIN_CONTENT_KEYWORDS else UNMARKED
    ), bool(is_hidden)


def _resolve_zones(regions: list[_Region]) -> None:
    """Assign each region's final zone. Expects the root first and parents before their children."""
    own_stats = [(region.words, region.has_title) for region in regions]
    for region in reversed(regions[1:]):
        region.parent.words += region.words
        region.parent.has_title |= region.has_title
    main_candidates = (
        r for r in regions if r.name == "main" or r.claim == ARTICLE and r.has_title
    )
    wrappers = set()
    ancestor = max(main_candidates, key=lambda r: r.words, default=None)
    while ancestor:
        wrappers.add(ancestor)
        ancestor = ancestor.parent
    for region in regions[1:]:
        is_page_wrapper = (
            region.has_title and region.words >= _WRAPPER_SHARE * regions[0].words
        )
        is_boilerplate = region.claim == FURNITURE and not (
            is_page_wrapper or region in wrappers
        )
        parent_zone = region.parent.zone
        in_boilerplate = is_boilerplate or parent_zone == FURNITURE
        region.zone = FURNITURE if in_boilerplate else max(parent_zone, region.claim)

    # A zone demotes lower zones to OUTSIDE only if it has the title or more words than they do.
    words_by_zone = [0] * (ARTICLE + 1)
    zones_with_title = set()
    for region, (n_words, has_title) in zip(regions, own_stats):
        words_by_zone[region.zone] += n_words
        if has_title:
            zones_with_title.add(region.zone)
    for zone in (ARTICLE, MAIN):
        if max(zones_with_title, default=0) >= zone or sum(words_by_zone[zone:]) > sum(
            words_by_zone[UNMARKED:zone]
        ):
            for region in regions:
                if UNMARKED <= region.zone < zone:
                    region.zone = OUTSIDE
            return
