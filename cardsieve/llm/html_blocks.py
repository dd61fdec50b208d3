"""Parse a web page into text blocks in document order and extract markup features for each block."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

FEATURES = tuple(
    "length link_share prose_tag sentence_end headline in_story beside_article in_furniture".split()
)

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article body br center details div dl fieldset figure hgroup hr html legend main ol section summary "
        "table tbody td tfoot th thead tr ul".split()
    )
)
# Open elements that a start tag implicitly closes, in addition to <p>.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_RE = re.compile(
    r"\b(ads?|adsbygoogle|adslot|advert\w*|alert|aside|banner|breadcrumbs?|byline|comment(s|list|box)?|complementary"
    r"|consent|contentinfo|cookie\w*|copyright|dialog|discussion|disqus|foot|\w*footer|gdpr|header|login|masthead"
    r"|\w*menu|menubar|modal|(main|side|site|sub|top)?nav(bar|igation)?|newsletter|notice|pager|pagination|popup"
    r"|promo\w*|recommended|related|repl(y|ies)|respond|search|shar(e|ing)|side|sidebar|signup|social|sponsor\w*"
    r"|subscribe|tags|teaser|toolbar|topbar|trending|widgets?)\b"
)
# Captions that identify a boilerplate section when the markup doesn't.
_BOILERPLATE_CAPTION_RE = re.compile(
    r"(\d+ )?((reader )?comments?|leave a (comment|reply)|advertisement|sponsored|share this"
    r"|related (articles|links|posts|stories))( \(\d+\))?:?",
    re.IGNORECASE,
)
_CONTENT_NAME_RE = re.compile(r"\b(article|content|entry|main|post|story)\b")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_PARAGRAPH_CHARS = 80
# A headline counts as part of the main content if that content starts within this many blocks.
_LEAD_BLOCKS = 5


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    box: "_Element | None" = None
    depth: int = 0
    names: str = ""
    css_class: str = ""
    unread: bool = False
    is_link: bool = False
    # Summary of the element's subtree.
    first_block: int = 0
    captioned: bool = False
    blocks: int = 0
    link_blocks: int = 0
    chars: int = 0
    paragraphs: int = 0
    has_headline: bool = False
    has_article: bool = False
    has_main: bool = False
    has_story_name: bool = False
    # Context derived from the element and its ancestors.
    article: "_Element | None" = None
    in_main: bool = False
    in_furniture: bool = False


@dataclass
class _Block:
    text: str
    link_share: float
    box: _Element
    distance: int

    @property
    def chars(self) -> float:
        return len(self.text) * (1 - self.link_share)

    @property
    def ends_sentence(self) -> bool:
        return self.text[-1] in ".!?…。"


class _BlockParser(HTMLParser):
    """Tracks open elements and splits text at block-level boundaries, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.top = _Element("")
        self.top.box = self.top
        self.elements = [self.top]
        self.blocks = []
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.last_depth = 0
        self.least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self.top.box.tag == "p"
                and tag != "br"
                or self.top.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self.top.box.tag)
        if tag in _VOID_TAGS:
            return
        parent = self.top
        attributes = {name: value or "" for name, value in attrs}
        element = _Element(
            tag,
            parent,
            parent.box,
            parent.depth + 1,
            unread=parent.unread or tag in _SKIPPED_TAGS,
        )
        if attributes:
            if tag in _HEADING_TAGS:
                # A heading's id repeats its text and says nothing about its role in the page.
                attributes.pop("id", None)
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            element.names = " ".join(_NAME_TOKEN_RE.findall(attribute_text)).lower()
            element.css_class = attributes.get("class", "")
            element.has_story_name = bool(_CONTENT_NAME_RE.search(element.names))
            is_hidden = (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            is_hidden = is_hidden or _HIDDEN_STYLE_RE.search(
                attributes.get("style", "")
            )
            element.unread |= bool(is_hidden) and tag not in ("html", "body")
        element.is_link = parent.is_link or "href" in attributes
        if tag in _BLOCK_TAGS:
            element.box = element
        elif not self.open_tags["pre"]:
            # Inline boilerplate can't be removed from its sentence, so count it towards the block's link density.
            element.is_link |= tag == "label" or bool(
                _BOILERPLATE_NAME_RE.search(element.names)
            )
        element.has_headline, element.has_article = tag == "h1", tag == "article"
        element.has_main = element.in_main = (
            tag == "main" or attributes.get("role") == "main"
        )
        element.first_block = len(self.blocks)
        self.top = element
        self.elements.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _HEADING_TAGS and self.top.box.tag in _HEADING_TAGS:
            tag = self.top.box.tag
        target_count = self.open_tags[tag] - 1
        while 0 <= target_count < self.open_tags[tag]:
            if self.top.box is self.top:
                self.end_block()
            self.open_tags[self.top.tag] -= 1
            self.top = self.top.parent
            self.least_depth = min(self.least_depth, self.top.depth)

    def handle_data(self, data: str) -> None:
        if not self.top.unread:
            self.pieces.append(data)
            if self.top.is_link:
                self.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            container = self.top.box
            distance = (
                self.last_depth
                + container.depth
                - 2 * min(self.least_depth, container.depth)
            )
            self.blocks.append(
                _Block(text, min(self.link_chars / len(text), 1.0), container, distance)
            )
            self.last_depth = self.least_depth = container.depth
        self.pieces, self.link_chars = [], 0


def extract_block_features(html: str) -> list[tuple]:
    """Return each block's text, DOM distance from the previous block, previous sibling index (or -1) and ``FEATURES``."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BOM}"))
    parser.close()
    parser.end_block()
    blocks, elements = parser.blocks, parser.elements
    _mark_boilerplate(elements, blocks)
    articles = _find_main_articles(blocks)
    main_content = articles or _find_densest_containers(elements, blocks)
    for element in elements:
        if element.parent in main_content:
            main_content.add(element)

    start = next((i for i, block in enumerate(blocks) if block.box in main_content), 0)
    lookback = (
        ()
        if any(element.has_headline for element in main_content)
        else range(max(start - _LEAD_BLOCKS, 0), start)
    )
    headline_indices = (
        i
        for i in lookback
        if blocks[i].box.tag == "h1" and not blocks[i].box.in_furniture
    )
    lead_start = max(headline_indices, default=start)
    feature_rows, last_child_index = [], {}
    for i, block in enumerate(blocks):
        container = block.box
        in_main_content = container in main_content or lead_start <= i < start
        features = (
            min(math.log2(1 + len(block.text) / 20) / 4, 1.0),
            block.link_share,
            container.tag in _PROSE_TAGS,
            block.ends_sentence,
            container.tag == "h1",
            in_main_content,
            bool(articles) and not in_main_content,
            container.in_furniture,
        )
        feature_rows.append(
            (
                block.text,
                block.distance,
                last_child_index.get(container.parent, -1),
                *map(float, features),
            )
        )
        last_child_index[container.parent] = i
    return feature_rows


def _mark_boilerplate(elements: list[_Element], blocks: list[_Block]) -> None:
    for i, block in enumerate(blocks):
        if (
            _BOILERPLATE_CAPTION_RE.fullmatch(block.text)
            and block.box.tag not in _CELLS
        ):
            block.box.captioned = True
            if block.box.parent and block.box.parent.first_block == i:
                block.box.parent.captioned = True
        block.box.blocks += 1
        block.box.link_blocks += block.link_share > 0.5
        block.box.chars += block.chars
        block.box.paragraphs += block.chars >= _PARAGRAPH_CHARS
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.blocks += element.blocks
        parent.link_blocks += element.link_blocks
        parent.chars += element.chars
        parent.paragraphs += element.paragraphs
        parent.has_headline |= element.has_headline
        parent.has_article |= element.has_article
        parent.has_main |= element.has_main
        parent.has_story_name |= element.has_story_name
    root = elements[0]
    for element in elements[1:]:
        parent = element.parent
        element.in_main |= parent.in_main
        element.article = parent.article or (
            element if element.tag == "article" else None
        )
        element.in_furniture = (
            parent.in_furniture
            or _is_boilerplate(element, root)
            or _is_card(element, root, blocks)
        )


def _is_boilerplate(element: _Element, root: _Element) -> bool:
    """Return whether the tag, attributes or caption indicate boilerplate and the element doesn't wrap the main content."""
    markers = {match[0] for match in _BOILERPLATE_NAME_RE.finditer(element.names)} | (
        {element.tag} & _BOILERPLATE_TAGS
    )
    if element.captioned:
        markers.add("caption")
    outer_article = element.parent.article
    if (
        element.tag == "article"
        and outer_article
        and outer_article.has_headline
        and not element.has_headline
    ):
        # Treat a nested <article> as a comment on the outer one.
        return True
    if not markers or element.tag in ("html", "body") or element.has_main:
        return False
    if element.has_headline:
        is_content_header = markers == {"header"} and (
            element.article or element.in_main or _CONTENT_NAME_RE.search(element.names)
        )
        return not (is_content_header or element.has_article or element.paragraphs >= 2)
    is_layout = (
        markers <= {"caption", "form", "side", "sidebar"}
        and element.chars > 0.8 * root.chars
    )
    has_main_content = (
        element.has_article
        or element.paragraphs >= 3
        and not (root.has_article or root.has_headline)
    )
    return not (is_layout and has_main_content)


def _is_card(element: _Element, root: _Element, blocks: list[_Block]) -> bool:
    """Return whether a small container is structured like a teaser, comment or sidebar, even if not named as one."""
    if (
        element.tag not in ("div", "section")
        or element.blocks < 2
        or 2 * element.chars >= root.chars
    ):
        return False
    if (
        element.has_headline
        or element.has_article
        or element.has_main
        or element.has_story_name
    ):
        return False
    if element.link_blocks >= 3 and 2 * element.link_blocks > element.blocks:
        return element.paragraphs <= (0 if element.article else 1)
    first_block = blocks[element.first_block]
    is_label = (
        len(first_block.text) < 40
        and first_block.box.tag not in _PROSE_TAGS | _CELLS
        and not first_block.ends_sentence
    )
    is_link = first_block.link_share > 0.5 and first_block.box.tag != "p"
    # Require both signals inside an article, which can have its own labelled notes and linked headings.
    return element.blocks <= 4 and (
        is_label and is_link if element.article else is_label or is_link
    )


def _find_main_articles(blocks: list[_Block]) -> set[_Element]:
    """Return the <article> elements with a headline, falling back to those with enough of the text not to be teasers."""
    char_counts = Counter()
    for block in blocks:
        if not block.box.in_furniture:
            char_counts[block.box.article] += block.chars
    non_article_chars = char_counts.pop(None, 0)
    with_headline = {article for article in char_counts if article.has_headline}
    return with_headline or {
        article
        for article, size in char_counts.items()
        if 3 * size > max(non_article_chars, *char_counts.values())
    }


def _find_densest_containers(
    elements: list[_Element], blocks: list[_Block]
) -> set[_Element]:
    """Return the container with the most body text, discounted by nesting depth, and any similarly structured siblings."""
    text_scores = Counter()
    for block in blocks:
        if not block.box.in_furniture and block.link_share < 0.5:
            container = block.box.parent if block.box.tag in _PROSE_TAGS else block.box
            for weight in (1.0, 0.6, 0.3):
                if container:
                    text_scores[container] += weight * block.chars
                    container = container.parent

    def score_container(element: _Element) -> float:
        wraps_page = element.tag in ("", "html", "body")
        boost = (
            2 * element.has_headline
            + element.in_main
            + bool(_CONTENT_NAME_RE.search(element.names))
        )
        return text_scores[element] * (1 if wraps_page else 1 + boost)

    best = max(text_scores, key=score_container, default=None)
    if best is None:
        return set()
    while best.tag in _PROSE_TAGS | {"dl", "ol", "ul"}:
        best = best.parent
    if not (best.css_class or best.tag == "section" or best.blocks == 1):
        return {best}
    sibling_key = (best.parent, best.tag, best.css_class)
    return {
        other
        for other in elements
        if (other.parent, other.tag, other.css_class) == sibling_key
    }
