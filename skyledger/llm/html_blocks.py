"""Parse an HTML page into a tree of block elements and their text. Malformed markup is handled as in browsers."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset("blockquote dd dt li p pre".split())
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside caption center details dialog div dl fieldset figcaption figure footer form header "
    "hgroup hr legend main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "p": _HEADING_TAGS}
# Words in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies dialog discussion foot footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Minimum length of paragraph text under a heading to infer an article when the page declares none.
_MIN_INFERRED_ARTICLE_LENGTH = 200

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits; truncating to eight still gives an out-of-range code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `label` is its tag plus its class, id and role words; `cue` is its boilerplate indicator."""

    tag: str
    label: str
    parent: "Element | None" = None
    cue: str | None = None
    layout: list[str] = field(default_factory=list)

    @property
    def is_bare_prose(self) -> bool:
        return self.label in _PROSE_TAGS


@dataclass(slots=True)
class Block:
    """A text block. `is_furniture` (boilerplate) and `in_article` are derived from the page's own markup."""

    element: Element
    text: str
    is_furniture: bool
    in_article: bool = False


def parse_page(markup: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements (parents first) and the text blocks (in document order). Runs in linear time."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(markup, position):
        parser.add_text(markup[position : match.start()])
        is_end_tag, tag, attributes = match.groups("")
        position, tag = match.end(), tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                markup, position
            )
            position = end_match.start() if end_match else len(markup)
        elif tag not in ("", "html", "head", "body"):
            parser.start(tag, attributes)
    parser.add_text(markup[position:])
    parser.end_block()
    _mark_boilerplate(parser.elements, parser.blocks)
    return parser.elements, parser.blocks


def _classify_element(tag: str, attributes: str) -> tuple[str, str, str | None]:
    """Return an element's effective tag, label and boilerplate cue."""
    cue = tag if tag in _BOILERPLATE_TAGS else None
    if not attributes:
        return tag, tag, cue
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are generated from the heading text.
    label_attributes = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    )
    label = [tag]
    for name in " ".join(
        values.get(attribute, "") for attribute in label_attributes
    ).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        label += words
        if words and words[0] not in _MODIFIER_WORDS:
            cue = cue or next(
                (word for word in words if word in _BOILERPLATE_WORDS), None
            )
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        label.append(cue := "hidden")
    return "main" if values.get("role") == "main" else tag, " ".join(label), cue


class _BlockParser:
    """Tracks the stack of open tags, each with its block element and whether its text is hidden or inside a link."""

    def __init__(self):
        self.elements = [Element("body", "body")]
        self.blocks = []
        self._open = [("body", self.elements[0], False, False)]
        self._depths = defaultdict(list)
        self._parts, self._linked = [], []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1][1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        _, element, is_hidden, in_link = self._open[-1]
        effective_tag, label, cue = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            if element.layout[-1:] != [label]:
                element.layout.append(label)
            element = Element(effective_tag, label, element, cue)
            self.elements.append(element)
        else:
            is_hidden = is_hidden or (cue is not None and element.tag != "pre")
        self._depths[tag].append(len(self._open))
        self._open.append(
            (
                tag,
                element,
                is_hidden,
                in_link or (tag == "a" and "href" in attributes.lower()),
            )
        )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        _, element, is_hidden, _ = self._open[depth]
        # A misnested formatting end tag does not close the blocks opened inside it.
        if tag in _BLOCK_TAGS or is_hidden or element is self._open[-1][1]:
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()

    def add_text(self, raw: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if raw and not is_hidden:
            self._parts.append(
                html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            if in_link:
                self._linked.append(len(self._parts[-1].strip()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1][1]
            could_be_menu = len(self._linked) > 1 or (
                element.tag != "p" and element.tag not in _HEADING_TAGS
            )
            self.blocks.append(
                Block(
                    element,
                    text,
                    could_be_menu and 3 * sum(self._linked) > 2 * len(text),
                )
            )
        self._parts, self._linked = [], []


def _mark_boilerplate(elements: list[Element], blocks: list[Block]) -> None:
    """Flag text in boilerplate elements, text outside the article, and link lists outside a declared article."""
    declared_content = [
        _collect_descendants(elements, {node for node in elements if node.tag == tag})
        for tag in ("article", "main")
    ]
    boilerplate = _collect_descendants(
        elements,
        _find_boilerplate_elements(elements, blocks, set().union(*declared_content)),
    )
    candidates = [block for block in blocks if block.element not in boilerplate]
    if article := next(
        (region for region in declared_content if _is_main_article(region, candidates)),
        None,
    ):
        has_title = any(element.tag == "h1" for element in article)
        for block in candidates:
            block.in_article = block.element in article
            block.is_furniture = not block.in_article and (
                has_title or block.element.tag != "h1"
            )
    elif article := _infer_article(
        elements, [block for block in candidates if not block.is_furniture]
    ):
        boilerplate.update(element for element in elements if element not in article)
    for block in blocks:
        block.is_furniture |= block.element in boilerplate


def _collect_descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    """Return `roots` and all their descendants."""
    descendants = set(roots)
    for element in elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _collect_ancestors(leaves: Iterable[Element]) -> set[Element]:
    """Return `leaves` and all their ancestors."""
    ancestors = set()
    for element in leaves:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _find_boilerplate_elements(
    elements: list[Element], blocks: list[Block], declared_content: set[Element]
) -> set[Element]:
    """Return elements with a boilerplate cue, excluding the article's header and whole-page forms or wrappers."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
    title_ancestors, main_ancestors = (
        _collect_ancestors(node for node in elements if node.tag == tag)
        for tag in ("h1", "main")
    )

    def is_content(element: Element) -> bool:
        if element.cue == "header":
            return element in title_ancestors and (
                element in declared_content
                or not _ARTICLE_WORDS.isdisjoint(element.label.split())
            )
        return (
            element in title_ancestors
            and element.tag in ("div", "form", "article")
            and 2 * char_counts[element] > char_counts[None]
        )

    return {
        element
        for element in elements
        if element.cue and element not in main_ancestors and not is_content(element)
    }


def _is_main_article(elements: set[Element], blocks: list[Block]) -> bool:
    """Check that `elements` contain the title or over a third of the text, since pages also tag teasers as articles."""
    article_blocks = [block for block in blocks if block.element in elements]
    has_title = any(block.element.tag == "h1" for block in article_blocks)
    return has_title or 3 * sum(len(block.text) for block in article_blocks) > sum(
        len(block.text) for block in blocks
    )


def _infer_article(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the smallest subtree containing the longest paragraph group and its title, plus same-label siblings."""
    indices_by_parent = defaultdict(list)
    for index, block in enumerate(blocks):
        if block.element.tag == "p":
            indices_by_parent[block.element.parent].append(index)
    char_counts = {
        parent: sum(len(blocks[index].text) for index in indices)
        for parent, indices in indices_by_parent.items()
    }
    root = max(char_counts, key=char_counts.get, default=None)
    if (
        root is None
        or len(indices_by_parent[root]) < 2
        or char_counts[root] < _MIN_INFERRED_ARTICLE_LENGTH
    ):
        return set()
    headings = [block.element for block in blocks if block.element.tag in _HEADING_TAGS]
    title = min(headings, key=lambda heading: heading.tag, default=None)
    if not any(
        block.element is title for block in blocks[: indices_by_parent[root][-1]]
    ):
        return set()
    title_ancestors = _collect_ancestors([title])
    while root not in title_ancestors:
        root = root.parent
    # Sections of an article share a label, but so do plain div and td layout containers, so exclude those.
    matching_siblings = {
        node
        for node in elements
        if node.parent is root.parent and node.label == root.label not in ("div", "td")
    }
    return _collect_descendants(elements, matching_siblings | {root})
