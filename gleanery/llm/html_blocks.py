"""Split an HTML page into text blocks, each with its position in the document tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Matches a comment, a raw text element, a tag or a declaration, any of which may be truncated.
MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
    | [!?/][^>]*(?:>|\Z) | \Z )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes such as `has-sidebar` or `tag-social` do not describe the element itself.
INCIDENTAL_NAME = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
INLINE_TAGS = _word_set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr"
)
SKIPPED_TAGS = _word_set(
    "audio button canvas datalist object select svg template video"
)
BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")
# Maps a start tag to the elements it implicitly closes when one is the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in a class, id or role that indicate an element's purpose.
BOILERPLATE_HINTS = _word_set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot "
    "footer header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget"
)
ARTICLE_HINTS = _word_set("article content entry main post story")
# Confidence levels, based on the markup, that an element contains the article.
UNMARKED, HINTED, MAIN, ARTICLE = range(4)
TAG_MARKS = {"main": MAIN, "article": ARTICLE}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its nearest enclosing block and boilerplate (`furniture`) elements."""

    name: str
    parent: "Element | None" = None
    block: "Element | None" = None
    furniture: "Element | None" = None
    mark: int = UNMARKED
    in_link: bool = False
    is_hidden: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


def _child(parent: Element, name: str, attributes: str) -> Element:
    hints, is_hidden = set(), name in SKIPPED_TAGS
    for key, *value_groups in ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), "".join(value_groups)
        if key in ("class", "id", "role", "itemprop") and name not in (
            "html",
            "body",
            "main",
        ):
            hints.update(
                map(str.lower, NAME_PART.findall(INCIDENTAL_NAME.sub("", value)))
            )
        is_hidden |= (
            key == "hidden" or key == "style" and bool(INVISIBLE_STYLE.search(value))
        )
    is_boilerplate = name in BOILERPLATE_TAGS or not hints.isdisjoint(BOILERPLATE_HINTS)
    mark = TAG_MARKS.get(name, UNMARKED if hints.isdisjoint(ARTICLE_HINTS) else HINTED)
    child = Element(
        name, parent, parent.block, None if name == "main" else parent.furniture
    )
    child.mark = parent.mark if is_boilerplate else max(parent.mark, mark)
    child.in_link, child.is_hidden = (
        parent.in_link or name == "a",
        parent.is_hidden or is_hidden,
    )
    if is_boilerplate:
        child.furniture = child
    if is_boilerplate or name not in INLINE_TAGS:
        child.block = child
    return child


class _BlockParser:
    """Tracks open elements and ends a text block whenever the innermost block element changes."""

    def __init__(self):
        self.current = Element("")
        self.current.block = self.current.parent = self.current
        self.open_names = Counter()
        self.blocks = []
        self.texts = []
        self.linked = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self.current.is_hidden:
            self.texts.append(unescape(raw_text))
            self.linked += len(self.texts[-1].strip()) if self.current.in_link else 0

    def end_block(self) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                self.blocks.append(
                    Block(text, min(self.linked / len(text), 1), self.current.block)
                )
            self.texts, self.linked = [], 0

    def close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its open descendants."""
        remaining = self.open_names[name] - 1
        while self.open_names[name] > remaining >= 0:
            if self.current.block is self.current:
                self.end_block()
            self.open_names[self.current.name] -= 1
            self.current = self.current.parent

    def start(self, name: str, attributes: str) -> None:
        if name in VOID_TAGS or attributes.endswith("/") and name in SKIPPED_TAGS:
            self.add_text("" if name in INLINE_TAGS else " ")
            return
        if name not in INLINE_TAGS and name not in SKIPPED_TAGS:
            while self.current.block.name in IMPLIED_END_TAGS.get(name, ("p",)):
                self.close(self.current.block.name)
        child = _child(self.current, name, attributes)
        if child.block is child:
            self.end_block()
        self.open_names[name] += 1
        self.current = child


def extract_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Tolerates missing or unmatched end tags and truncated input.
    """
    parser, position = _BlockParser(), 0
    for match in MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, name, attributes = match.groups()
        if is_end_tag:
            parser.close(name.lower())
        elif name:
            parser.start(name.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks
