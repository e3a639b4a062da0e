"""Parse HTML, including malformed markup, into an element tree and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from quotewright.llm.html_names import BoilerplateSignal, ContentHint, classify_names

# HTML tags grouped by their role in text extraction.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set("p pre li dt dd caption figcaption address summary".split())
_CONTAINERS = set(
    """html body main article section div center blockquote figure details hgroup fieldset ul ol dl
    table thead tbody tfoot tr td th header footer nav aside menu form dialog""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    """title script style noscript template svg canvas iframe object audio video button select
    textarea label nav aside footer menu dialog""".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_FORM_CONTROL_TAGS = set("button input select textarea".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element with its markup-derived hints and the text statistics of its subtree."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    silent: bool = False
    hint: ContentHint = ContentHint()
    in_text: bool = False
    """Whether this element or an ancestor is a section or is marked as article content."""
    has_controls: bool = False
    start: int = 0
    stop: int = 0
    """Exclusive end index: the element's text is the page's ``blocks[start:stop]``."""
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0

    def doubt_as(self, signal: BoilerplateSignal) -> None:
        """Override the boilerplate signal inferred from the element's names."""
        self.hint = self.hint._replace(doubt=signal)


class TextBlock(NamedTuple):
    """The text between two block boundaries, with its innermost enclosing block ``element``."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the block elements (pre-order, single root) and the text blocks in document order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    for element in parser.open_blocks:
        element.stop = len(parser.blocks)
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("", None)
        self.elements, self.blocks = [root], []
        self.open = [root]
        self.open_blocks = [root]
        self.open_tags = Counter()
        self.pieces, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in PARAGRAPHS or tag in _CONTAINERS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        self.open_blocks[-1].has_controls |= tag in _FORM_CONTROL_TAGS
        if tag in _VOID_TAGS:
            return
        while is_block and self.open_blocks[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self.open_blocks[-1].tag)
        element = self._element(tag, {name: value or "" for name, value in attrs})
        element.silent |= self.open[-1].silent
        self.open.append(element)
        self.open_tags[tag] += 1
        if is_block:
            self.open_blocks.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        target_depth = max(self.open_tags[tag] - 1, 0)
        while self.open_tags[tag] > target_depth:
            element = self.open.pop()
            self.open_tags[element.tag] -= 1
            if element is self.open_blocks[-1]:
                self.end_block()
                self.open_blocks.pop().stop = len(self.blocks)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.pieces.append(data)
            if self.open_tags["a"]:
                self.link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do. Some ``HTMLParser`` versions raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(
                TextBlock(self.open_blocks[-1], text, min(self.link_chars, len(text)))
            )
        self.pieces, self.link_chars = [], 0

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self.open_blocks[-1]
        element = Element(
            tag, parent, attributes.get("class", ""), tag in _NON_TEXT_TAGS
        )
        names = [tag] if tag in ("article", "main", "header") else []
        if attributes and tag not in ("html", "body"):
            # Ignore heading ids: they are generated from the text and do not indicate purpose.
            hint_attrs = (
                ("class", "role") if tag in HEADINGS else ("class", "role", "id")
            )
            names += " ".join(attributes.get(name, "") for name in hint_attrs).split()
            element.silent |= (
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            )
        if names and not (self.open_tags["pre"] or self.open_tags["code"]):
            element.hint = classify_names(names, parent.in_text or tag in HEADINGS)
        # The HTML spec reserves nested <article> elements for comments and similar content.
        if tag == "form" or (tag == "article" and self.open_tags["article"]):
            element.hint = element.hint._replace(
                doubt=BoilerplateSignal.STRONG, may_be_topic=False
            )
        element.in_text = parent.in_text or element.hint.promising or tag == "section"
        element.start = len(self.blocks)
        return element
