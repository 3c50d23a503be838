"""Parse HTML into flat text blocks, each annotated with context from its ancestor elements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Block-level elements, which end the current text block and start a new one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Block-level elements that group paragraphs into page sections.
BOX_TAGS = frozenset("article center div main section td".split())
# Void elements, raw text elements (not parsed as markup), and elements that render no body text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Inline formatting elements, which are often misnested.
FORMATTING_TAGS = frozenset("b big em font i s small strike strong tt u".split())
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and tokens in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Container types, ranked by how strongly they indicate main content.
NO_CONTAINER, NAMED_CONTAINER, MAIN_CONTAINER, ARTICLE_CONTAINER = range(4)

_CONTAINER_TAGS = {"main": MAIN_CONTAINER, "article": ARTICLE_CONTAINER}
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{64,};?")
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))


@dataclass(eq=False, repr=False)
class Box:
    """An element that groups blocks or is marked as boilerplate; ``label`` holds its CSS class."""

    parent: Box | None = None
    tag: str = ""
    label: str = ""
    named_furniture: bool = False
    depth: int = 0

    @property
    def may_wrap(self) -> bool:
        """Whether this tag can wrap a whole page, even when marked as boilerplate."""
        return self.tag == "form" or self.tag not in BOILERPLATE_TAGS


class _Context(NamedTuple):
    """State that text inherits from its ancestor elements."""

    box: Box
    container: int = NO_CONTAINER
    in_title: bool = False
    linked: bool = False
    hidden: bool = False
    verbatim: bool = False


class _Element(NamedTuple):
    """An open element, with the stack index of its nearest block-level ancestor-or-self."""

    tag: str
    context: _Context
    block: int


class Block(NamedTuple):
    """Text between block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    words: int
    link_density: float
    context: _Context

    def plain_words(self) -> float:
        """Return the number of words outside links."""
        return self.words * (1 - self.link_density)


def parse_page(html: str) -> tuple[list[Block], list[Box]]:
    """Return a page's blocks and boxes in document order; the first box is the document root."""
    return _PageParser().read(html)


class _PageParser:
    """Single-pass HTML parser that, like a browser, tolerates unclosed and unmatched tags."""

    def __init__(self) -> None:
        self._blocks: list[Block] = []
        self._pieces: list[tuple[str, _Context]] = []
        self._boxes = [Box()]
        self._stack = [_Element("", _Context(self._boxes[0]), 0)]
        self._open: dict[str, list[int]] = defaultdict(list)
        self._after_break = False

    def read(self, html: str) -> tuple[list[Block], list[Box]]:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attribute_text = match.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS:
                self._end_block()
            if closing_slash:
                self._close(tag)
            elif tag in RAW_TAGS and not attribute_text.endswith("/"):
                position = _RAW_END_TAG_PATTERNS[tag].search(html, position).end()
            elif tag == "br":
                self._line_break()
            elif tag and tag not in VOID_TAGS:
                self._start(tag, attribute_text)
        self._text(html[position:])
        self._end_block()
        return self._blocks, self._boxes

    def _text(self, text: str) -> None:
        context = self._stack[-1].context
        if text and not context.hidden:
            if "&" in text:
                text = unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
            self._pieces.append((text, context))
            self._after_break &= text.isspace()

    def _line_break(self) -> None:
        """Treat one ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self._end_block()
        self._text(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        words = "".join([text for text, _ in fragments]).split()
        if words:
            num_link_words = sum(
                [len(text.split()) for text, context in fragments if context.linked]
            )
            contexts = [context for text, context in fragments if text.strip()]
            outermost = min(contexts, key=lambda context: context.box.depth)
            link_density = min(1.0, num_link_words / len(words))
            self._blocks.append(
                Block(" ".join(words), len(words), link_density, outermost)
            )

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
            while self._stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1].tag)
        if attribute_text == "/" or attribute_text.endswith((" /", '"/', "'/")):
            return
        block_index = len(self._stack) if tag in BLOCK_TAGS else self._stack[-1].block
        self._open[tag].append(len(self._stack))
        self._stack.append(
            _Element(tag, self._inside(tag, attribute_text), block_index)
        )

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants; formatting tags cannot close a block."""
        if not self._open.get(tag):
            return
        position = self._open[tag][-1]
        if tag not in FORMATTING_TAGS or position > self._stack[-1].block:
            while len(self._stack) > position:
                self._open[self._stack.pop().tag].pop()

    def _inside(self, tag: str, attribute_text: str) -> _Context:
        """Build the context for a newly opened element, registering a box if needed."""
        box, container, in_title, linked, hidden, verbatim = self._stack[-1].context
        attributes, name_tokens = {}, set()
        if attribute_text and tag not in ("html", "body"):
            attributes = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
            }
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style", "")
            ):
                hidden = True
            if not verbatim:
                name_tokens = _extract_name_tokens(
                    attributes, ("class", "role") + ("id",) * (tag not in _HEADINGS)
                )

        boilerplate_hints = BOILERPLATE_WORDS & name_tokens | BOILERPLATE_TAGS & {tag}
        if (
            tag == "main"
            or boilerplate_hints == {"header"}
            and container >= MAIN_CONTAINER
        ):
            boilerplate_hints = set()
        if boilerplate_hints or tag in BOX_TAGS:
            parent = self._boxes[0] if tag == "main" else box
            box = Box(
                parent,
                tag,
                attributes.get("class", ""),
                bool(boilerplate_hints),
                box.depth + 1,
            )
            self._boxes.append(box)
        inferred_container = (
            NAMED_CONTAINER if CONTENT_WORDS & name_tokens else NO_CONTAINER
        )
        return _Context(
            box,
            max(container, _CONTAINER_TAGS.get(tag, inferred_container)),
            in_title or tag == "h1",
            linked or tag == "a" and "href" in attributes,
            hidden or tag in IGNORED_TAGS,
            verbatim or tag in ("pre", "code"),
        )


def _extract_name_tokens(attributes: dict[str, str], keys: tuple[str, ...]) -> set[str]:
    """Return the given attributes' lowercase tokens, skipping state classes like "has-sidebar"."""
    joined_values = " ".join([attributes[key] for key in keys if key in attributes])
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _STATE_CLASS_PATTERN.sub("", joined_values)
        )
    }
