"""Default training data for main-text extraction: common page layouts with placeholder text.

The classifier uses only lengths, links and structure, so the wording does not matter. Each layout
is rendered several times with blocks of varying lengths; its ``{title}`` and ``{text}``
placeholders are labelled as main text.
"""

from __future__ import annotations

import re
from itertools import count
from random import Random

# Layouts with an explicit <article>, with a <main> or named content container, or with neither.
MARKED_LAYOUTS = (
    "<header>{line}</header><nav>{menu}</nav><div class=ad>{blurb}</div><article>{title}{text}"
    "</article><aside>{blurb}{teasers}</aside><footer>{blurb}</footer>",
    "<div>{menu}</div>{blurb}<main>{line}<article>{title}{text}<div class=share>{menu}</div>"
    "<section id=comments>{talk}</section></article>{teasers}{talk}</main>{blurb}",
)
NAMED_LAYOUTS = (
    "<div class=cookie-notice>{blurb}</div>{menu}{line}<main>{title}{text}<form>{line}</form>"
    "<div class=related>{teasers}</div></main>{talk}{line}",
    "<header>{line}{menu}</header><main>{line}{menu}{title}{text}{menu}{line}{teasers}</main>",
    "<div id=header>{line}{menu}</div><div class=post>{title}{text}</div><div class=comments>"
    "{talk}</div><div id=sidebar>{blurb}{teasers}</div><div id=footer>{line}</div>",
    "{menu}<div id=content>{line}{menu}{title}{text}{menu}{line}{teasers}</div>{talk}{menu}{line}",
    "<div class=story>{title}{menu}{text}{teasers}{text}</div>",
    "<main>{title}{menu}{text}{teasers}{text}</main>",
)
BARE_LAYOUTS = (
    "<table><tr><td>{line}{menu}<td>{title}{text}<td>{teasers}</table>{menu}{line}",
    "{line}{menu}{line}{menu}{title}{text}{menu}{line}{teasers}{line}{menu}{line}",
    "<nav>{menu}</nav>{title}{text}<div class=comments>{talk}</div><footer>{blurb}</footer>",
    "<div class=a>{blurb}</div><div class=b>{line}{menu}</div><div class=c>{title}{text}</div>"
    "<div class=d>{blurb}{teasers}</div><div class=e>{talk}</div><div class=f>{line}</div>",
    "<div>{blurb}{menu}</div><div><div>{title}</div><div>{text}</div><div>{talk}</div></div>",
    "<div>{menu}</div><div>{title}<section>{text}</section><section>{text}</section></div>{line}",
    "{menu}{text}{menu}",
    "{title}{text}{teasers}{text}",
    "{text}",
)

_PARAGRAPH_WORDS = ((1, 4), (5, 20), (20, 60), (40, 150))
_LINK_DENSITIES = (0, 0, 0, 0, 0, 0.1, 0.1, 0.3, 0.7, 1)


def generate_labelled_pages(
    pages_per_layout: int = 24, seed: int = 42
) -> list[tuple[str, str]]:
    """Generate ``pages_per_layout`` (html, main_text) pairs for each layout."""
    rng = Random(seed)
    layouts = MARKED_LAYOUTS + NAMED_LAYOUTS + BARE_LAYOUTS
    return [
        _PageContentGenerator(rng).fill(layout)
        for layout in layouts
        for _ in range(pages_per_layout)
    ]


class _PageContentGenerator:
    """Generates synthetic content for one page and records which blocks are main text."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._serial = count()
        self._main = []

    def fill(self, layout: str) -> tuple[str, str]:
        generators = {
            "title": lambda: self._main_block("h1", self._words(1, 12), 0),
            "text": self._text,
            "line": lambda: f"<p>{self._words(1, 8)}</p>",
            "blurb": lambda: f"<p>{self._words(5, 60)}</p>",
            "menu": lambda: self._links(1, 3),
            "teasers": lambda: self._links(4, 14),
            "talk": self._talk,
        }
        return re.sub(
            r"{(\w+)}", lambda match: generators[match[1]](), layout
        ), "\n".join(self._main)

    def _text(self) -> str:
        """Generate paragraphs and subheadings; link-heavy ones are never first, last or adjacent."""
        blocks = []
        num_blocks = self._random.choice((1, 2, 4, 8, 16))
        link_density = 1
        for index in range(num_blocks):
            text = self._words(*self._random.choice(_PARAGRAPH_WORDS))
            link_density = (
                0
                if link_density > 0.5 or index == num_blocks - 1
                else self._random.choice(_LINK_DENSITIES)
            )
            tag = "h2" if len(text) < 30 and self._random.random() < 0.3 else "p"
            blocks.append(self._main_block(tag, text, link_density))
        return "".join(blocks)

    def _main_block(self, tag: str, text: str, link_density: float) -> str:
        self._main.append(text)
        return f"<{tag}>{_add_link(text, link_density)}</{tag}>"

    def _links(self, min_words: int, max_words: int) -> str:
        items = [
            self._words(min_words, max_words) for _ in range(self._random.randint(2, 7))
        ]
        link_density = self._random.choice((0.8, 1, 1))
        return (
            "<ul>"
            + "".join(f"<li>{_add_link(item, link_density)}" for item in items)
            + "</ul>"
        )

    def _talk(self) -> str:
        format_comment = "<div><div>{}</div><p>{}</p></div>".format
        comment_indices = range(self._random.randint(1, 6))
        return "".join(
            format_comment(self._words(1, 4), self._words(2, 90))
            for _ in comment_indices
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return f"w{next(self._serial)}" + " word" * (
            self._random.randint(min_words, max_words) - 1
        )


def _add_link(text: str, link_density: float) -> str:
    words = text.split()
    num_link_words = round(link_density * len(words))
    return f'<a href="/">{" ".join(words[:num_link_words])}</a> {" ".join(words[num_link_words:])}'
