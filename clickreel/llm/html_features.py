"""Feature extraction for classifying HTML text blocks as content or boilerplate."""

from __future__ import annotations

from collections import Counter

from clickreel.llm.html_blocks import NO_CONTAINER, Block, Box, parse_page

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_title",
    "kinship",
    "zone",
)

# Zones for boilerplate and non-article text, ranked below the container types in `html_blocks`.
FURNITURE, BESIDE_ARTICLE = -2, -1
# A box's relation to the main body, the box with the most non-link text.
UNRELATED, SIBLING, SAME_BODY = range(3)

_TITLE_BOOST = 4


def extract_block_features(html: str) -> tuple[list[str], list[tuple]]:
    """Return a page's block texts in document order and a row of FEATURES for each."""
    blocks, boxes = parse_page(html)
    boilerplate_boxes = _find_boilerplate_boxes(blocks, boxes)
    candidates = [
        block for block in blocks if block.context.box not in boilerplate_boxes
    ]
    article_container = _find_article_container(candidates)
    relations = _compute_body_relations(candidates, boxes)

    def get_zone(block: Block) -> int:
        if block.context.box in boilerplate_boxes:
            return FURNITURE
        return (
            block.context.container
            if block.context.container >= article_container
            else BESIDE_ARTICLE
        )

    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = [
        (
            *block_stats,
            *prev_stats,
            *next_stats,
            block.context.in_title,
            relations[block.context.box],
            get_zone(block),
        )
        for block, prev_stats, block_stats, next_stats in zip(
            blocks, stats, stats[1:], stats[2:]
        )
    ]
    return [block.text for block in blocks], rows


def _find_boilerplate_boxes(blocks: list[Block], boxes: list[Box]) -> set[Box]:
    """Find boilerplate boxes and their descendants, exempting wrappers with the title and most words."""
    word_counts, title_counts = Counter(), Counter()
    for block in blocks:
        word_counts[block.context.box] += block.words
        title_counts[block.context.box] += block.context.in_title
    for box in reversed(boxes):
        word_counts[box.parent] += word_counts[box]
        title_counts[box.parent] += title_counts[box]
    boilerplate_boxes = set()
    for box in boxes:
        is_wrapper = (
            box.may_wrap
            and title_counts[box]
            and 2 * word_counts[box] > word_counts[boxes[0]]
        )
        if box.parent in boilerplate_boxes or box.named_furniture and not is_wrapper:
            boilerplate_boxes.add(box)
    return boilerplate_boxes


def _find_article_container(blocks: list[Block]) -> int:
    """Return the most specific container type with the title or at least 25% of non-link words."""
    word_counts = Counter()
    for block in blocks:
        word_counts[block.context.container] += block.plain_words()
    title_containers = [
        block.context.container for block in blocks if block.context.in_title
    ]
    text_containers = [
        container
        for container, count in word_counts.items()
        if 4 * count >= word_counts.total()
    ]
    return max([NO_CONTAINER, *title_containers, *text_containers])


def _compute_body_relations(blocks: list[Block], boxes: list[Box]) -> Counter[Box]:
    """Classify each box by its relation to the main body.

    The body is the box that directly contains the most non-link words, with a boost for boxes near
    the title. Matching siblings are treated as sections of one article and count as the same body.
    """
    scores = Counter()
    title_boxes = {block.context.box for block in blocks if block.context.in_title}
    for block in blocks:
        box = block.context.box
        scores[box] += block.plain_words() * (
            _TITLE_BOOST if title_boxes & {box, box.parent} else 1
        )
    body = max(boxes, key=scores.__getitem__)
    relations = Counter()
    for box in boxes:
        matches_body = (box.parent, box.tag, box.label) == (
            body.parent,
            body.tag,
            body.label,
        )
        is_section = matches_body and (box.label or box.tag == "section")
        if box is body or is_section or relations[box.parent] == SAME_BODY:
            relations[box] = SAME_BODY
        elif matches_body or box is body.parent:
            relations[box] = SIBLING
    return relations
