"""Extract the main text of web pages by classifying text blocks with a decision tree.

The tree first splits on the zone implied by the tags and attributes of a block's ancestors. It
resolves ambiguous cases using the word counts and link densities of the block and its neighbours
(Kohlschütter et al., 2010), and the block's proximity to the page's main body of text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from clickreel.llm.batches import map_texts
from clickreel.llm.decision_tree import DecisionTree
from clickreel.llm.html_features import FEATURES, extract_block_features
from clickreel.llm.html_layouts import generate_labelled_pages

_MAX_DEPTH = 6
# Minimum fraction of the labelled blocks per leaf, to avoid overfitting to a few outlier pages.
_MIN_LEAF_FRACTION = 0.002


def train_block_tree(
    labelled_pages: DataFrame,
    html_col: str = "html",
    main_text_col: str = "main_text",
    max_pages: int = 500,
) -> DecisionTree:
    """Train a tree on up to ``max_pages`` pages labelled with their main text, one block per line.

    Rows with a null are ignored. With no labelled blocks, the tree rejects every block.
    """
    pages = labelled_pages.select(html_col, main_text_col).dropna()
    return _fit_tree(
        pages.orderBy(xxhash64(html_col, main_text_col)).limit(max_pages).collect()
    )


def default_block_tree() -> DecisionTree:
    """Train a tree on synthetic pages generated from the built-in layouts."""
    return _fit_tree(generate_labelled_pages())


def _fit_tree(pages: Iterable[tuple[str, str]]) -> DecisionTree:
    rows, labels = [], []
    for html, main_text in pages:
        content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
        texts, features = extract_block_features(html)
        rows += features
        labels += [text in content_lines for text in texts]
    zone_index = FEATURES.index("zone")
    min_leaf_size = 1 + int(_MIN_LEAF_FRACTION * len(rows))
    return DecisionTree.grow_by(
        zone_index,
        _to_feature_matrix(rows),
        np.array(labels, bool),
        _MAX_DEPTH,
        min_leaf_size,
    )


def _to_feature_matrix(rows: list[tuple]) -> np.ndarray:
    return np.array(rows, np.float64).reshape(-1, len(FEATURES))


def extract_main_text(
    pages: DataFrame,
    tree: DecisionTree | None = None,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Extract the main text of each full page into ``output_col``, replacing it if it exists.

    Content blocks are decoded, trimmed, whitespace-normalised and joined by newlines in document
    order. Null, empty or boilerplate-only pages yield an empty string. Rows are processed
    independently, so there is no shuffle and duplicate rows are preserved.
    """
    tree = tree or default_block_tree()
    return pages.withColumn(
        output_col,
        map_texts(
            html_col, lambda batch: extract_main_text_batch(batch, tree), "string"
        ),
    )


def extract_main_text_batch(pages: Sequence[str], tree: DecisionTree) -> list[str]:
    """Extract the main text from an in-memory batch of pages; see ``extract_main_text``."""
    parsed = [extract_block_features(html) for html in pages]
    is_content = tree.predict(
        _to_feature_matrix([row for _, rows in parsed for row in rows])
    )
    page_masks = np.split(
        is_content, np.cumsum([len(texts) for texts, _ in parsed], dtype=int)
    )
    return [
        "\n".join(compress(texts, mask)) for (texts, _), mask in zip(parsed, page_masks)
    ]
