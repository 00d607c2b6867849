"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.llm.batches import (
    ColumnBatch,
    to_strings,
    balanced_sample,
    quoted_col,
    text_or_empty,
    with_computed_columns,
)
from fundloom.llm.boosting import BoostedTrees, fit_trees
from fundloom.llm.html_tree import PageTrees
from fundloom.llm.page_layouts import generate_example_pages

SAMPLE_PAGES = 2_500
BLOCK_SEPARATOR = "\n\n"


def extract_main_text(
    pages: DataFrame, html_col: str = "html", model: BoostedTrees | None = None
) -> DataFrame:
    """Add ``text``, the article with boilerplate removed, and ``n_chars``, its length.

    The model (``layout_model()`` by default) scores how likely each node is to contain main text,
    and the highest-scoring selection in which no kept node has a dropped ancestor is used.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line.

    Pages are never truncated. Null pages, empty pages and pages without an article produce an empty
    string; unclosed tags are closed as in browsers. Rows are processed independently, so duplicates
    get the same result, and empty input returns no rows. Existing columns with the same names are
    overwritten.
    """
    resolved_model = model or layout_model()

    def extract(values: pa.Array) -> ColumnBatch:
        texts = extract_texts(to_strings(values), resolved_model)
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_computed_columns(
        pages, text_or_empty(html_col), extract, "text string, n_chars long"
    )


@cache
def layout_model() -> BoostedTrees:
    """Return a model of common page layouts, trained in a few seconds on synthetic pages."""
    return fit_on_examples(generate_example_pages(SAMPLE_PAGES))


def fit_extraction_model(
    pages: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    sample_size: int = SAMPLE_PAGES,
) -> BoostedTrees:
    """Fit a model on at most ``sample_size`` pages labelled with non-null main text."""
    df = pages.select(
        quoted_col(html_col).alias("html"), quoted_col(text_col).alias("text")
    ).dropna()
    df = df.withColumns({"id": F.xxhash64("html", "text"), "label": F.lit(True)})
    sample = df.join(balanced_sample(df, sample_size), "id", "left_semi").orderBy("id")
    return fit_on_examples(sample.limit(sample_size).select("html", "text").collect())


def fit_on_examples(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    """Fit on (page, main text) pairs. A node is positive if it contains a main text block."""
    trees = PageTrees.parse(page for page, _ in examples)
    target_blocks = [set(text.split(BLOCK_SEPARATOR)) for _, text in examples]
    labels = [
        text in target_blocks[page] for page, text in zip(trees.pages, trees.texts)
    ]
    for node, parent in enumerate(trees.parents):
        if labels[node] and parent >= 0:
            labels[parent] = True
    hyperparams = {
        "trees": 150,
        "depth": 6,
        "feature_share": 0.3,
        "rows_per_tree": 8_000,
    }
    return fit_trees(trees.features(), np.array(labels, float), **hyperparams)


def extract_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page."""
    trees = PageTrees.parse(pages)
    keep_mask = decode_tree(
        trees.parents.tolist(), model.log_odds(trees.features()).tolist()
    )
    blocks = [[] for _ in pages]
    for page, text, keep in zip(trees.pages.tolist(), trees.texts, keep_mask):
        if keep and text:
            blocks[page].append(text)
    return [BLOCK_SEPARATOR.join(texts) for texts in blocks]


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return a mask of the most likely node set in which every kept node's parent is also kept.

    Children must precede their parents. The bottom-up pass scores each node as its log-odds plus
    its children's positive scores. The top-down pass keeps a node if its score is positive and it
    is a root or its parent is kept.
    """
    scores = list(log_odds)
    for node, parent in enumerate(parents):
        if parent >= 0 and scores[node] > 0:
            scores[parent] += scores[node]
    keep_mask = [False] * len(parents)
    for node in reversed(range(len(parents))):
        keep_mask[node] = scores[node] > 0 and (
            parents[node] < 0 or keep_mask[parents[node]]
        )
    return keep_mask
