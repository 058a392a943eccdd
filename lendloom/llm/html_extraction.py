"""Extract main text from HTML using shallow text features (Kohlschütter et al., WSDM 2010)."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.llm.decision_tree import DecisionTree, fit_tree
from lendloom.llm.html_blocks import (
    FEATURES,
    extract_block_features,
    extract_text_blocks,
)
from lendloom.llm.html_examples import generate_labelled_pages
from lendloom.llm.texts import make_text_udf

BLOCK_SEPARATOR = "\n\n"


def _fit_block_tree(pages: Iterable[tuple[str | None, str | None]]) -> DecisionTree:
    features = [np.empty((0, len(FEATURES)))]
    labels = []
    for html, text in pages:
        blocks, content_texts = extract_text_blocks(html), set(
            (text or "").split(BLOCK_SEPARATOR)
        )
        features.append(extract_block_features(blocks))
        labels += [block.text in content_texts for block in blocks]
    return fit_tree(
        np.concatenate(features), np.array(labels, bool), max_depth=8, min_leaf=10
    )


def fit_block_classifier(
    labelled_df: DataFrame, max_pages: int = 2_000
) -> DecisionTree:
    """Fit a content block classifier on up to ``max_pages`` rows of ``html`` and ``text``."""
    pages = labelled_df.select("html", "text")
    return _fit_block_tree(
        pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    )


def extract_main_text(
    pages: DataFrame,
    classifier: DecisionTree | None = None,
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Add a column with each page's main text, excluding menus, notices, ads, forms and comments.

    Each page is flattened into text blocks. A decision tree classifies each block using its word
    count and link density, those of its neighbours, and its enclosing elements. Content blocks are
    joined with a blank line. The default ``classifier`` is fitted on ``html_examples``.

    Null pages, empty pages and pages without content produce an empty string. Malformed HTML is
    parsed on a best-effort basis. Rows are processed independently, so duplicate rows and nulls in
    other columns are preserved. An existing ``output_column`` is overwritten, and empty input
    produces an empty result.
    """
    tree = classifier or _fit_block_tree(generate_labelled_pages())

    def extract_batch(html: pa.Array) -> pa.Array:
        blocks_by_page = [extract_text_blocks(page) for page in html.to_pylist()]
        is_content = tree.predict(
            np.concatenate([extract_block_features(page) for page in blocks_by_page])
        )
        masks_by_page = np.split(
            is_content, np.cumsum([len(page) for page in blocks_by_page])[:-1]
        )
        texts = (
            (block.text for block in content)
            for content in map(compress, blocks_by_page, masks_by_page)
        )
        return pa.array(map(BLOCK_SEPARATOR.join, texts), pa.string())

    return pages.withColumn(
        output_column, make_text_udf(extract_batch, "string")(html_column)
    )
