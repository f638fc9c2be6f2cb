"""Extract the main text of web pages by classifying text blocks (Kohlschuetter, Fankhauser and Nejdl, 2010).

Articles are runs of long blocks with few links; menus and footers are short and link-heavy. A
decision tree learns this from the word counts and link densities of a block and its neighbours.
These features cannot distinguish user comments or adverts from article paragraphs, so the tree also
uses a few flags for the surrounding markup. Extraction is a single narrow transformation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import group_into_lists
from tillsight.llm.decision_tree import Tree, classify, grow_tree
from tillsight.llm.html_blocks import FEATURES, page_blocks
from tillsight.llm.text import (
    map_texts,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)

MAX_TRAINING_BLOCKS = 50_000


def label_blocks(
    pages_df: DataFrame, html_col: str = "html", main_text_col: str = "main_text"
) -> DataFrame:
    """Return each block's ``FEATURES`` and an ``is_main`` label, true if it matches a line of the page's main text."""

    def label_batch(pages: pa.Array, main_texts: pa.Array) -> dict:
        texts, features, page_rows = _extract_batch_blocks(pages)
        main_lines = [set(text.split("\n")) for text in main_texts.to_pylist()]
        is_main = pa.array(
            [
                text in main_lines[row]
                for text, row in zip(texts, page_rows, strict=True)
            ],
            pa.bool_(),
        )
        return dict(zip(FEATURES, features.T, strict=True)) | {"is_main": is_main}

    schema = ", ".join(f"{name} double" for name in FEATURES) + ", is_main boolean"
    return map_texts(
        pages_df.select(
            sanitize_text(html_col).alias("html"),
            sanitize_text(main_text_col).alias("main_text"),
        ),
        label_batch,
        schema,
    )


def fit_block_tree(
    blocks_df: DataFrame,
    max_depth: int = 10,
    min_samples_leaf: int = 6,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> Tree:
    """Fit a decision tree on up to ``max_blocks`` labelled blocks, sampled by a hash of their features.

    Rows containing nulls are dropped. With no training rows, the tree classifies every block as main text.
    """
    training_df = blocks_df.select(
        *(F.col(name).cast("double") for name in (*FEATURES, "is_main"))
    ).dropna()
    sample = (
        training_df.orderBy(F.xxhash64(*FEATURES), "is_main")
        .limit(max_blocks)
        .toArrow()
    )
    values = np.column_stack([column.to_numpy() for column in sample.columns])
    return grow_tree(values[:, :-1], values[:, -1] > 0, max_depth, min_samples_leaf)


def extract_main_text(
    pages_df: DataFrame, tree: Tree, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks that ``tree`` classifies as main text, one per line in document order.

    ``n_blocks`` and ``n_kept_blocks`` are the total and retained block counts. A null page, or one with
    no main text, yields an empty string. Malformed HTML is parsed on a best-effort basis. Blocks are
    neither truncated nor deduplicated.
    """

    def extract_batch(pages: pa.Array) -> dict:
        texts, features, page_rows = _extract_batch_blocks(pages)
        is_main = classify(tree, features)
        main_blocks = group_into_lists(
            pa.array(texts, pa.string()).filter(is_main), page_rows[is_main], len(pages)
        )
        n_blocks = np.bincount(page_rows, minlength=len(pages))
        return {
            "text": pc.binary_join(main_blocks, "\n"),
            "n_blocks": n_blocks,
            "n_kept_blocks": main_blocks.value_lengths(),
        }

    return with_struct_fields(
        pages_df,
        apply_text_udf(
            extract_batch,
            "text string, n_blocks long, n_kept_blocks long",
            sanitize_text(html_col),
        ),
    )


def _extract_batch_blocks(pages: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the text, features and page row index of every block in a batch."""
    texts, features = zip(*map(page_blocks, pages.to_pylist()), strict=True)
    page_rows = np.repeat(
        np.arange(len(pages)), [len(page_texts) for page_texts in texts]
    )
    return (
        [text for page_texts in texts for text in page_texts],
        np.concatenate(features),
        page_rows,
    )
