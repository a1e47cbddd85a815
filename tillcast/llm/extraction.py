"""Extract main text from web pages with a text block decision tree (Kohlschütter, Fankhauser and Nejdl, 2010).

The features are the word count and link density of a block and its two neighbours. These alone cannot distinguish a
one-word paragraph from a one-line advert, so the tree also uses features derived from the markup, where available.

Each page's blocks are kept in one array column and the tree is compiled to a SQL expression, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    split,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillcast.llm.frames import pack_input, unpack_input, valid_text
from tillcast.llm.html_blocks import BLOCK_TYPE, parse_blocks
from tillcast.sources.tables import create_local_dataframe

_MARKUP_FEATURES = ("furniture", "placement")
_BLOCK_SEPARATOR = "\n\n"
# Markers in the labelled pages file: the page delimiter and the prefix of each main text block.
_PAGE_BREAK = "<!-- page -->"
_MAIN_TEXT_MARK = "¶"


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are booleans indicating whether a block is main text."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


def _gini_impurity(positives: np.ndarray, count: np.ndarray) -> np.ndarray:
    return positives * (count - positives) / count


def grow_tree(
    features: pd.DataFrame, is_main: pd.Series, depth: int, leaf_rows: int
) -> Split | bool:
    """Grow a decision tree by minimising Gini impurity, with at least ``leaf_rows`` examples on each side of a split.

    Markup features take priority, so a small training set need not cover the same rule for every block length.
    """
    candidates = []
    for feature_index, name in enumerate(
        features if depth and is_main.nunique() > 1 else ()
    ):
        cumulative = is_main.groupby(features[name]).agg(["sum", "count"]).cumsum()
        values, (positives, count) = (
            cumulative.index.to_numpy(),
            cumulative.to_numpy()[:-1].T,
        )
        impurity = _gini_impurity(positives, count) + _gini_impurity(
            is_main.sum() - positives, len(is_main) - count
        )
        for split_index in np.flatnonzero(
            np.minimum(count, len(is_main) - count) >= leaf_rows
        ):
            threshold = float(values[split_index] + values[split_index + 1]) / 2
            candidates.append(
                (
                    name not in _MARKUP_FEATURES,
                    impurity[split_index],
                    feature_index,
                    name,
                    threshold,
                )
            )
    if not candidates:
        return bool(2 * is_main.sum() > len(is_main))
    *_, name, threshold = min(candidates)
    is_left = features[name] <= threshold
    left, right = (
        grow_tree(features[mask], is_main[mask], depth - 1, leaf_rows)
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Split(name, threshold, left, right)


def _tree_to_column(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    left = _tree_to_column(tree.at_most, features)
    right = _tree_to_column(tree.above, features)
    return when(features[tree.feature] <= tree.threshold, left).otherwise(right)


def _block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Return the feature columns for a block. Neighbour features default to 0 at the start and end of the page."""
    features = {
        name: get(blocks, index)[name]
        for name in (*_MARKUP_FEATURES, "link_density", "words", "heading")
    }
    for prefix, offset in (("previous", -1), ("next", 1)):
        for name in ("link_density", "words"):
            features[f"{prefix}_{name}"] = coalesce(
                get(blocks, index + offset)[name], lit(0)
            )
    return features


def page_blocks(html: str) -> Column:
    """Parse an HTML column into an array of text blocks. A null page yields an empty array."""
    blocks_type = DataType.fromDDL(f"array<{BLOCK_TYPE}>")

    @arrow_udf(blocks_type)
    def parse_pages(pages: pa.Array) -> pa.Array:
        arrow_type = to_arrow_type(blocks_type)
        return pa.concat_arrays(
            [pa.array([parse_blocks(page.as_py())], arrow_type) for page in pages]
        )

    return parse_pages(valid_text(html))


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the small bundled set of synthetic, hand-labelled pages as ``html`` and main ``text`` columns."""
    pages = (
        files(__package__)
        .joinpath("labelled_pages.html")
        .read_text("utf-8")
        .split(_PAGE_BREAK)[1:]
    )

    def extract_labelled_text(page: str) -> str:
        texts = (block["text"] for block in parse_blocks(page))
        return _BLOCK_SEPARATOR.join(
            text[1:] for text in texts if text.startswith(_MAIN_TEXT_MARK)
        )

    rows = [
        (page.replace(_MAIN_TEXT_MARK, ""), extract_labelled_text(page))
        for page in pages
    ]
    return create_local_dataframe(spark, rows, "html string, text string")


def fit_block_tree(
    labelled_df: DataFrame,
    html: str = "html",
    text: str = "text",
    sample_blocks: int = 100_000,
    depth: int = 12,
    leaf_rows: int = 2,
) -> Split | bool:
    """Fit a block classifier on pages labelled with their main text, formatted as ``extract_main_text`` returns it.

    At most ``sample_blocks`` blocks are used. With no training blocks, the tree classifies nothing as main text.
    """
    main_blocks = split(valid_text(text), _BLOCK_SEPARATOR)
    pages = labelled_df.select(
        page_blocks(html).alias("blocks"), main_blocks.alias("wanted")
    )
    features = (
        column.alias(name)
        for name, column in _block_features(col("blocks"), col("index")).items()
    )
    examples = (
        pages.select("*", posexplode_outer("blocks.text").alias("index", "text"))
        .select(
            *features,
            array_contains("wanted", col("text")).alias("is_main"),
            xxhash64("text").alias("draw"),
        )
        .dropna()
    )
    sample = (
        examples.orderBy("draw", *examples.columns)
        .limit(sample_blocks)
        .drop("draw")
        .toArrow()
        .to_pandas()
    )
    return grow_tree(
        sample.drop(columns="is_main"), sample["is_main"], depth, leaf_rows
    )


def extract_main_text(
    pages: DataFrame, tree: Split | bool, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as main text, in page order and separated by blank lines.

    The text is empty for a page that is null, empty or all boilerplate. Identical pages produce identical text.
    """
    blocks = col("blocks")
    main_blocks = F.filter(
        blocks["text"],
        lambda _, index: _tree_to_column(tree, _block_features(blocks, index)),
    )
    return unpack_input(
        pack_input(pages, blocks=page_blocks(html)),
        text=array_join(main_blocks, _BLOCK_SEPARATOR),
    )
