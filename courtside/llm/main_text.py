"""Extract the main text of web pages by classifying blocks with a decision tree (after Kohlschütter et al., 2010).

The features are the word count and link density of a block and its two neighbours, plus a few that
describe the block's position. Pages are processed within their partitions, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, xxhash64

from courtside.llm.frames import with_struct_fields
from courtside.llm.text_blocks import FEATURES, extract_text_blocks

_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "n_blocks": pa.int64(), "n_blocks_kept": pa.int64()}
)


@dataclass(frozen=True)
class Split:
    """A decision tree node. Blocks whose feature is at most the threshold go to ``low``, the others to ``high``."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


# A leaf is a boolean that is True for main text.
BlockTree = Split | bool


def is_main(tree: BlockTree, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def grow_tree(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> BlockTree:
    """Build a decision tree by recursively choosing the split with the lowest Gini impurity.

    Ties go to the first feature, then the lowest threshold. A leaf with equal class weights predicts main text.
    """
    main_weights = weights * labels
    other_weights = weights * ~labels
    majority = bool(main_weights.sum() >= other_weights.sum())
    if not max_depth or labels.all() or not labels.any():
        return majority
    order = np.argsort(features.T, kind="stable")
    low_main, low_other = (
        class_weights[order].cumsum(axis=1)[:, :-1]
        for class_weights in (main_weights, other_weights)
    )
    high_main = main_weights.sum() - low_main
    high_other = other_weights.sum() - low_other
    impurity = low_main * low_other / (
        low_main + low_other
    ) + high_main * high_other / (high_main + high_other)
    values = np.take_along_axis(features.T, order, axis=1)
    n_low = np.arange(1, len(labels))
    impurity[
        (values[:, :-1] == values[:, 1:]) | (np.minimum(n_low, n_low[::-1]) < min_leaf)
    ] = np.inf
    feature, split_index = np.unravel_index(impurity.argmin(), impurity.shape)
    if np.isinf(impurity[feature, split_index]):
        return majority
    threshold = float(values[feature, split_index : split_index + 2].mean())
    is_low = features[:, feature] <= threshold
    low, high = (
        grow_tree(features[mask], labels[mask], weights[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(int(feature), threshold, low, high)


def extract_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return ``text``, ``features`` and ``is_main`` for every block, given pages with ``html`` and ``main_blocks``.

    ``main_blocks`` lists the texts of the blocks that belong to the article. Pages where it is null are skipped.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, main_blocks in zip(*batch.columns):
                (texts, features), main_texts = extract_text_blocks(html.as_py()), set(
                    main_blocks.as_py()
                )
                if texts:
                    features = list(np.array(features, float))
                    labels = [text in main_texts for text in texts]
                    yield pa.record_batch(
                        {"text": texts, "features": features, "is_main": labels}
                    )

    pages = pages.filter(col("main_blocks").isNotNull()).select(
        make_valid_utf8("html"), "main_blocks"
    )
    return pages.mapInArrow(
        label_batches, "text string, features array<double>, is_main boolean"
    )


def train_block_tree(
    blocks: DataFrame, max_blocks: int = 50_000, max_depth: int = 10, min_leaf: int = 5
) -> BlockTree:
    """Fit a tree to the output of ``extract_labelled_blocks``, collecting at most ``max_blocks`` rows sampled by hash.

    Blocks are weighted by the square root of their word count, so a misclassified paragraph costs more than a heading
    without dominating. Rows with null features or labels are dropped. With no rows, the tree keeps every block.
    """
    hashed_blocks = blocks.select(
        xxhash64("text", "features").alias("lot"), "features", "is_main"
    ).dropna()
    sample = hashed_blocks.orderBy("lot", "is_main").limit(max_blocks).toArrow()
    features = np.array(sample["features"].to_pylist()).reshape(-1, len(FEATURES))
    labels = np.array(sample["is_main"].to_pylist(), bool)
    weights = np.sqrt(features[:, FEATURES.index("words")])
    return grow_tree(features, labels, weights, max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Add ``text``, the blocks of ``html`` classified as main text, and the counts ``n_blocks`` and ``n_blocks_kept``.

    Blocks are joined in page order with a single space. Null or empty ``html`` and pages without main text
    yield an empty string. Malformed markup is parsed on a best-effort basis. Pages are processed one at
    a time without truncation, and duplicate rows each get their own result.
    """

    def extract_page(html: str | None) -> tuple[str, int, int]:
        texts, features = extract_text_blocks(html)
        main_texts = list(compress(texts, (is_main(tree, block) for block in features)))
        return " ".join(main_texts), len(texts), len(main_texts)

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page(html.as_py()) for html in pages], _EXTRACTION_TYPE
        )

    extract_udf = arrow_udf(
        extract_batch, "text string, n_blocks long, n_blocks_kept long"
    )
    return with_struct_fields(
        pages, extract_udf(make_valid_utf8("html")), _EXTRACTION_TYPE.names
    )
