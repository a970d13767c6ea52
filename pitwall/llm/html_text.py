"""Extract the main text of web pages by classifying their text blocks.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features"
(2010): a page is a flat list of text blocks, and a decision tree classifies each block using the
word counts and link densities of the block and its two neighbours, extended here with markup
features. The tree is trained on a small table of labelled pages and evaluated per row as a built-in
column expression, so inference requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitwall.llm.batches import make_text_udf
from pitwall.llm.html_blocks import BLOCK_SCHEMA, Block, cut_blocks
from pitwall.llm.tables import unpack_rows
from pitwall.runtime.scratch import (
    new_scratch_folder,
    scratch_scope,
    stage_with_metrics,
)

FEATURES = (
    "zone",
    "kind",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)

_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(zip(Block._fields, [pa.string(), *[pa.int32()] * 4]))
)


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are bools indicating whether a block is main text."""

    feature: str
    threshold: float
    up_to: "Split | bool"
    above: "Split | bool"


def fit_block_tree(
    labelled_pages: DataFrame, max_pages: int = 2000, max_depth: int = 8
) -> Split | bool:
    """Train a decision tree on up to `max_pages` hash-sampled rows of `html` and `main_blocks`.

    `main_blocks` lists the text of each block in the page's article. Rows where it is null are
    ignored, and duplicate rows carry more weight. With no training blocks, the returned tree
    classifies every block as main text.
    """
    spark = labelled_pages.sparkSession
    pages = (
        labelled_pages.filter("main_blocks IS NOT NULL")
        .orderBy(F.xxhash64("html", "main_blocks"))
        .limit(max_pages)
        .select("main_blocks", _extract_blocks("html").alias("blocks"))
    )

    def build_example(block: Column, index: Column) -> Column:
        values = F.array(
            *(value.cast("double") for value in _build_block_features(index).values())
        )
        label = F.array_contains("main_blocks", block["text"]).eqNullSafe(True)
        return F.struct(values.alias("values"), label.cast("double").alias("label"))

    with scratch_scope(spark):
        examples, metrics = stage_with_metrics(
            pages.select(F.inline(F.transform("blocks", build_example))),
            F.count("*").alias("blocks"),
        )
        if not metrics["blocks"]:
            return True
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=64, minInstancesPerNode=2
        )
        model = classifier.setSeed(0).fit(
            examples.withColumn("features", array_to_vector("values"))
        )
        # Saving the model is the only way to access its nodes through the public API.
        model.save(model_path := new_scratch_folder(spark, "tree"))
        return _convert_subtree(
            {
                node.id: node
                for node in spark.read.parquet(f"{model_path}/data").collect()
            }
        )


def extract_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Extract the main text from `html`, adding `text`, `n_blocks` and `n_main_blocks` columns.

    Character references are decoded, whitespace within each block is collapsed to single spaces,
    and blocks classified as main text are joined with a space in page order.

    Pages that are null, empty or have no main text yield an empty string. Long pages are not
    truncated. Rows are processed independently, so duplicates are kept and empty input yields empty
    output. Existing columns with the same names as the added ones are replaced.
    """
    main_blocks = F.filter(
        "blocks", lambda _, index: _tree_to_column(tree, _build_block_features(index))
    )
    parsed_pages = pages.select(
        F.struct("*").alias("row"), _extract_blocks("html").alias("blocks")
    )
    return unpack_rows(
        parsed_pages.withColumn("main", main_blocks),
        text=F.array_join("main.text", " "),
        n_blocks=F.size("blocks").cast("long"),
        n_main_blocks=F.size("main").cast("long"),
    )


def _extract_blocks(html_col: str) -> Column:
    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(cut_blocks, pages.to_pylist()), _BLOCKS_ARROW_TYPE)

    return make_text_udf(parse_batch, f"array<{BLOCK_SCHEMA}>")(html_col)


def _build_block_features(index: Column) -> dict[str, Column]:
    """Build the feature columns for `blocks[index]`. Features of missing neighbours are zero."""
    current, *neighbours = (F.get("blocks", index + offset) for offset in (0, -1, 1))
    values = [current["zone"], current["kind"]]
    for block in (current, *neighbours):
        values += [F.zeroifnull(block["words"])]
        values += [F.zeroifnull(block["linked_words"] / block["words"])]
    return dict(zip(FEATURES, values, strict=True))


def _tree_to_column(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    left = _tree_to_column(tree.up_to, features)
    right = _tree_to_column(tree.above, features)
    return F.when(features[tree.feature] <= tree.threshold, left).otherwise(right)


def _convert_subtree(nodes: Mapping[int, Row], root_id: int = 0) -> Split | bool:
    node = nodes[root_id]
    if node.leftChild < 0:
        return node.prediction == 1
    children = (
        _convert_subtree(nodes, child_id)
        for child_id in (node.leftChild, node.rightChild)
    )
    split = node["split"]
    return Split(
        FEATURES[split.featureIndex], split.leftCategoriesOrThreshold[0], *children
    )
