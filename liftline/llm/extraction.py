"""Main-text extraction from web pages using gradient-boosted trees over DOM nodes.

An MLlib classifier is trained to predict whether a node contains any main text. Inference runs in
the task that parses the page, so pages are never shuffled. Hierarchical decoding then turns the
scores into a selection in which no node is kept inside a dropped ancestor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, lit, pmod, xxhash64

from liftline.llm.batches import (
    limit_arrow_batch_size,
    iter_runs,
    slice_by_bytes,
    iter_text_slices,
)
from liftline.llm.dom import parse_pages
from liftline.llm.dom_features import DomForest
from liftline.models import tree_math
from liftline.models.tree_math import Tree, predict_mean_leaf_value
from liftline.runtime import collect_columns, materialize
from liftline.schema import SEED, require_columns
from liftline.sources.versioned import publish_release, get_latest_release
from liftline.sources.workspace import Workspace

SLICE_BYTES = 1 << 20
PAGES_PER_TASK = 500
MAX_TREE_NODES = 1_000_000

# A text node at least this long counts as main text if it is a substring of a labelled block.
_MIN_DISTINCTIVE_CHARS = 20

cloudpickle.register_pickle_by_value(tree_math)


@dataclass(frozen=True)
class BoostingConfig:
    """Training settings. The training sample is capped at roughly ``max_pages`` distinct pages.

    At most ``nodes_per_page`` nodes are sampled per page, so long pages are not overweighted.
    Sampling alternates between main text and boilerplate, so that nodes from a long article do not
    crowd out a short notice.
    """

    max_pages: int = 20_000
    nodes_per_page: int = 50
    n_trees: int = 30
    max_depth: int = 6
    step_size: float = 0.5


def fit_extractor(
    labelled_pages: DataFrame,
    model_dir: Workspace,
    config: BoostingConfig = BoostingConfig(),
) -> list[Tree]:
    """Train on the ``html`` and ``main_text`` (one block per line) columns and save the model.

    Rows with a null are dropped and the rest deduplicated. Raises ``ValueError`` if none remain.
    The new model supersedes any previously saved in ``model_dir``.
    """
    require_columns(labelled_pages, ["html", "main_text"], "the labelled pages")
    pages = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .withColumn("draw", xxhash64("*"))
    )
    n_pages = pages.agg(approx_count_distinct("draw")).first()[0]
    if not n_pages:
        raise ValueError("there are no labelled pages to learn from")
    is_sampled = pmod("draw", lit(n_pages)) < config.max_pages
    sample = pages.filter(is_sampled).dropDuplicates(["draw"])
    # Partitioning depends only on the data, so training gives the same model on any cluster.
    n_partitions = -(-min(n_pages, config.max_pages) // PAGES_PER_TASK)
    partitioned = sample.repartitionById(
        n_partitions, pmod("draw", lit(n_partitions)).cast("int")
    )
    nodes = partitioned.sortWithinPartitions("draw").mapInArrow(
        partial(_sample_labelled_nodes, config.nodes_per_page),
        "features array<double>, label double",
    )
    classifier = GBTClassifier(
        maxIter=config.n_trees,
        maxDepth=config.max_depth,
        stepSize=config.step_size,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.5",
        seed=SEED,
    )
    model = classifier.fit(
        materialize(nodes.withColumn("features", array_to_vector("features")))
    )
    return load_extractor(
        publish_release(model_dir, lambda release: model.save(release.root))
    )


def load_extractor(model_dir: Workspace, max_nodes: int = MAX_TREE_NODES) -> list[Tree]:
    """Load a saved model's trees, scaling leaf values so their mean is a DOM node's log-odds."""
    model_dir = get_latest_release(model_dir)
    weights = model_dir.read_table("treesMetadata").toDF("treeID", "metadata", "weight")
    nodes_df = (
        model_dir.read_table("data")
        .join(weights, "treeID")
        .selectExpr("treeID", "weight", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "bigint(greatest(split.featureIndex, 0)) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "bigint(IF(leftChild < 0, id, leftChild)) AS left",
            "bigint(IF(rightChild < 0, id, rightChild)) AS right",
            "impurityStats[0] AS cover",
            "2 * weight * prediction AS value",
        )
    )
    nodes = collect_columns(nodes_df, "tree nodes (see max_nodes)", max_nodes)
    order = np.lexsort((nodes["id"], nodes["treeID"]))
    rows_per_tree = [
        order[start:end] for start, end in iter_runs(nodes["treeID"][order])
    ]
    nodes["value"] = nodes["value"] * len(rows_per_tree)
    return [
        Tree(*(nodes[name][rows] for name in Tree._fields)) for rows in rows_per_tree
    ]


def with_main_text(pages: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Add ``text``: the main text of each page's full ``html``, one block per line, in page order.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to a single space. Null, empty or boilerplate-only HTML yields an empty string.
    Malformed, very long or deeply nested HTML is parsed in full. A node with zero log-odds is
    dropped. Pages are processed independently, so duplicate rows get the same text and nulls in
    other columns have no effect.
    """
    require_columns(pages, ["html"], "the pages")
    limit_arrow_batch_size(pages.sparkSession)

    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in iter_text_slices(batches, SLICE_BYTES):
            forest = DomForest(parse_pages(html.to_pylist()))
            keep_mask = forest.decode(
                predict_mean_leaf_value(trees, forest.feature_matrix())
            )
            texts = [
                "\n".join(text for text, _ in blocks)
                for blocks in forest.blocks(keep_mask)
            ]
            yield pa.array(texts, pa.string())

    return pages.withColumn("text", arrow_udf(extract_text, "string")("html"))


def _sample_labelled_nodes(
    n_each: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield features for up to ``n_each`` nodes per page, labelled 1 if they contain main text."""
    for batch in batches:
        for start, end in slice_by_bytes(batch["html"], SLICE_BYTES):
            pages = batch[start:end].to_pydict()
            forest = DomForest(parse_pages(pages["html"]))
            labels = (
                forest.below(_label_main_text_nodes(forest, pages["main_text"])) > 0
            )
            sampled = np.concatenate(
                [
                    page_start
                    + _balanced_sample_order(
                        labels[page_start:page_end], abs(page_hash)
                    )[:n_each]
                    for page_hash, (page_start, page_end) in zip(
                        pages["draw"], iter_runs(forest.page)
                    )
                ]
            )
            matrix = forest.feature_matrix().T[sampled]
            offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
            features = pa.ListArray.from_arrays(offsets, matrix.ravel())
            yield pa.record_batch(
                {"features": features, "label": labels[sampled].astype(float)}
            )


def _balanced_sample_order(labels: np.ndarray, seed: int) -> np.ndarray:
    """Return shuffled indices that interleave the two classes until one is exhausted."""
    order = np.random.default_rng(seed).permutation(len(labels))
    rank_in_class = np.where(
        labels[order], labels[order].cumsum(), (~labels[order]).cumsum()
    )
    return order[rank_in_class.argsort(kind="stable")]


def _label_main_text_nodes(forest: DomForest, main_texts: Sequence[str]) -> np.ndarray:
    is_main = np.zeros(len(forest.index), bool)
    for main_text, blocks in zip(main_texts, forest.blocks(~is_main)):
        lines = {" ".join(line.split()) for line in main_text.split("\n")}
        for block_text, block_nodes in blocks:
            for node in block_nodes:
                node_text = " ".join(forest.nodes.texts[node].split())
                is_main[node] = block_text in lines or (
                    len(node_text) >= _MIN_DISTINCTIVE_CHARS and node_text in main_text
                )
    return is_main
