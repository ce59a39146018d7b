"""Train the node classifier with MLlib and flatten its trees into arrays for inference in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from flowgauge.llm.pages.dom import HEADING_TAGS, Page, parse
from flowgauge.llm.pages.features import Forest, build_node_features
from flowgauge.llm.pages.layouts import generate_labelled_page
from flowgauge.llm.steps import StepStore
from flowgauge.llm.tasks import map_rows

# The training set size is bounded, so a small, fixed number of tasks is enough on any cluster.
TRAINING_TASKS = 4

_EXAMPLES_SCHEMA = "page bigint, node int, label double, features array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training set size limits and model hyperparameters.

    The training set combines ``sample_pages`` crawled pages with ``layout_pages`` synthetic pages.
    """

    sample_pages: int = 300
    layout_pages: int = 2500
    trees: int = 24
    depth: int = 8


@dataclass(frozen=True)
class NodeClassifier:
    """Gradient-boosted trees stored as flat node arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> NodeClassifier:
        """Load a model saved by ``train``. Tree count and depth bound the rows collected."""
        weights = spark.read.parquet(f"{model_path}/treesMetadata").toDF(
            "treeID", "metadata", "weight"
        )
        weight_by_tree = dict(weights.select("treeID", "weight").collect())
        node_data = spark.read.parquet(f"{model_path}/data").select(
            "treeID", "nodeData.*"
        )
        nodes = sorted(node_data.collect(), key=lambda node: (node.treeID, node.id))

        def flatten_node(index: int, node: Row) -> tuple:
            if node.leftChild < 0:
                return (
                    0,
                    0.0,
                    index,
                    index,
                    node.prediction * weight_by_tree[node.treeID],
                )
            children = (
                index - node.id + child for child in (node.leftChild, node.rightChild)
            )
            return (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold[0],
                *children,
                0.0,
            )

        roots = [index for index, node in enumerate(nodes) if node.id == 0]
        columns = zip(*(flatten_node(index, node) for index, node in enumerate(nodes)))
        return cls(np.array(roots), *map(np.array, columns))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return, for each feature row, the log odds that its DOM node is main text."""
        rows = np.arange(len(features))
        margin = np.zeros(len(features))
        for root in self.roots:
            current = np.full(len(features), root)
            while (self.left[current] != current).any():
                goes_left = (
                    features[rows, self.feature[current]] <= self.threshold[current]
                )
                current = np.where(goes_left, self.left[current], self.right[current])
            margin += self.value[current]
        return 2 * margin


def train(
    pages: DataFrame, model_path: str, config: TrainingConfig = TrainingConfig()
) -> NodeClassifier:
    """Train the classifier on a crawl and save it as an MLlib model in a new directory.

    Sampled pages use their ``dom.LABEL_ATTRIBUTE`` labels if present. Otherwise, only nodes that
    HTML landmarks identify unambiguously are used. If no sampled page has labels from either
    source, the model is trained on synthetic pages alone.
    """
    spark = pages.sparkSession
    seeds = spark.range(config.layout_pages, numPartitions=TRAINING_TASKS)
    synthetic_pages = map_rows(
        seeds, _generate_synthetic_pages, "page bigint, html string"
    )
    with StepStore(spark) as steps:
        training_pages = steps.keep(
            synthetic_pages.union(_sample_pages(pages, config.sample_pages))
        )
        examples = (
            steps.keep(
                map_rows(training_pages, _build_training_examples, _EXAMPLES_SCHEMA)
            )
            .coalesce(1)
            .sortWithinPartitions("page", "node")
            .repartition(TRAINING_TASKS)
            .select("label", array_to_vector("features").alias("features"))
        )
        estimator = GBTClassifier(
            maxIter=config.trees,
            maxDepth=config.depth,
            stepSize=0.3,
            minInstancesPerNode=10,
            checkpointInterval=-1,
            seed=0,
        )
        estimator.fit(examples).save(model_path)
    return NodeClassifier.load(spark, model_path)


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample pages by lowest ID hash. Selection reads only IDs, so only sampled pages are shuffled."""
    id_hash = xxhash64("page_id")
    sampled_ids = [
        page_id
        for (page_id,) in pages.select("page_id").orderBy(id_hash).take(sample_size)
    ]
    sampled_pages = pages.where(col("page_id").isin(sampled_ids))
    return sampled_pages.groupBy(id_hash).agg(F.min(col("html").cast("string")))


def _generate_synthetic_pages(seeds: Iterator[tuple]) -> Iterator[tuple]:
    return ((seed, generate_labelled_page(seed)) for (seed,) in seeds)


def _build_training_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    for page_key, html in rows:
        page = parse(html)
        if all(node.label is None for node in page.nodes):
            _label_by_landmarks(page)
        elif page.nodes[1].tag == "body":
            page.nodes[0].label = page.nodes[1].label
        forest = Forest([page])
        has_text = forest.subtree(forest.column("chars")) > 0
        for index, features in enumerate(build_node_features(forest)):
            if has_text[index] and page.nodes[index].label is not None:
                yield page_key, index, float(page.nodes[index].label), features


def _label_by_landmarks(page: Page) -> None:
    """If the page's only ``<article>`` contains an ``<h1>``, label it and its unnamed child paragraphs
    and headings as main text, and everything outside it as boilerplate. Leave the rest unlabelled.
    """
    articles = [index for index, node in enumerate(page.nodes) if node.tag == "article"]
    article_range = (
        range(articles[0], page.nodes[articles[0]].end) if len(articles) == 1 else ()
    )
    if not any(page.nodes[index].tag == "h1" for index in article_range):
        return
    for index, node in enumerate(page.nodes):
        is_plain = (node.tag == "p" or node.tag in HEADING_TAGS) and not node.names
        if index not in article_range:
            node.label = 0
        elif index == article_range.start or (
            is_plain and node.parent == article_range.start
        ):
            node.label = 1
