"""Extract the main text of each page in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from flowgauge.llm.pages.dom import parse
from flowgauge.llm.pages.features import Forest, build_node_features
from flowgauge.llm.pages.model import NodeClassifier
from flowgauge.llm.tasks import chunks, map_rows

PAGES_PER_BATCH = 128

# Log-odds penalties for starting a main-text region and for pruning a subtree from one.
REGION_COST = 0.25
CUT_COST = 1.0


def extract_main_text(pages: DataFrame, classifier: NodeClassifier) -> DataFrame:
    """Extract the main ``text`` and its ``n_chars`` for each ``(page_id, url, html)`` row.

    Blocks are joined with newlines in document order, and a line break element ends a block. Rows
    are processed independently, so duplicates and null IDs or URLs pass through. Null, empty and
    boilerplate-only pages produce empty text. A page without block elements is treated entirely as
    main text. Empty input returns no rows.
    """
    typed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    texts = map_rows(
        typed_pages,
        partial(_extract_partition, classifier),
        "page_id bigint, url string, text string",
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def decode(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the most likely main-text mask in which each node is consistent with its ancestors.

    A path from the root passes through wrappers, may enter a main-text region, and may exit it at
    nested boilerplate. Descendants of that boilerplate cannot be main text. Nodes are in document
    order, so one bottom-up pass scores the subtrees and one top-down pass assigns the labels.
    """
    main_scores = list(log_odds)
    wrapper_scores = [0.0] * len(parents)
    for node in range(len(parents) - 1, 0, -1):
        main_scores[parents[node]] += max(main_scores[node], -CUT_COST)
        wrapper_scores[parents[node]] += max(
            main_scores[node] - REGION_COST, wrapper_scores[node]
        )

    is_main = [False] * len(parents)
    is_wrapper = [False] * len(parents)
    for node, parent in enumerate(parents):
        if node == 0 or is_wrapper[parent]:
            is_main[node] = main_scores[node] - REGION_COST > wrapper_scores[node]
            is_wrapper[node] = not is_main[node]
        else:
            is_main[node] = is_main[parent] and main_scores[node] > -CUT_COST
    return is_main


def _extract_partition(
    classifier: NodeClassifier, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for batch in chunks(rows, PAGES_PER_BATCH):
        pages = [parse(html) for _, _, html in batch]
        forest = Forest(pages)
        has_text = forest.subtree(forest.column("chars")) > 0
        scores = iter(
            (classifier.log_odds(build_node_features(forest)) * has_text).tolist()
        )
        for (page_id, url, _), page in zip(batch, pages):
            parents = [node.parent for node in page.nodes]
            is_main = decode(parents, list(islice(scores, len(parents))))
            is_plain_text = all(node.tag in ("html", "body") for node in page.nodes)
            blocks = (
                text for node, text in page.blocks if is_main[node] or is_plain_text
            )
            yield page_id, url, "\n".join(blocks)
