"""Extract the main text of web pages using a conditional random field (CRF) over their element trees.

A node is labelled content or boilerplate if all text in its subtree has that label, and mixed otherwise. Parent-child
potentials propagate evidence through the tree, so well-written paragraphs in a comment section are dropped while short
paragraphs in an article are kept. A text block is kept if its marginal probability of being content meets a threshold.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from fundtally.llm.arrays import lengths_to_offsets
from fundtally.llm.documents import to_utf8_bytes
from fundtally.llm.page_trees import Node, parse_page
from fundtally.llm.texts import map_texts
from fundtally.llm.tree_crf import Forest, TreeCrf

_BOILERPLATE, _MIXED, _CONTENT = range(3)
_LABELLED_NODES_SCHEMA = (
    "up bigint, depth bigint, is_text bigint, state bigint, features array<string>"
)


@dataclass(frozen=True)
class ContentModel:
    """A trained CRF and its mapping of feature names to ids. Id 0 is reserved for features unseen in training."""

    numbers: Mapping[str, int]
    field: TreeCrf

    def blocks(self, pages: list[bytes]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks in order, paired with their probability of being content."""
        trees, features = zip(
            *(parse_page(html.decode(errors="replace")) for html in pages)
        )
        offsets = lengths_to_offsets([len(nodes) for nodes in trees]).tolist()
        get_feature_id = self.numbers.get
        forest = Forest(
            parents=np.array(
                [
                    offset + node.parent
                    for offset, nodes in zip(offsets, trees)
                    for node in nodes
                ]
            ),
            depths=np.array([node.depth for nodes in trees for node in nodes]),
            edge_kinds=np.array(
                [bool(node.text) for nodes in trees for node in nodes], int
            ),
            features=np.array(
                [
                    get_feature_id(name, 0)
                    for page in features
                    for names in page
                    for name in names
                ]
            ),
            n_features=np.array([len(names) for page in features for names in page]),
        )
        content_probs = self.field.infer(forest)[0][:, _CONTENT].tolist()
        return [
            [
                (node.text, content_probs[idx])
                for idx, node in enumerate(nodes, offset)
                if node.text
            ]
            for offset, nodes in zip(offsets, trees)
        ]


def _compute_node_states(nodes: list[Node], main_text: str) -> np.ndarray:
    content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
    prefix_sums = lengths_to_offsets(
        [
            node.n_chars if node.text and node.text in content_lines else 0
            for node in nodes
        ]
    )
    n_content = prefix_sums[[node.stop for node in nodes]] - prefix_sums[:-1]
    return np.select(
        [n_content == 0, n_content < [node.n_chars for node in nodes]],
        [_BOILERPLATE, _MIXED],
        _CONTENT,
    )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one labelled row per node, in page order. ``up`` is the number of rows back to the node's parent."""
    for page in (page for batch in batches for page in batch.to_pylist()):
        nodes, features = parse_page(page["html"].decode(errors="replace"))
        yield pa.record_batch(
            {
                "up": [idx - node.parent for idx, node in enumerate(nodes)],
                "depth": [node.depth for node in nodes],
                "is_text": [int(bool(node.text)) for node in nodes],
                "state": _compute_node_states(nodes, page["main_text"]),
                "features": features,
            }
        )


def train_content_model(
    labelled: DataFrame, max_pages: int = 2000, penalty: float = 0.3
) -> ContentModel:
    """Train a content model on ``html`` pages labelled with their ``main_text`` (one block per line).

    Up to ``max_pages`` pages are sampled by hash. Executors parse and label them, then the few thousand weights are
    fitted on the driver. Pages with a null in either column are skipped. A model trained on no pages extracts no text.
    """
    valid_pages = labelled.select("html", "main_text").dropna()
    sample = valid_pages.orderBy(xxhash64("html", "main_text")).limit(max_pages)
    partitioned = (
        sample.select(to_utf8_bytes("html").alias("html"), "main_text")
        .repartition(16, "html")
        .sortWithinPartitions("html")
    )
    nodes = partitioned.mapInArrow(_label_nodes, _LABELLED_NODES_SCHEMA).toArrow()
    parent_offsets, depths, is_text, states = (
        nodes[name].to_numpy() for name in ("up", "depth", "is_text", "state")
    )
    features = pc.list_flatten(nodes["features"]).combine_chunks().dictionary_encode()
    n_features = pc.list_value_length(nodes["features"]).to_numpy()
    forest = Forest(
        np.arange(len(parent_offsets)) - parent_offsets,
        depths,
        is_text,
        features.indices.to_numpy() + np.int64(1),
        n_features,
    )
    feature_ids = {
        name: idx for idx, name in enumerate(features.dictionary.to_pylist(), 1)
    }
    return ContentModel(
        feature_ids, TreeCrf.fit(forest, states, (len(feature_ids) + 1, 2, 3), penalty)
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5, joiner: str = " "
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    Character references are decoded, whitespace within each block is collapsed, and blocks are joined in page order.
    Scripts, styles, form controls and hidden elements are always excluded. Pages that are null, empty or have no
    content produce an empty string. Rows with null ids and duplicate rows each produce an output row. Empty input
    produces empty output, and other columns are ignored.
    """

    def extract(batch: list[bytes]) -> list[str]:
        return [
            joiner.join(text for text, prob in page if prob >= threshold)
            for page in model.blocks(batch)
        ]

    return pages.select(
        "page_id", "url", map_texts("html", extract, "string").alias("text")
    )
