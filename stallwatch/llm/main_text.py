"""Extract the main text of a web page with a conditional random field over its block-level DOM tree.

Each node (see `dom`) is a wrapper around the article, part of the article, or boilerplate. The edge to its parent has
a potential for every pair of states, computed from the node's features. Sum-product message passing, up and then down
the tree, gives exact marginals: long prose marks its container as the article, so even a one-word paragraph inside it
is retained. Pages are independent, so extraction needs no shuffle.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwatch.llm.dom import DomForest
from stallwatch.llm.words import map_texts, sanitize_text

_WRAPPER, _ARTICLE, _BOILERPLATE = range(3)
_NUM_STATES = 3
_BLOCK_SEPARATOR = "\n\n"


def edge_marginals(
    parent: np.ndarray, depth: np.ndarray, log_potentials: np.ndarray
) -> np.ndarray:
    """Compute each node's marginals over (parent state, node state) from log potentials of the same shape.

    Roots have a virtual parent in the wrapper state. Message passing is vectorized per depth level across all trees.
    """
    depth_order = np.argsort(depth, kind="stable")
    roots, *levels = np.split(
        depth_order, np.flatnonzero(np.diff(depth[depth_order])) + 1
    )
    child_messages = np.zeros((len(parent), _NUM_STATES))
    edge_probs = np.empty_like(log_potentials)

    def compute_upward_messages(nodes: np.ndarray) -> np.ndarray:
        log_joint = log_potentials[nodes] + child_messages[nodes, None, :]
        log_max = log_joint.max(axis=2, keepdims=True)
        unnormalized = np.exp(log_joint - log_max)
        normalizer = unnormalized.sum(axis=2, keepdims=True)
        edge_probs[nodes] = unnormalized / normalizer
        return (log_max + np.log(normalizer))[:, :, 0]

    for nodes in reversed(levels):
        np.add.at(child_messages, parent[nodes], compute_upward_messages(nodes))
    compute_upward_messages(roots)

    # Downward pass: `edge_probs` holds P(node state | parent state) so far, so multiply by the parent's marginal.
    edge_probs[roots] *= np.eye(_NUM_STATES)[_WRAPPER, :, None]
    for nodes in levels:
        edge_probs[nodes] *= edge_probs[parent[nodes]].sum(axis=1)[:, :, None]
    return edge_probs


def _log_potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return sum(weights.take(column, axis=0) for column in features.T).reshape(
        -1, _NUM_STATES, _NUM_STATES
    )


def _ground_truth_states(forest: DomForest, main_texts: list[str]) -> np.ndarray:
    """Label each node. The article spans from the text nodes in `main_texts` up to their lowest common ancestor."""
    blocks = [
        {" ".join(block.split()) for block in text.split(_BLOCK_SEPARATOR)}
        for text in main_texts
    ]
    is_content = np.zeros(len(forest.parent), bool)
    is_content[forest.leaves] = [
        text in blocks[page]
        for text, page in zip(forest.texts, forest.page[forest.leaves])
    ]
    content_counts = forest.within(is_content)
    states = np.where(content_counts, _ARTICLE, _BOILERPLATE)
    is_common_ancestor = (
        (content_counts > 0)
        & (content_counts == content_counts[forest.roots][forest.page])
        & ~is_content
        & (forest.depth > 0)
    )
    states[forest.parent[is_common_ancestor]] = _WRAPPER
    return states


def fit(
    labelled_df: DataFrame,
    max_pages: int = 1000,
    max_page_bytes: int = 200_000,
    steps: int = 80,
    ridge: float = 0.3,
) -> np.ndarray:
    """Fit the CRF weights by maximum likelihood on pages with `html` and `main_text` columns.

    Training uses a deterministic sample of up to `max_pages` pages whose HTML and text total at most `max_page_bytes`.
    Rows with a null are skipped. If no pages remain, the weights are 0 and extract nothing.
    """
    sample = (
        labelled_df.filter(
            F.octet_length("html") + F.octet_length("main_text") <= max_page_bytes
        )
        .select(
            sanitize_text("html").alias("html"),
            sanitize_text("main_text").alias("main_text"),
        )
        .orderBy(F.xxhash64("html", "main_text"))
        .take(max_pages)
    )
    forest = DomForest(page.html for page in sample)
    features, feature_count = forest.observations()
    states = _ground_truth_states(forest, [page.main_text for page in sample])
    targets = np.eye(_NUM_STATES**2)[
        np.where(forest.depth, states[forest.parent], _WRAPPER) * _NUM_STATES + states
    ]

    # Many nodes have identical features, so score each distinct feature vector only once.
    unique_vectors, vector_ids = np.unique(features, axis=0, return_inverse=True)
    weights, first_moment, second_moment = np.zeros((3, feature_count, _NUM_STATES**2))
    for step in range(steps):
        marginals = edge_marginals(
            forest.parent,
            forest.depth,
            _log_potentials(weights, unique_vectors)[vector_ids],
        )
        gradient = ridge * weights
        for state_pair, errors in enumerate(
            (marginals.reshape(targets.shape) - targets).T
        ):
            vector_errors = np.bincount(vector_ids, errors, len(unique_vectors))
            gradient[:, state_pair] += np.bincount(
                unique_vectors.ravel(),
                vector_errors.repeat(unique_vectors.shape[1]),
                feature_count,
            )
        # Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        weights -= (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
    return weights


def with_main_text(pages_df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a `text` column with the text nodes of `html` whose article probability exceeds 0.5, in document order.

    Entities are decoded, whitespace and line breaks within a block collapse to one space, and blocks are separated by
    a blank line. A null or empty page gives an empty string, malformed markup is repaired, pages are parsed in full
    regardless of length or depth, and duplicate rows get the same text.
    """

    def extract(html: pa.Array) -> pa.Array:
        forest = DomForest(html.to_pylist())
        marginals = edge_marginals(
            forest.parent,
            forest.depth,
            _log_potentials(weights, forest.observations()[0]),
        )
        is_content = marginals[forest.leaves, :, _ARTICLE].sum(axis=1) > 0.5
        blocks = [[] for _ in range(len(html))]
        for page, text in compress(
            zip(forest.page[forest.leaves].tolist(), forest.texts), is_content
        ):
            blocks[page].append(text)
        return pa.array(map(_BLOCK_SEPARATOR.join, blocks), pa.string())

    return pages_df.withColumn("text", map_texts(extract, "string", "html"))
