"""A conditional random field over the DOM tree, with exact inference by sum-product message passing.

Each node is classified as frame (the layout around the article), content or boilerplate. A potential
computed from the node's features links its state to its parent's, so paragraphs are classified in
context: advert-like text inside an article remains content, and well-written prose inside a sidebar
is boilerplate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyframe.llm.html.dom import Forest
from tallyframe.llm.html.features import FEATURE_COUNT, node_features

FRAME, CONTENT, BOILERPLATE = STATES = range(3)

_LOG_ZERO = -1e30
# Indexed by [parent state, child state]. Content cannot contain frame nodes, and boilerplate can
# only contain boilerplate.
_ALLOWED_TRANSITIONS = np.triu(np.ones((len(STATES), len(STATES)), bool))


def sum_product(
    parent: np.ndarray, depth: np.ndarray, log_potentials: np.ndarray
) -> np.ndarray:
    """Return the pairwise marginals P(parent state = s, node state = t), indexed by [node, s, t].

    ``log_potentials`` has the same shape. Each root has an implicit parent in the ``FRAME`` state.
    """
    order = np.argsort(depth, kind="stable")
    roots, *levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    messages = np.zeros(log_potentials.shape[:2])
    joint = np.empty_like(log_potentials)

    # Upward pass: marginalize out each node's state and send the message to its parent. This
    # leaves the node's state distribution conditioned on its parent's state.
    for nodes in [*reversed(levels), roots]:
        scores = log_potentials[nodes] + messages[nodes, None, :]
        max_scores = scores.max(axis=2, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        normalizer = exp_scores.sum(axis=2, keepdims=True)
        joint[nodes] = exp_scores / normalizer
        np.add.at(messages, parent[nodes], (max_scores + np.log(normalizer))[:, :, 0])

    # Downward pass: propagate each parent's marginal to its children.
    joint[roots, FRAME + 1 :] = 0
    for nodes in levels:
        joint[nodes] *= joint[parent[nodes]].sum(axis=1)[:, :, None]
    return joint


@dataclass(frozen=True)
class LabelledBatch:
    """Training pages. ``allowed[node, state]`` is true if the state is consistent with the labels."""

    forest: Forest
    allowed: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """Tree CRF with log-potential weights indexed by [feature, parent state, node state]."""

    weights: np.ndarray

    def potentials(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Compute the log potentials for ``sum_product``.

        Text blocks cannot have the ``FRAME`` state. Pass-through wrappers inherit their parent's
        state, so their nesting depth does not affect the result.
        """
        scores = sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)
        scores[:, ~_ALLOWED_TRANSITIONS] = _LOG_ZERO
        scores[forest.is_text, :, FRAME] = _LOG_ZERO
        scores[forest.mere_wrappers()] = np.where(np.eye(len(STATES)), 0, _LOG_ZERO)
        return scores

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        log_potentials = self.potentials(forest, node_features(forest))
        return sum_product(forest.parent, forest.depth, log_potentials)[
            :, :, CONTENT
        ].sum(axis=1)


def fit_tree_model(
    batches: Sequence[LabelledBatch], epochs: int = 6, weight_decay: float = 0.1
) -> TreeModel:
    """Maximize the label likelihood with AdaGrad, marginalizing out unlabelled nodes.

    For each feature and state pair, the gradient is the expected count given the labels minus the
    unconstrained expected count.
    """
    model = TreeModel(np.zeros((FEATURE_COUNT, *_ALLOWED_TRANSITIONS.shape)))
    weights = model.weights.reshape(FEATURE_COUNT, -1)
    squared_gradient_sum = np.ones_like(weights)
    featurized_batches = [
        (batch.forest, node_features(batch.forest), batch.allowed) for batch in batches
    ]
    for forest, features, allowed in featurized_batches * epochs:
        unconstrained = model.potentials(forest, features)
        constrained = np.where(allowed[:, None, :], unconstrained, _LOG_ZERO)
        target_marginals, model_marginals = (
            sum_product(forest.parent, forest.depth, p)
            for p in (constrained, unconstrained)
        )
        residuals = (target_marginals - model_marginals).reshape(len(unconstrained), -1)
        active_nodes = np.flatnonzero(np.abs(residuals).max(axis=1) > 1e-4)
        gradient = -weight_decay * weights
        for feature_ids in features:
            np.add.at(gradient, feature_ids[active_nodes], residuals[active_nodes])
        squared_gradient_sum += gradient**2
        weights += 0.3 * gradient / np.sqrt(squared_gradient_sum)
    return model
