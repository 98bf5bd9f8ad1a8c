"""A pairwise conditional random field (CRF) on cyclic graphs, using loopy belief propagation for inference."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import HashSet

# Log-odds bias towards label 0, which makes it the default prediction in contexts not seen in training.
PRIOR_BIAS = 4.0

_MAX_PASSES = 100
_CONVERGENCE_TOLERANCE = 0.05

_TRAINING_STEPS = 50
_TRAINING_PASSES = 8
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.3


class Graph(NamedTuple):
    """A graph with 64-bit `features` (one row per template, one column per node) and `edges` grouped by type.

    Each edge array has a row of left endpoints and a row of right endpoints. A node appears at most once per row.
    """

    features: np.ndarray
    edges: list[np.ndarray]


class Crf:
    """A CRF with `weights` indexed by known feature and label, and one shared `potentials` matrix per edge type."""

    def __init__(
        self, features: np.ndarray, weights: np.ndarray, potentials: np.ndarray
    ):
        self._features = HashSet(features)
        self._potentials = potentials
        self._weights = np.vstack([weights, np.zeros(weights.shape[1])])

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return each node's marginal label probabilities, which depend only on its connected component."""
        feature_indices = np.full(graph.features.size, len(self._weights) - 1)
        known, positions = self._features.matches(graph.features.ravel())
        feature_indices[known] = positions
        indexed_graph = Graph(
            feature_indices.reshape(graph.features.shape), graph.edges
        )
        return _propagate_beliefs(
            self._weights, self._potentials, indexed_graph, _MAX_PASSES
        )[0]

    @classmethod
    def fit(cls, graph: Graph, labels: np.ndarray, label_count: int) -> "Crf":
        """Maximise the L2-regularised likelihood of `labels` with Adam, using expected counts from belief propagation."""
        features, feature_indices = np.unique(graph.features, return_inverse=True)
        graph = Graph(feature_indices, graph.edges)
        one_hot_labels = np.eye(label_count)[labels]
        parameters = [
            np.zeros((len(features), label_count)),
            np.zeros((len(graph.edges), label_count, label_count)),
        ]
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, _TRAINING_STEPS + 1):
            learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _TRAINING_STEPS)
            gradients = _compute_gradients(*parameters, graph, one_hot_labels)
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments, strict=True
            ):
                gradient = gradient - _WEIGHT_DECAY * param
                first_moment += 0.2 * (gradient - first_moment)
                second_moment += 0.05 * (gradient**2 - second_moment)
                param += (
                    learning_rate
                    * first_moment
                    / (1 - 0.8**step)
                    / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
                )
        return cls(features, *parameters)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))


def _propagate_beliefs(
    weights: np.ndarray, potentials: np.ndarray, graph: Graph, max_passes: int
) -> tuple[np.ndarray, list]:
    """Return the node beliefs and, for each edge type, the messages to the left and right endpoints.

    A node resends only when its incoming messages have changed, so converged parts of the graph are skipped.
    """
    scores = sum(weights.take(row, axis=0) for row in graph.features)
    scores[:, 0] += PRIOR_BIAS
    beliefs = _normalise_rows(np.exp(scores))
    messages = [
        np.full((*endpoints.shape, weights.shape[1]), 1 / weights.shape[1])
        for endpoints in graph.edges
    ]
    active_nodes = np.ones(len(beliefs), bool)
    for _ in range(max_passes):
        changed_nodes = np.zeros_like(active_nodes)
        for endpoints, edge_messages, factor in zip(
            graph.edges, messages, np.exp(potentials), strict=True
        ):
            for source, target, directed_factor in ((0, 1, factor), (1, 0, factor.T)):
                active_edges = np.flatnonzero(active_nodes[endpoints[source]])
                senders = endpoints[source, active_edges]
                receivers = endpoints[target, active_edges]
                new_messages = _normalise_rows(
                    (
                        beliefs.take(senders, axis=0)
                        / edge_messages[source].take(active_edges, axis=0)
                    )
                    @ directed_factor
                )
                update_ratio = new_messages / edge_messages[target].take(
                    active_edges, axis=0
                )
                edge_messages[target, active_edges] = new_messages
                beliefs[receivers] = _normalise_rows(
                    beliefs.take(receivers, axis=0) * update_ratio
                )
                changed_nodes[
                    receivers[
                        np.abs(update_ratio - 1) @ np.ones(len(directed_factor))
                        > _CONVERGENCE_TOLERANCE
                    ]
                ] = True
        if not (active_nodes := changed_nodes).any():
            break
    return beliefs, messages


def _compute_gradients(
    weights: np.ndarray,
    potentials: np.ndarray,
    graph: Graph,
    one_hot_labels: np.ndarray,
) -> list[np.ndarray]:
    """Return observed minus expected counts, per feature and label and per edge type and label pair."""
    beliefs, messages = _propagate_beliefs(weights, potentials, graph, _TRAINING_PASSES)
    errors = np.tile((one_hot_labels - beliefs).T, len(graph.features))
    weight_gradients = np.column_stack(
        [np.bincount(graph.features.ravel(), row, len(weights)) for row in errors]
    )
    potential_gradients = []
    for endpoints, edge_messages, factor in zip(
        graph.edges, messages, np.exp(potentials), strict=True
    ):
        left, right = beliefs[endpoints] / edge_messages
        normalisers = ((left @ factor) * right).sum(axis=1, keepdims=True)
        potential_gradients.append(
            one_hot_labels[endpoints[0]].T @ one_hot_labels[endpoints[1]]
            - factor * ((left / normalisers).T @ right)
        )
    return [weight_gradients, np.array(potential_gradients)]
