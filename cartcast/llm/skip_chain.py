"""A skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the chain edges between adjacent tokens, skip edges connect all mentions of a word to
one hub mention. They share a potential that penalises differing labels, so evidence at the hub reaches
every other mention over a single edge. The graph has cycles, so marginals are approximated by loopy
belief propagation, run until the messages converge.

Repeated mentions are not independent evidence. A hub therefore averages their log messages instead
of summing them; otherwise, many uninformative mentions would outweigh any informative feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-5
_UNDAMPED_ITERATIONS = 30
_MIN_LOG_POTENTIAL = -40.0
_LEARNING_RATE = 0.6
_WEIGHT_DECAY = 0.003

_Indices = slice | np.ndarray


class Graph(NamedTuple):
    """Feature indices (one column per token), skip edge endpoints, and a mask of the tokens fixed to label 0."""

    features: np.ndarray
    hubs: np.ndarray
    spokes: np.ndarray
    fixed: np.ndarray


@dataclass(frozen=True)
class SkipChain:
    """Log potentials for each feature-label pair, and for each label pair on chain edges and skip edges."""

    emission: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        n_features: int,
        n_labels: int,
        epochs: int,
    ) -> "SkipChain":
        """Maximise the likelihood of each graph's labels with AdaGrad, using beliefs as approximate marginals.

        Weights are averaged over the last epoch so that no single batch dominates.
        """
        weights = [
            np.zeros((n_rows, n_labels), np.float32)
            for n_rows in (n_features + 1, n_labels, n_labels)
        ]
        accumulators = [np.full_like(weight, 0.1) for weight in weights]
        means = [np.zeros_like(weight) for weight in weights]
        for step, (graph, labels) in enumerate(list(batches) * epochs):
            model = cls(*weights)
            gradients = model.gradients(model.centred(graph), labels)
            for weight, accumulator, mean, gradient in zip(
                weights, accumulators, means, gradients, strict=True
            ):
                gradient = gradient - _WEIGHT_DECAY * weight
                accumulator += gradient**2
                weight += _LEARNING_RATE * gradient / np.sqrt(accumulator)
                mean += (weight - mean) / (step % len(batches) + 1)
        return cls(*means)

    def centred(self, graph: Graph) -> Graph:
        """Reassign each hub to the mention whose emission scores least favour label 0, taking the first on ties.

        A feature shared by a spoke and its hub is counted only at the hub. At the spoke it is replaced
        by the model's last feature, a placeholder that ``fit`` reserves for this purpose.
        """
        mentions = np.concatenate([np.unique(graph.hubs), graph.spokes])
        word_ids = np.concatenate([np.unique(graph.hubs), graph.hubs])
        scores = self._scores(graph, mentions)
        order = np.lexsort((mentions, scores[0] - scores[1:].max(axis=0), word_ids))
        mentions = mentions[order]
        word_ids = word_ids[order]
        hubs = mentions[np.searchsorted(word_ids, word_ids)]
        # Adjacent tokens already share a chain edge; a second edge would create a self-reinforcing loop.
        is_skip = np.abs(mentions - hubs) > 1
        hubs = hubs[is_skip]
        spokes = mentions[is_skip]
        features = graph.features.copy()
        is_shared = features[:, spokes] == features[:, hubs]
        features[:, spokes] = np.where(
            is_shared, len(self.emission) - 1, features[:, spokes]
        )
        return Graph(features, hubs, spokes, graph.fixed)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the probability of each label (rows) for each token (columns)."""
        return _normalise_columns(_stable_exp(self._propagate(graph)[0]))

    def gradients(self, graph: Graph, labels: np.ndarray) -> list[np.ndarray]:
        """Return observed minus expected counts per potential. The skip gradient is symmetric with a zero diagonal."""
        beliefs, edge_sets = self._propagate(graph)
        one_hot = np.eye(len(self.chain), dtype=np.float32)[:, labels]
        feature_ids = graph.features.ravel()
        residuals = np.tile(
            one_hot - _normalise_columns(_stable_exp(beliefs)), len(graph.features)
        )
        emission = np.stack(
            [
                np.bincount(feature_ids, residual, len(self.emission))
                for residual in residuals
            ],
            axis=1,
        )
        chain, skip = (
            one_hot[:, edges.first] @ one_hot[:, edges.second].T
            - edges.expected_pairs(beliefs)
            for edges in edge_sets
        )
        return [emission, chain, (skip + skip.T) * (1 - np.eye(len(skip)))]

    def _scores(self, graph: Graph, tokens: _Indices) -> np.ndarray:
        scores = np.ascontiguousarray(
            sum(self.emission.take(row[tokens], axis=0) for row in graph.features).T
        )
        scores[1:, graph.fixed[tokens]] = -np.inf
        return scores

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list["_Edges"]]:
        """Pass messages until all converge within the tolerance, recomputing only edges whose endpoints changed."""
        scores = self._scores(graph, slice(None))
        beliefs = np.maximum(
            scores - scores.max(axis=0), _MIN_LOG_POTENTIAL, dtype=float
        )
        tokens = np.arange(len(graph.fixed))
        edge_sets = [
            _Edges(tokens, slice(None, -1), slice(1, None), self.chain),
            _Edges(tokens, graph.hubs, graph.spokes, self.skip),
        ]
        changed, iteration = np.ones(len(tokens), bool), 0
        while changed.any():
            iteration += 1
            # Increase damping over time so that messages oscillating around a cycle converge.
            step_size = min(1.0, _UNDAMPED_ITERATIONS / iteration)
            stale, changed = changed, np.zeros_like(changed)
            for edges in edge_sets:
                changed[edges.send(beliefs, stale | changed, step_size)] = True
        return beliefs, edge_sets


class _Edges:
    """A set of edges that share one potential, with their log messages.

    A token appears at most once in ``second``. A token repeated in ``first`` averages its incoming messages.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        first: _Indices,
        second: _Indices,
        log_potential: np.ndarray,
    ):
        self.first = first
        self.second = second
        self.potential = np.exp(log_potential, dtype=float)
        self.ends = np.stack([tokens[first], tokens[second]])
        self.shares = 1 / np.bincount(tokens[first])[tokens[first]]
        self.forward, self.backward = np.zeros(
            (2, len(log_potential), len(self.shares))
        )

    def send(
        self, beliefs: np.ndarray, stale: np.ndarray, step_size: float
    ) -> np.ndarray:
        """Update the messages at ``stale`` tokens and the log ``beliefs`` in place, and return the changed tokens."""
        needs_update = stale[self.first] | stale[self.second]
        edges = np.flatnonzero(needs_update)
        if not len(edges):
            return edges
        # Processing all edges is faster than gathering most of them by index.
        if 2 * len(edges) > len(needs_update):
            edges = slice(None)
            first = self.first
            second = self.second
            step_size = step_size * needs_update
        else:
            first, second = self.ends[:, edges]
        first_beliefs, second_beliefs = self._without_own_messages(
            beliefs, edges, first, second
        )
        changed_masks = []
        for messages, new_messages, receivers, weights in (
            (self.backward, self.potential @ second_beliefs, first, self.shares[edges]),
            (self.forward, self.potential.T @ first_beliefs, second, 1),
        ):
            deltas = step_size * (
                np.log(_normalise_columns(new_messages))
                - _take_columns(messages, edges)
            )
            for message, belief, delta in zip(messages, beliefs, deltas, strict=True):
                message[edges] += delta
                if isinstance(receivers, slice):
                    belief[receivers] += delta
                else:
                    np.add.at(belief, receivers, weights * delta)
            changed_masks.append(np.abs(deltas).max(axis=0) > _TOLERANCE)
        return self.ends[:, edges][np.stack(changed_masks)]

    def expected_pairs(self, beliefs: np.ndarray) -> np.ndarray:
        first_beliefs, second_beliefs = self._without_own_messages(
            beliefs, slice(None), self.first, self.second
        )
        totals = (first_beliefs * (self.potential @ second_beliefs)).sum(axis=0)
        return self.potential * ((first_beliefs / totals) @ second_beliefs.T)

    def _without_own_messages(
        self, beliefs: np.ndarray, edges: _Indices, first: _Indices, second: _Indices
    ) -> list[np.ndarray]:
        endpoints = (first, self.backward), (second, self.forward)
        return [
            _stable_exp(_take_columns(beliefs, tokens) - _take_columns(incoming, edges))
            for tokens, incoming in endpoints
        ]


def _take_columns(values: np.ndarray, indices: _Indices) -> np.ndarray:
    return (
        values[:, indices]
        if isinstance(indices, slice)
        else values.take(indices, axis=1)
    )


def _stable_exp(log_values: np.ndarray) -> np.ndarray:
    return np.exp(log_values - log_values.max(axis=0))


def _normalise_columns(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)
