"""Tree-structured conditional random field (CRF): training and exact inference by sum-product message passing.

A node's state is scored by its own features and by a pairwise potential with its parent's state. Trees are
processed in batches, one level at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from fundtally.llm.arrays import lengths_to_offsets, lengths_to_segment_ids


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as per-node ``parents``, ``depths`` (0 for a root) and parent ``edge_kinds``.

    ``features`` holds the feature ids concatenated in node order; ``n_features`` holds the count for each node.
    """

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray
    n_features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        return np.split(
            np.argsort(self.depths, kind="stable"),
            lengths_to_offsets(np.bincount(self.depths))[1:-1],
        )

    @cached_property
    def feature_owners(self) -> np.ndarray:
        return lengths_to_segment_ids(self.n_features)


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray, rows: np.ndarray, n_keys: int
) -> np.ndarray:
    """Sum ``values[rows]`` grouped by ``keys``, where ``keys`` and ``rows`` are parallel arrays."""
    return np.stack(
        [np.bincount(keys, column.copy().take(rows), n_keys) for column in values.T],
        axis=1,
    ).astype(float)


def _softmax_with_log_norm(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``scores`` along the last axis."""
    logits = np.moveaxis(scores, -1, 0).copy()
    max_logits = logits.max(axis=0)
    weights = np.exp(logits - max_logits)
    total = weights.sum(axis=0)
    return np.moveaxis(weights / total, 0, -1), max_logits + np.log(total)


@dataclass(frozen=True)
class TreeCrf:
    """CRF log potentials: ``weights[feature, state]`` and ``transitions[edge kind, parent state, child state]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the node marginals, the joint parent-child marginals and the log partition function."""
        roots, *child_levels = forest.levels
        inside_scores = _sum_by_key(
            forest.feature_owners, self.weights, forest.features, len(forest.parents)
        )
        joint = np.zeros((len(inside_scores), *self.transitions.shape[1:]))
        # Upward pass: marginalise out each node's state and send its parent the subtree score for each parent state.
        for nodes in reversed(child_levels):
            joint[nodes], message = _softmax_with_log_norm(
                self.transitions[forest.edge_kinds[nodes]]
                + inside_scores[nodes, None, :]
            )
            np.add.at(inside_scores, forest.parents[nodes], message)
        # Downward pass: multiply each child's conditional distribution by its parent's marginal to get the joint.
        marginals = np.empty_like(inside_scores)
        marginals[roots], log_partitions = _softmax_with_log_norm(inside_scores[roots])
        for nodes in child_levels:
            joint[nodes] *= marginals[forest.parents[nodes], :, None]
            marginals[nodes] = np.einsum("npc->nc", joint[nodes])
        return marginals, joint, log_partitions.sum()

    @classmethod
    def fit(
        cls,
        forest: Forest,
        states: np.ndarray,
        shape: tuple[int, int, int],
        penalty: float,
    ) -> "TreeCrf":
        """Maximise the L2-penalised likelihood of ``states``. ``shape`` is (n_features, n_edge_kinds, n_states)."""
        n_features, n_edge_kinds, n_states = shape
        nodes = np.arange(len(states))

        def unpack(parameters: np.ndarray) -> TreeCrf:
            weights, transitions = np.split(parameters, [n_features * n_states])
            return cls(
                weights.reshape(n_features, n_states),
                transitions.reshape(n_edge_kinds, n_states, n_states),
            )

        def compute_sufficient_stats(
            marginals: np.ndarray, joint: np.ndarray
        ) -> np.ndarray:
            feature_counts = _sum_by_key(
                forest.features, marginals, forest.feature_owners, n_features
            )
            transition_counts = _sum_by_key(
                forest.edge_kinds, joint.reshape(-1, n_states**2), nodes, n_edge_kinds
            )
            return np.concatenate([feature_counts.ravel(), transition_counts.ravel()])

        one_hot = np.eye(n_states)[states]
        observed_stats = compute_sufficient_stats(
            one_hot,
            (one_hot[forest.parents] * (forest.depths > 0)[:, None])[:, :, None]
            * one_hot[:, None, :],
        )

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            marginals, joint, log_partition = unpack(parameters).infer(forest)
            loss = (
                log_partition
                - observed_stats @ parameters
                + penalty / 2 * parameters @ parameters
            )
            return (
                loss,
                compute_sufficient_stats(marginals, joint)
                - observed_stats
                + penalty * parameters,
            )

        return unpack(
            _minimize_lbfgs(compute_loss_and_gradient, np.zeros(len(observed_stats)))
        )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search on a strictly convex ``objective`` that returns (loss, gradient)."""
    (loss, gradient), history = objective(parameters), []
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step
        while (trial := objective(parameters + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction + 1e-9:
            direction /= 2
        history = [*history[-9:], (direction, trial[1] - gradient)]
        parameters, (loss, gradient) = parameters + direction, trial
    return parameters
