"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over the candidate spans from ``span_features``.

A segmentation labels some candidates with an entity type and all other tokens as *outside*. Its score is the sum of
the labelled segments' feature weights, plus a transition weight for each pair of adjacent labelled segments. Outside
tokens score zero, so the dynamic programs only visit positions where a candidate starts or ends.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyarc.llm.span_features import MAX_TOKENS, find_candidates

_WINDOW = 1 << 18
_CONTEXT = 1 << 12
_BATCH_SIZE = 64
_LEARNING_RATE = 0.5
_OUTSIDE = 0


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and the end is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SpanModel:
    """A trained semi-Markov CRF.

    ``weights`` has one row per known feature and a final row for unknown features. Label 0 is the outside label,
    followed by the entity types in ``kinds``.
    """

    kinds: list[str]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, text: str) -> list[Span]:
        """Return the labelled spans in the highest-scoring segmentation of the full text."""
        if not self.kinds or not text:
            return []
        start, end, next_start, scores = map(
            np.concatenate, zip(*self._contenders(text))
        )
        best_path = _viterbi_decode(
            *_lattice_nodes(start, next_start), scores, self.transitions
        )
        return [
            Span(self.kinds[label - 1], int(start[edge]), int(end[edge]))
            for edge, label in best_path
        ]

    def _contenders(self, text: str) -> Iterator[tuple[np.ndarray, ...]]:
        """Score candidates by window, pruning those that cannot outscore the outside label under any transitions."""
        max_transition_gain = 2 * self.transitions.max()
        for position in range(0, len(text), _WINDOW):
            context_start = max(0, position - _CONTEXT)
            *local_offsets, features = find_candidates(
                text[context_start : position + _WINDOW + _CONTEXT]
            )
            start, end, next_start = (
                offsets + context_start for offsets in local_offsets
            )
            scores = _segment_scores(
                self.weights, _feature_rows(self.features, features)
            )
            mask = (
                (scores.max(axis=1) + max_transition_gain > 0)
                & (start >= position)
                & (start < position + _WINDOW)
            )
            yield start[mask], end[mask], next_start[mask], scores[mask]


class _Example(NamedTuple):
    """A training example as a lattice: each candidate is an edge from node ``source`` to node ``target``."""

    source: np.ndarray
    target: np.ndarray
    features: np.ndarray
    labels: np.ndarray


def fit_span_model(
    labelled: Sequence[tuple[str, Sequence[Span]]], epochs: int, seed: int
) -> SpanModel:
    """Fit the model by maximising the conditional likelihood with AdaGrad.

    Spans that match no candidate or overlap an earlier span cannot be learned, and their count is logged as a
    warning. The rest of the text is still used for training.
    """
    kinds = sorted({span.kind for _, spans in labelled for span in spans})
    examples = [
        example
        for text, spans in labelled
        if (example := _build_example(text, spans, kinds))
    ]
    num_skipped = sum(len(spans) for _, spans in labelled) - sum(
        np.count_nonzero(ex.labels) for ex in examples
    )
    if num_skipped:
        logging.getLogger(__name__).warning(
            "%d labelled spans overlap or are no candidates.", num_skipped
        )
    if not examples:
        return SpanModel([], np.zeros(0, np.uint64), np.zeros((1, 1)), np.zeros((1, 1)))
    features = np.unique(np.concatenate([example.features for example in examples]))
    examples = [
        example._replace(features=np.searchsorted(features, example.features))
        for example in examples
    ]

    num_labels = len(kinds) + 1
    parameters = [
        np.zeros((len(features) + 1, num_labels)),
        np.zeros((num_labels, num_labels)),
    ]
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(examples)), -(-len(examples) // _BATCH_SIZE)
        ):
            gradients = _compute_gradients(
                [examples[index] for index in batch], *parameters
            )
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return SpanModel(kinds, features, parameters[0].astype(np.float32), parameters[1])


def _build_example(
    text: str, spans: Sequence[Span], kinds: list[str]
) -> _Example | None:
    candidates = find_candidates(text)
    labels = np.full(len(candidates.start), _OUTSIDE)
    train_mask = np.ones(len(candidates.start), bool)
    last_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        exact_match = (candidates.start == span.start) & (candidates.end == span.end)
        if exact_match.any() and span.start >= last_end:
            labels[exact_match], last_end = kinds.index(span.kind) + 1, span.end
        else:
            train_mask &= (candidates.end <= span.start) | (
                candidates.start >= span.end
            )
    train_mask |= labels != _OUTSIDE
    if not train_mask.any():
        return None
    nodes = _lattice_nodes(
        candidates.start[train_mask], candidates.follower[train_mask]
    )
    return _Example(*nodes, candidates.features[train_mask], labels[train_mask])


def _compute_gradients(
    batch: list[_Example], weights: np.ndarray, transitions: np.ndarray
) -> list[np.ndarray]:
    """Return observed minus expected feature and transition counts, using the forward-backward algorithm."""
    example_ids = np.repeat(
        np.arange(len(batch)), [len(example.labels) for example in batch]
    )
    source, target, features, labels = map(np.concatenate, zip(*batch))
    num_nodes = target.max() + 1
    num_labels = len(transitions)
    scores = _segment_scores(weights, features)
    edges = np.full((num_nodes, MAX_TOKENS, len(batch), num_labels), -np.inf)
    edges[source, target - source - 1, example_ids] = scores
    edges[:, 0, :, _OUTSIDE] = 0

    # Forward (alpha) and backward (beta) log scores per node, by label of the incoming or outgoing segment.
    alpha_in, alpha_out, beta_in, beta_out = np.full(
        (4, num_nodes + MAX_TOKENS, len(batch), num_labels), -np.inf
    )
    alpha_in[0, :, _OUTSIDE] = beta_in[num_nodes - 1] = 0
    for node in range(num_nodes - 1):
        successors = slice(node + 1, node + 1 + MAX_TOKENS)
        alpha_out[node] = _log_sum_exp(alpha_in[node][:, :, None] + transitions, axis=1)
        alpha_in[successors] = np.logaddexp(
            alpha_in[successors], alpha_out[node] + edges[node]
        )
    for node in reversed(range(num_nodes - 1)):
        beta_out[node] = _log_sum_exp(
            edges[node] + beta_in[node + 1 : node + 1 + MAX_TOKENS], axis=0
        )
        beta_in[node] = _log_sum_exp(transitions + beta_out[node][:, None, :], axis=2)
    log_z = beta_in[0, :, _OUTSIDE]

    marginals = np.exp(
        alpha_out[source, example_ids]
        + scores
        + beta_in[target, example_ids]
        - log_z[example_ids, None]
    )
    weight_grad = np.zeros_like(weights)
    np.add.at(
        weight_grad, features, (np.eye(num_labels)[labels] - marginals)[:, None, :]
    )

    incoming_labels, outgoing_labels = np.zeros((2, num_nodes, len(batch)), int)
    np.maximum.at(incoming_labels, (target, example_ids), labels)
    np.maximum.at(outgoing_labels, (source, example_ids), labels)
    transition_marginals = np.exp(
        alpha_in[..., None] + transitions + beta_out[:, :, None] - log_z[:, None, None]
    )
    transition_grad = -transition_marginals.sum(axis=(0, 1))
    np.add.at(transition_grad, (incoming_labels, outgoing_labels), 1)
    weight_grad[:, _OUTSIDE] = transition_grad[_OUTSIDE] = transition_grad[
        :, _OUTSIDE
    ] = 0
    return [weight_grad, transition_grad]


def _viterbi_decode(
    source: np.ndarray, target: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> list[tuple]:
    """Return the best path as ordered (candidate index, label) pairs. Candidates must be sorted by ``source``."""
    num_nodes = target.max(initial=0) + 1
    num_labels = len(transitions)
    best_scores = np.full((num_nodes, num_labels), -np.inf)
    best_scores[0, _OUTSIDE] = 0
    edge_backpointers, label_backpointers = np.zeros((2, num_nodes, num_labels), int)
    edge_offsets = np.searchsorted(source, np.arange(num_nodes))
    for node in range(num_nodes - 1):
        transition_scores = best_scores[node][:, None] + transitions
        entry_scores, label_backpointers[node] = transition_scores.max(
            axis=0
        ), transition_scores.argmax(axis=0)
        best_scores[node + 1, _OUTSIDE] = entry_scores[_OUTSIDE]
        for edge in range(edge_offsets[node], edge_offsets[node + 1]):
            path_scores = entry_scores + scores[edge]
            improved = path_scores > best_scores[target[edge]]
            (
                best_scores[target[edge], improved],
                edge_backpointers[target[edge], improved],
            ) = (path_scores[improved], edge)

    path = []
    node = num_nodes - 1
    label = best_scores[-1].argmax()
    while node:
        if label == _OUTSIDE:
            node -= 1
        else:
            path.append((edge_backpointers[node, label], label))
            node = source[edge_backpointers[node, label]]
        label = label_backpointers[node, label]
    return path[::-1]


def _lattice_nodes(start: np.ndarray, next_start: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate([start, next_start]), return_inverse=True)[
        1
    ].reshape(2, -1)


def _feature_rows(vocab: np.ndarray, features: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(features.ravel(), pa.array(vocab))
        .fill_null(len(vocab))
        .to_numpy()
        .reshape(features.shape)
    )


def _segment_scores(weights: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    scores = sum(weights.take(column, axis=0) for column in feature_indices.T)
    scores[:, _OUTSIDE] = -np.inf
    return scores


def _log_sum_exp(values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(values, axis=axis)
