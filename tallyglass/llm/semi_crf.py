"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) with a maximum entity length.

A segmentation is a set of non-overlapping entities; all other tokens are labelled outside and score
0. An entity's score is the sum of its feature weights for its kind, plus a transition weight if it
directly follows another entity. Features are passed as an array of feature indices whose axes are
start token, length minus one, and template.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

NUM_FEATURES = 2**18

_BATCH_SIZE = 16
_LEARNING_RATE = 0.4
# A negative prior keeps segments whose features were not seen in training from being predicted.
_PRIOR_SCORE = -8.0
_NEGLIGIBLE_THRESHOLD = 1e-5
# Exceeds the floating-point error from summing the same weights in a different order.
_ROUNDING_TOLERANCE = 1e-3


class Segment(NamedTuple):
    """An entity of a given kind, covering tokens [`start`, `end`)."""

    start: int
    end: int
    kind: int


Example = tuple[np.ndarray, Sequence[Segment]]


class SemiCrf(NamedTuple):
    """Model parameters: weights by feature and kind, and transition weights between adjacent kinds."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, remaining_tokens: np.ndarray) -> np.ndarray:
        """Return scores by start, length minus one, and kind. Out-of-bounds segments score -inf."""
        scores = (
            self.weights.take(np.moveaxis(features, -1, 0), axis=0).sum(axis=0)
            + _PRIOR_SCORE
        )
        scores[np.arange(features.shape[-2]) >= remaining_tokens[..., None]] = -np.inf
        return scores

    def could_be_chosen(self, upper_bound: np.ndarray) -> np.ndarray:
        """Check whether a segment with this bound on its summed feature weights can be in the best path."""
        return upper_bound > self._hopeless() - _PRIOR_SCORE - _ROUNDING_TOLERANCE

    def decode(
        self,
        feature_blocks: Iterable[np.ndarray],
        num_tokens: int,
        starts: np.ndarray | None = None,
        stops: np.ndarray | None = None,
    ) -> list[Segment]:
        """Return the best segmentation, given blocks of features for `starts` (default: all tokens).

        If the tokens come from several texts, `stops` gives the end index of each token's text.
        """
        candidates = defaultdict(list)
        pending = np.arange(num_tokens) if starts is None else starts
        stops = np.full(num_tokens, num_tokens) if stops is None else stops
        for features in feature_blocks:
            block_starts = pending[: len(features)]
            pending = pending[len(features) :]
            scores = self.scores(features, stops[block_starts] - block_starts)
            for row, length_index, kind in np.argwhere(
                scores > self._hopeless()
            ).tolist():
                start = int(block_starts[row])
                segment = Segment(start, start + length_index + 1, kind)
                candidates[stops[start]].append(
                    (segment, float(scores[row, length_index, kind]))
                )
        return [
            segment
            for text_candidates in candidates.values()
            for segment in self._best_path(text_candidates)
        ]

    def _hopeless(self) -> float:
        """Return the pruning threshold, below which the outside label wins even with the best transitions."""
        return -2 * max(self.transitions.max(), 0)

    def _best_path(self, candidates: list[tuple[Segment, float]]) -> list[Segment]:
        """Run Viterbi decoding. Each path is a (score, last segment, previous path) tuple."""
        ends, best_paths = [-1], [(0.0, None, None)]
        paths_by_end = defaultdict(list)
        for segment, score in sorted(
            candidates, key=lambda candidate: candidate[0].end
        ):
            best_nonadjacent = best_paths[bisect_left(ends, segment.start) - 1]
            predecessors = [(best_nonadjacent[0], best_nonadjacent)] + [
                (path[0] + self.transitions[path[1].kind, segment.kind], path)
                for path in paths_by_end[segment.start]
            ]
            prev_score, prev_path = max(
                predecessors, key=lambda predecessor: predecessor[0]
            )
            path = (prev_score + score, segment, prev_path)
            paths_by_end[segment.end].append(path)
            if path[0] > best_paths[-1][0]:
                ends.append(segment.end)
                best_paths.append(path)

        segments, (_, last_segment, prev_path) = [], best_paths[-1]
        while last_segment is not None:
            segments.append(last_segment)
            _, last_segment, prev_path = prev_path
        return segments[::-1]


def train(examples: Sequence[Example], num_kinds: int, epochs: int) -> SemiCrf:
    """Maximize the conditional likelihood of the examples with AdaGrad, in a deterministic batch order."""
    model = SemiCrf(
        np.zeros((NUM_FEATURES, num_kinds), np.float32),
        np.zeros((num_kinds, num_kinds), np.float32),
    )
    accumulators = SemiCrf(*(np.full_like(param, 0.1) for param in model))
    sorted_examples = sorted(examples, key=lambda example: len(example[0]))
    batches = [
        sorted_examples[offset : offset + _BATCH_SIZE]
        for offset in range(0, len(examples), _BATCH_SIZE)
    ]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch_index in rng.permutation(len(batches)):
            active_features, *grads = compute_gradient(model, batches[batch_index])
            for param, accumulator, rows, grad in zip(
                model, accumulators, (active_features, slice(None)), grads
            ):
                accumulator[rows] += grad**2
                param[rows] += _LEARNING_RATE * grad / np.sqrt(accumulator[rows])
    return model


def compute_gradient(
    model: SemiCrf, examples: Sequence[Example]
) -> tuple[np.ndarray, ...]:
    """Return the active feature indices and the log-likelihood gradients for them and the transitions."""
    lengths = np.array([len(features) for features, _ in examples])
    features = np.zeros(
        (len(examples), lengths.max(), *examples[0][0].shape[1:]), np.int32
    )
    for row, (example_features, _) in zip(features, examples):
        row[: len(example_features)] = example_features
    scores = model.scores(features, lengths[:, None] - np.arange(lengths.max()))
    segment_grad, transition_grad = (
        -marginal for marginal in _compute_marginals(scores, model.transitions)
    )

    for row, (_, segments) in zip(segment_grad, examples):
        kind_by_end = {segment.end: segment.kind for segment in segments}
        for start, end, kind in segments:
            row[start, end - start - 1, kind] += 1
            if start in kind_by_end:
                transition_grad[kind_by_end[start], kind] += 1

    is_active = np.abs(segment_grad).sum(axis=-1) > _NEGLIGIBLE_THRESHOLD
    active_features, inverse = np.unique(features[is_active], return_inverse=True)
    template_grad = segment_grad[is_active].repeat(features.shape[-1], axis=0)
    feature_grads = [
        np.bincount(inverse.ravel(), grad, len(active_features))
        for grad in template_grad.T
    ]
    return active_features, np.stack(feature_grads, axis=1), transition_grad


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts with the forward-backward algorithm."""
    batch_size, num_tokens, max_length, num_kinds = scores.shape
    scores = scores.astype(float)
    # The last state is the outside label, whose transition weight to every kind is zero.
    state_transitions = np.vstack([transitions, np.zeros(num_kinds)])

    forward = np.full((batch_size, num_tokens + max_length + 1, num_kinds + 1), -np.inf)
    forward[:, 0, -1] = 0
    start_forward = np.empty((batch_size, num_tokens, num_kinds))
    for t in range(num_tokens):
        start_forward[:, t] = _logsumexp(
            forward[:, t, :, None] + state_transitions, axis=1
        )
        end_forward = forward[:, t + 1 : t + max_length + 1, :-1]
        np.logaddexp(
            end_forward, start_forward[:, t, None] + scores[:, t], out=end_forward
        )
        forward[:, t + 1, -1] = _logsumexp(forward[:, t], axis=1)

    backward = np.zeros_like(forward)
    segment_backward = np.empty_like(scores)
    start_backward = np.empty_like(start_forward)
    for t in reversed(range(num_tokens)):
        segment_backward[:, t] = (
            scores[:, t] + backward[:, t + 1 : t + max_length + 1, :-1]
        )
        start_backward[:, t] = _logsumexp(segment_backward[:, t], axis=1)
        entity_backward = _logsumexp(
            state_transitions + start_backward[:, t, None], axis=2
        )
        backward[:, t] = np.logaddexp(entity_backward, backward[:, t + 1, -1:])

    log_z = backward[:, 0, -1].reshape(-1, 1, 1, 1)
    pair_scores = (
        forward[:, :num_tokens, :-1, None] + transitions + start_backward[:, :, None]
    )
    return np.exp(start_forward[:, :, None] + segment_backward - log_z), np.exp(
        pair_scores - log_z
    ).sum(axis=(0, 1))


def _logsumexp(log_values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp.reduce(log_values, axis=axis)
