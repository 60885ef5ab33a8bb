"""Viterbi decoding of a linear-chain CRF for texts of any length.

The Viterbi algorithm is sequential, and processing one step at a time is slow in NumPy. The text is
therefore split into segments that are decoded in parallel, each from an estimate of its incoming
scores. Segments with an incorrect estimate are recomputed until all have converged. The result
matches a single sequential pass (Maleki, Musuvathi and Mytkowicz, "Parallelizing dynamic
programming through rank convergence").
"""

from collections.abc import Iterable

import numpy as np

# Number of preceding steps used to estimate a segment's incoming scores.
_WARMUP_STEPS = 32

# Score differences below this are treated as rounding error.
_CONVERGENCE_TOLERANCE = 1e-3


def viterbi_decode(
    batches: Iterable[tuple[np.ndarray, bool]], transitions: np.ndarray
) -> np.ndarray:
    """Return the best path as tags ``[segment, time]``, assuming tag 0 precedes and follows it.

    Each batch contains the scores ``[time, tag, segment]`` of the next segments and a flag for
    whether its last tag may depend on the following batch. Only one batch's scores are held in
    memory at a time.
    """
    incoming, candidate_paths = transitions[0], []
    for scores, depends_on_next in batches:
        best_scores, incoming = _viterbi_forward(scores, transitions, incoming)
        candidate_paths.append(
            _viterbi_backtrack(
                best_scores, transitions, len(transitions) if depends_on_next else 1
            )
        )
    paths, next_tag = [], 0
    for paths_by_next_tag in reversed(candidate_paths):
        paths.append(paths_by_next_tag[min(next_tag, len(paths_by_next_tag) - 1)].T)
        next_tag = paths[-1][0, 0]
    return np.vstack(paths[::-1])


def _viterbi_forward(
    scores: np.ndarray, transitions: np.ndarray, initial_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best path score for each time and tag, and the batch's outgoing scores."""
    warmup_scores = scores[-_WARMUP_STEPS:, :, :-1].copy()
    incoming = np.column_stack(
        [initial_scores, _viterbi_step(warmup_scores, transitions, 0)]
    )
    best_scores = scores.copy()
    outgoing = _viterbi_step(best_scores, transitions, incoming)
    while len(
        stale := np.flatnonzero(
            (abs(outgoing[:, :-1] - incoming[:, 1:]) > _CONVERGENCE_TOLERANCE).any(0)
        )
        + 1
    ):
        incoming[:, stale], recomputed = outgoing[:, stale - 1], scores.take(
            stale, axis=2
        )
        outgoing[:, stale] = _viterbi_step(recomputed, transitions, incoming[:, stale])
        best_scores[:, :, stale] = recomputed
    return best_scores, outgoing[:, -1]


def _viterbi_step(
    scores: np.ndarray, transitions: np.ndarray, incoming: np.ndarray | int
) -> np.ndarray:
    """Accumulate best path scores in place and return the outgoing scores, normalized to max 0."""
    for step_scores in scores:
        step_scores += incoming
        incoming = (step_scores[:, None] + transitions[:, :, None]).max(axis=0)
    return incoming - incoming.max(axis=0)


def _viterbi_backtrack(
    best_scores: np.ndarray, transitions: np.ndarray, num_next_tags: int
) -> list[np.ndarray]:
    """Return a path ``[time, segment]`` for each tag below ``num_next_tags`` following the batch."""
    transitions_t = np.ascontiguousarray(transitions.T)
    paths = []

    def backtrack(scores: np.ndarray, tags: np.ndarray) -> np.ndarray:
        path = np.empty((len(scores), len(tags)), np.int8)
        for t in reversed(range(len(scores))):
            path[t] = tags = (transitions_t.take(tags, axis=0) + scores[t].T).argmax(
                axis=1
            )
        return path

    assumed_tags = np.zeros(best_scores.shape[2], np.intp)
    path = backtrack(best_scores, assumed_tags)
    for next_tag in range(num_next_tags):
        while len(
            stale := np.flatnonzero(
                (actual_tags := np.r_[path[0, 1:], next_tag]) != assumed_tags
            )
        ):
            path[:, stale], assumed_tags = (
                backtrack(best_scores.take(stale, axis=2), actual_tags[stale]),
                actual_tags,
            )
        paths.append(path.copy())
    return paths
