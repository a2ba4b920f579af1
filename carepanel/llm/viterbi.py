"""Viterbi decoding of word sequences with a fixed penalty for each label transition."""

from collections.abc import Iterable

import numpy as np

_CHUNK_WORDS = 64


def _compute_score_deficits(
    scores: np.ndarray,
    sequence_starts: np.ndarray,
    penalty: int,
    initial_deficits: np.ndarray,
) -> np.ndarray:
    """Return the best path score per label and word, relative to the top label and clipped at ``-penalty``.

    Chunks of words are processed together as a vectorised batch. A chunk is recomputed whenever the
    previous chunk's final deficits differ from its assumed input. Deficits stop depending on earlier
    state within a few words, so this usually converges in two passes.
    ``initial_deficits`` holds the deficits of the word preceding this batch.
    """
    n_words, n_labels = scores.shape
    n_chunks = n_words // _CHUNK_WORDS + 1
    padded = np.zeros((n_chunks * _CHUNK_WORDS, n_labels), np.int32)
    carry_mask = np.ones(n_chunks * _CHUNK_WORDS, np.int32)
    padded[:n_words], carry_mask[sequence_starts] = scores, 0
    padded = padded.reshape(n_chunks, _CHUNK_WORDS, n_labels)
    carry_mask = carry_mask.reshape(n_chunks, _CHUNK_WORDS)

    deficits = np.zeros((n_labels, n_chunks, _CHUNK_WORDS), np.int32)
    chunk_inputs = np.zeros((n_labels, n_chunks), np.int32)
    stale, chunk_inputs[:, 0] = np.arange(n_chunks), initial_deficits
    while len(stale):
        steps = np.ascontiguousarray(padded[stale].transpose(1, 2, 0))
        deficit = chunk_inputs[:, stale]
        for step, step_mask in zip(steps, carry_mask[stale].T):
            step += deficit * step_mask
            deficit = np.maximum(step - step.max(axis=0), -penalty, out=step)
        deficits[:, stale] = steps.transpose(1, 2, 0)
        stale = stale[stale + 1 < n_chunks]
        stale = (
            stale[(deficits[:, stale, -1] != chunk_inputs[:, stale + 1]).any(axis=0)]
            + 1
        )
        chunk_inputs[:, stale] = deficits[:, stale - 1, -1]
    return deficits.reshape(n_labels, -1)[:, :n_words]


def _compute_backpointers(
    score_batches: Iterable[np.ndarray], offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's best final label and a backpointer to the last word before that label's span.

    When backtracking, a path keeps its label until the label's deficit reaches the full penalty. The
    only state carried between batches is one deficit and one backpointer per label.
    """
    labels = np.zeros(offsets[-1], np.int32)
    backpointers = np.zeros(offsets[-1], np.int32)
    start = 0
    prev_deficits = np.int32(0)
    prev_switch_points = np.int32(-1)
    for scores in score_batches:
        word_indices = np.arange(start, start + len(scores), dtype=np.int32)
        deficits = _compute_score_deficits(
            scores,
            offsets[(offsets >= start) & (offsets <= word_indices[-1])] - start,
            penalty,
            prev_deficits,
        )
        switch_points = np.maximum.accumulate(
            np.where(deficits == -penalty, word_indices, prev_switch_points), axis=1
        )
        labels[word_indices] = deficits.argmax(axis=0)
        backpointers[word_indices] = switch_points[
            labels[word_indices], word_indices - start
        ]
        start = start + len(scores)
        prev_deficits = deficits[:, -1].copy()
        prev_switch_points = switch_points[:, -1:].copy()
    return labels, backpointers


def decode_best_spans(
    score_batches: Iterable[np.ndarray], offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and label of each span on the best paths, sorted by start index.

    ``score_batches`` yields consecutive arrays with one row of integer scores per word, and ``offsets``
    marks the sequence boundaries. Only one batch is held in memory at a time. Ties go to the smaller label.
    """
    labels, backpointers = _compute_backpointers(score_batches, offsets, penalty)
    has_words = np.diff(offsets) > 0
    sequence_starts = offsets[:-1][has_words]
    ends = offsets[1:][has_words] - 1
    spans = [np.zeros((2, 0), np.int64)]
    while len(ends):
        starts = np.maximum(backpointers[ends] + 1, sequence_starts)
        spans.append(np.stack([starts, labels[ends]]))
        sequence_starts, ends = (
            sequence_starts[starts > sequence_starts],
            starts[starts > sequence_starts] - 1,
        )
    span_starts, labels = np.hstack(spans)
    order = np.argsort(span_starts)
    return span_starts[order], labels[order]
