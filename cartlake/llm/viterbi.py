"""Batched Viterbi decoding with a fixed penalty for each label change."""

import numpy as np

from cartlake.llm.arrays import sizes_to_offsets, expand_groups


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize each sequence's total score minus `penalty` per switch.

    `scores` has one row per label and one column per item, with the sequences concatenated.
    Ties are broken by keeping the current label, then by the lowest label index.

    All sequences are decoded together. Items are packed in time-major order, longest sequence
    first, so that each step operates on one contiguous block.
    """
    sequence_ids, positions = expand_groups(lengths)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    offsets = sizes_to_offsets(np.bincount(positions))
    packed_idx = offsets[positions] + length_ranks[sequence_ids]
    trellis = np.empty_like(scores)
    trellis[:, packed_idx] = scores
    blocks = list(
        zip(offsets[:-2].tolist(), offsets[1:-1].tolist(), offsets[2:].tolist())
    )

    for prev_start, start, end in blocks:
        prev_scores = trellis[:, prev_start : prev_start + end - start]
        prev_scores -= prev_scores.max(axis=0)
        trellis[:, start:end] += np.maximum(prev_scores, -penalty)

    labels = trellis.argmax(axis=0)
    keep_label = trellis >= -penalty
    item_idx = np.arange(len(packed_idx))
    for prev_start, start, end in reversed(blocks):
        prev_block = slice(prev_start, prev_start + end - start)
        next_labels = labels[start:end]
        np.copyto(
            labels[prev_block],
            next_labels,
            where=keep_label[next_labels, item_idx[prev_block]],
        )
    return labels[packed_idx]
