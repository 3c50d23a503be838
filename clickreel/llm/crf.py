"""Batched forward-backward inference for a linear-chain conditional random field."""

from __future__ import annotations

import numpy as np

from clickreel.llm.batches import concat_ranges

_CONVERGENCE_TOLERANCE = 1e-6


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals at each position and the expected count of each transition.

    ``potentials`` has one row of positive label weights per position, with chains concatenated, and
    ``transitions[a, b]`` is the log weight of label ``b`` following ``a``. The rows are regrouped
    by time step, longest chain first, so that one matrix product advances all chains.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = _count_active_chains(lengths)
    step_starts = _compute_start_offsets(active_counts)
    chain_starts = _compute_start_offsets(lengths)[longest_first]
    step_order = chain_starts[concat_ranges(0, active_counts)] + np.repeat(
        np.arange(len(active_counts)), active_counts
    )
    step_slices = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for prev_start, start, count in zip(
            step_starts, step_starts[1:], active_counts[1:]
        )
    ]
    emissions = potentials.take(step_order, axis=0)
    transition_weights = np.exp(transitions - transitions.max()).astype(emissions.dtype)
    ones = np.ones((len(transition_weights), 1), emissions.dtype)

    forward = emissions / (emissions @ ones)
    for prev, curr in step_slices:
        predicted = forward[prev] @ transition_weights
        emissions[curr] /= (predicted * emissions[curr]) @ ones
        forward[curr] = predicted * emissions[curr]

    backward = np.ones_like(emissions)
    pair_sums = np.zeros(transition_weights.shape)
    for prev, curr in reversed(step_slices):
        weighted_backward = emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ transition_weights.T
        pair_sums += forward[prev].T @ weighted_backward

    marginals = np.empty_like(emissions)
    marginals[step_order] = forward * backward
    return marginals, pair_sums * transition_weights


def compute_chunk_lengths(lengths: np.ndarray, chunk_size: int) -> np.ndarray:
    """Split each chain into chunks of at most ``chunk_size`` and return their lengths in order."""
    chunk_counts = -(-lengths // chunk_size)
    return np.minimum(
        np.repeat(lengths, chunk_counts) - chunk_size * concat_ranges(0, chunk_counts),
        chunk_size,
    )


def compute_chunked_marginals(
    potentials: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    chunk_size: int,
) -> np.ndarray:
    """Compute ``forward_backward`` marginals without one step per position of a very long chain.

    Chains are split into chunks of at most ``chunk_size`` that are processed as a batch. Messages
    that cross a boundary are multiplied into the adjacent potentials, so marginals are unchanged.
    """
    chunk_lengths = compute_chunk_lengths(lengths, chunk_size)
    stops = np.cumsum(chunk_lengths)
    starts = stops - chunk_lengths
    has_next = ~np.isin(stops, np.cumsum(lengths))
    has_prev = ~np.isin(starts, _compute_start_offsets(lengths))
    transition_weights = np.exp(transitions - transitions.max()).astype(
        potentials.dtype
    )
    adjusted = potentials.copy()
    adjusted[starts] *= _compute_incoming_messages(
        potentials, chunk_lengths, has_next, transition_weights
    )
    adjusted[stops - 1] *= _compute_incoming_messages(
        potentials[::-1], chunk_lengths[::-1], has_prev[::-1], transition_weights.T
    )[::-1]
    return forward_backward(adjusted, chunk_lengths, transitions)[0]


def _compute_start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _compute_incoming_messages(
    potentials: np.ndarray,
    chunk_lengths: np.ndarray,
    has_next: np.ndarray,
    transition_weights: np.ndarray,
) -> np.ndarray:
    """Compute the forward message into each chunk from all earlier chunks of its chain.

    A chunk is recomputed whenever its incoming message changes. That message's influence decays
    quickly, so convergence usually takes two iterations, and at most one per chunk.
    """
    incoming = np.ones((len(chunk_lengths), len(transition_weights)), potentials.dtype)
    starts = _compute_start_offsets(chunk_lengths)
    stale = np.flatnonzero(has_next)
    while len(stale):
        stale = stale[np.argsort(-chunk_lengths[stale], kind="stable")]
        messages, offsets = incoming[stale], starts[stale]
        for step, count in enumerate(_count_active_chains(chunk_lengths[stale])):
            predicted = (
                messages[:count] * potentials[offsets[:count] + step]
            ) @ transition_weights
            messages[:count] = predicted / predicted.sum(axis=1, keepdims=True)
        changed = (
            np.abs(messages / incoming[stale + 1] - 1).max(axis=1)
            > _CONVERGENCE_TOLERANCE
        )
        incoming[stale + 1] = messages
        stale = stale[changed & has_next[stale + 1]] + 1
    return incoming


def _count_active_chains(lengths: np.ndarray) -> np.ndarray:
    """Count the chains that have not yet ended at each time step."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
