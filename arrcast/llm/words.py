"""Vectorized word tokenization and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np

from arrcast.llm.batches import lengths_to_offsets, concat_ranges

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Runs(NamedTuple):
    """Contiguous byte spans, such as words or lines. Text `i` contains runs `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def find_runs(mask: np.ndarray, text_offsets: np.ndarray) -> Runs:
    """Find the maximal runs of bytes where `mask` is true, splitting at text boundaries."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=is_continuation[1:-1])
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(mask > is_continuation[:-1])
    inclusive_ends = np.flatnonzero(mask > is_continuation[1:])
    return Runs(
        starts, inclusive_ends - starts + 1, np.searchsorted(starts, text_offsets)
    )


def hash_runs(data: np.ndarray, runs: Runs) -> np.ndarray:
    """Compute a 64-bit hash of each run, processing its bytes in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    chunk_counts = (runs.lengths + 7) // 8
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunks = uint64_view[np.repeat(runs.starts, chunk_counts) + 8 * chunk_indices]
    chunks[chunk_offsets[1:] - 1] <<= (8 * (-runs.lengths & 7)).view(np.uint64)
    return np.add.reduceat(
        _mix64(chunks + (chunk_indices + 1).view(np.uint64) * GOLDEN_GAMMA),
        chunk_offsets[:-1],
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of `ngram_size` hashes. Results are indexed by window start."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return ngram_hashes


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
