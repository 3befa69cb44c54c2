"""Hamming radius search over 64-bit fingerprints using multi-index hashing."""

import numpy as np

NUM_BLOCKS = 4
BLOCK_VALUES = np.arange(2**16, dtype=np.uint16)
PAIRS_PER_BATCH = 2**20


class HammingIndex:
    """An index of fingerprints keyed by each of their four 16-bit blocks.

    Each block has a lookup table mapping its value to the minimum distance to any fingerprint in that
    block. The sum of a query's four entries is a lower bound on its distance to every fingerprint. Exact
    distances are computed only if that bound is within the radius, which requires at least one block to
    be within a quarter of the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        if not 0 <= radius <= 64:
            raise ValueError("The radius must be from 0 to 64 bits.")
        self.fingerprints = fingerprints
        self.radius = radius
        self._tables = np.full(
            (NUM_BLOCKS, len(BLOCK_VALUES)), 64 // NUM_BLOCKS, np.uint8
        )
        for table, values in zip(self._tables, _split_into_blocks(fingerprints)):
            for value in np.unique(values):
                np.minimum(table, np.bitwise_count(BLOCK_VALUES ^ value), out=table)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all (query, fingerprint) pairs within the radius, sorted and without duplicates."""
        lower_bounds = np.zeros(len(queries), np.uint8)
        for table, values in zip(self._tables, _split_into_blocks(queries)):
            lower_bounds += table.take(values, mode="wrap")
        candidates = np.flatnonzero(lower_bounds <= self.radius)
        num_fingerprints = max(len(self.fingerprints), 1)
        pair_keys = []
        batch_size = max(PAIRS_PER_BATCH // num_fingerprints, 1)
        for batch in (
            candidates[offset : offset + batch_size]
            for offset in range(0, len(candidates) + 1, batch_size)
        ):
            within_radius = (
                np.bitwise_count(self.fingerprints[:, None] ^ queries.take(batch))
                <= self.radius
            )
            fingerprint_idx, batch_idx = np.divmod(
                np.flatnonzero(within_radius), max(len(batch), 1)
            )
            pair_keys.append(batch[batch_idx] * num_fingerprints + fingerprint_idx)
        return np.divmod(np.sort(np.concatenate(pair_keys)), num_fingerprints)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T
