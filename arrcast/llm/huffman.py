"""Canonical, length-limited Huffman coding of token IDs, vectorized across documents."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from arrcast.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

# A code must fit in the decoder's four-byte read window at any bit offset.
MAX_CODE_BITS = 25

# Checkpoint interval. Decoding can start at a document's first ID and at every multiple of this interval after it.
IDS_PER_CHECKPOINT = 128


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits` using package-merge. Unused IDs get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} ids."
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    packages = np.empty(0, np.int64)
    is_leaf_by_level = []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        is_leaf_by_level.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    num_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(is_leaf_by_level):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


def count_checkpoints(id_counts: np.ndarray) -> np.ndarray:
    """Return the number of checkpoints in each document, given its token count."""
    return (id_counts + IDS_PER_CHECKPOINT - 1) // IDS_PER_CHECKPOINT


class EncodedDocuments(NamedTuple):
    """Documents encoded as a single bitstream, each starting on a byte boundary."""

    payload: np.ndarray
    byte_offsets: np.ndarray
    checkpoint_bits: np.ndarray


class HuffmanCode:
    """A canonical Huffman code built from per-ID code lengths. Codes are ordered by length, then by ID."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self.ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self.spare_bits = self.bits - lengths[self.ids].astype(np.int64)

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each ID, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self.ids] = lengths_to_offsets(1 << self.spare_bits)[:-1].view(
            np.uint64
        ) << (64 - self.bits)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping the next `bits` bits to the first ID they encode, with its code length in the low byte."""
        entries = np.repeat(
            (self.ids << 8 | self.lengths[self.ids]).astype(np.uint32),
            1 << self.spare_bits,
        )
        return np.pad(entries, (0, 2**self.bits - len(entries)))

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedDocuments:
        """Encode the documents delimited by `offsets` in `ids`. Documents must be non-empty."""
        lengths = self.lengths.take(ids)
        lengths[offsets[1:] - 1] += (
            -np.add.reduceat(lengths, offsets[:-1], dtype=np.uint8) & 7
        )
        bit_offsets = lengths_to_offsets(lengths)
        starts = bit_offsets[:-1]

        # At least one code starts in every 32-bit word, and a code can only overflow into the next word.
        shifted_codes = self._codes.take(ids) >> (starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(shifted_codes, find_run_starts(starts >> 5))
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF

        checkpoint_counts = count_checkpoints(np.diff(offsets))
        checkpoints = np.repeat(
            offsets[:-1], checkpoint_counts
        ) + IDS_PER_CHECKPOINT * concat_ranges(0, checkpoint_counts)
        payload = words.astype(">u4").view(np.uint8)[: bit_offsets[-1] // 8]
        return EncodedDocuments(payload, bit_offsets[offsets] // 8, starts[checkpoints])

    def decode(
        self, payload: np.ndarray, checkpoint_bits: np.ndarray, id_counts: np.ndarray
    ) -> np.ndarray:
        """Decode all documents into a flat ID array, advancing from all checkpoints at once with one lookup per ID."""
        # A document's last segment can be shorter, so decoding reads past its end. The extra IDs are dropped below.
        padded = np.concatenate(
            [payload, np.zeros(4 * IDS_PER_CHECKPOINT + 4, np.uint8)]
        )
        read_windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_positions = checkpoint_bits.astype(np.int64)
        entries = np.empty((IDS_PER_CHECKPOINT, len(bit_positions)), np.uint32)
        for step_entries in entries:
            lookahead = read_windows.take(bit_positions >> 3) << (
                bit_positions & 7
            ).astype(np.uint32)
            step_entries[:] = self._table.take(lookahead >> (32 - self.bits))
            bit_positions += step_entries & 0xFF

        checkpoint_counts = count_checkpoints(id_counts)
        remaining_counts = np.repeat(
            id_counts, checkpoint_counts
        ) - IDS_PER_CHECKPOINT * concat_ranges(0, checkpoint_counts)
        return entries.T[np.arange(IDS_PER_CHECKPOINT) < remaining_counts[:, None]] >> 8
