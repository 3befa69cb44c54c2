"""Find word pairs at edit distance 1 by comparing dense tiles of their code points."""

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrcast.llm.batches import get_bytes_and_offsets, find_run_starts

# Maximum words per tile side. Tiles shrink as needed to stay within the limit on cells compared at once.
WORDS_PER_TILE = 96
CELLS_PER_TILE = 2**22


def find_single_edit_pairs(
    candidates: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of `word` pairs within a `block` that are at edit distance 1, each pair once.

    A block contains distinct words of `longer` or `longer` - 1 code points, and only emits pairs whose
    first mismatch position is in [`low`, `high`). Rows must be sorted by longer, low and block.
    """
    max_length, low, high, block = (
        candidates[name].to_numpy() for name in ("longer", "low", "high", "block")
    )
    block_starts = np.unique(
        np.concatenate([find_run_starts(key) for key in (max_length, low, block)])
    )
    block_sizes = np.diff(block_starts, append=len(block))
    block_ids = np.repeat(np.arange(len(block_starts)), block_sizes)
    non_singleton_rows = np.flatnonzero(block_sizes[block_ids] > 1)
    for start, end in pairwise(
        [*find_run_starts(max_length[non_singleton_rows]), len(non_singleton_rows)]
    ):
        rows = non_singleton_rows[start:end]
        words = candidates["word"].take(rows).combine_chunks()
        for left, right, position in _compare_words(
            words, int(max_length[rows[0]]), block_ids[rows]
        ):
            left, right = rows[left], rows[right]
            is_valid = (
                (left < right)
                & (block_ids[left] == block_ids[right])
                & (low[left] <= position)
                & (position < high[left])
            )
            yield left[is_valid], right[is_valid]


def _compare_words(
    words: pa.Array, max_length: int, block_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield pairs whose common prefix and suffix cover at least `max_length` - 1 positions, with their first mismatch.

    Small blocks share a tile, and only the tiles along the diagonal that overlap a block are compared.
    """
    lengths = pc.utf8_length(words).to_numpy()
    forward, backward = (
        _to_padded_matrix(strings, lengths, max_length)
        for strings in (words, pc.utf8_reverse(words))
    )
    tile_size = max(min(WORDS_PER_TILE, isqrt(CELLS_PER_TILE // max_length)), 1)
    for row_start in range(0, len(words), tile_size):
        rows = slice(row_start, row_start + tile_size)
        block_end = np.searchsorted(block_ids, block_ids[rows][-1], "right")
        for column_start in range(row_start, block_end, tile_size):
            columns = slice(column_start, min(column_start + tile_size, block_end))
            prefix, suffix = (
                _common_prefix_lengths(matrix[:, rows], matrix[:, columns])
                for matrix in (forward, backward)
            )
            row, column = np.nonzero(prefix + suffix >= max_length - 1)
            has_max_length = (
                np.maximum(lengths[row_start + row], lengths[column_start + column])
                == max_length
            )
            row = row[has_max_length]
            column = column[has_max_length]
            yield row_start + row, column_start + column, prefix[row, column]


def _to_padded_matrix(words: pa.Array, lengths: np.ndarray, width: int) -> np.ndarray:
    """Encode words as a (position, word) matrix. Code points are incremented by one to reserve zero for padding."""
    code_points = (
        np.frombuffer(
            get_bytes_and_offsets(words)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        + 1
    )
    matrix = np.zeros(
        (len(words), width), np.min_scalar_type(code_points.max(initial=0))
    )
    matrix[np.arange(width) < lengths[:, None]] = code_points
    return np.ascontiguousarray(matrix.T)


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for every pair of words from two padded matrices."""
    width = len(left)
    remaining = np.arange(width, 0, -1).astype(np.min_scalar_type(2 * width))
    mismatches = left[:, :, None] != right[:, None, :]
    return width - (mismatches.view(np.uint8) * remaining[:, None, None]).max(axis=0)
