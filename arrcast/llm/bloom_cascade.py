"""Exact set membership over a known universe of keys, using a Bloom filter cascade.

The first filter holds the member keys. The second holds the first filter's false positives from the
universe, the third holds the members that are false positives of the second, and so on until a filter
has no false positives. A key is a member if it passes an odd number of filters before being rejected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from math import ceil, log, log2, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.sources.scratch import materialize

# Each filter costs a pass over the remaining keys, so enforce a minimum size. Extra bits reduce false positives.
MIN_FILTER_BITS = 1024
MAX_HASH_FUNCTIONS = 32

# False positive rate of every filter after the first. 1/2 would minimize size, but needs four times as many filters.
DEEP_LEVEL_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of strings that may return false positives."""

    words: np.ndarray
    probes: int
    seed: int

    def may_contain(self, keys: Sequence[bytes]) -> np.ndarray:
        all_bits_set = np.ones(len(keys), bool)
        for word_idx, bit_mask in _iter_probe_positions(
            keys, len(self.words), self.probes, self.seed
        ):
            all_bits_set &= self.words[word_idx] & bit_mask != 0
        return all_bits_set


@dataclass(frozen=True)
class BloomCascade:
    """A membership test that is exact for members and keys in its universe. Other keys may be false positives."""

    filters: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys that are members."""
        keys = _to_bytes(keys)
        is_member = np.zeros(len(keys), bool)
        remaining_idx = np.arange(len(keys))
        for bloom_filter in self.filters:
            remaining_idx = remaining_idx[bloom_filter.may_contain(keys[remaining_idx])]
            is_member[remaining_idx] ^= True
        return is_member


def estimate_cascade_bytes(member_count: int, universe_count: int) -> int:
    """Estimate a cascade's size, which grows with the member count but only logarithmically with the universe."""
    deep_level_bits = 2 * _optimal_filter_bits(member_count, DEEP_LEVEL_ERROR_RATE)
    return (
        _optimal_filter_bits(
            member_count, _first_level_error_rate(member_count, universe_count)
        )
        + deep_level_bits
    ) // 8


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    universe_count: int,
    min_filter_bits: int = MIN_FILTER_BITS,
) -> BloomCascade:
    """Build a cascade from two DataFrames with a non-null string `key` column. Either may be empty or have duplicates.

    The universe is scanned once, and only keys that pass the first filter are shuffled. `universe_count`
    sizes that filter; a poor estimate costs space but does not affect correctness.
    """
    inserted_keys = materialize(members.select("key").distinct())
    count = inserted_keys.count()
    if not count:
        return BloomCascade(())
    filters = [
        _build_bloom_filter(
            inserted_keys,
            count,
            _first_level_error_rate(count, universe_count),
            min_filter_bits,
            seed=0,
        )
    ]
    false_positives = (
        _apply_bloom_filter(universe, filters[0])
        .distinct()
        .join(inserted_keys, "key", "anti")
    )
    while count := (false_positives := materialize(false_positives)).count():
        filters.append(
            _build_bloom_filter(
                false_positives,
                count,
                DEEP_LEVEL_ERROR_RATE,
                min_filter_bits,
                seed=len(filters),
            )
        )
        inserted_keys, false_positives = false_positives, _apply_bloom_filter(
            inserted_keys, filters[-1]
        )
    return BloomCascade(tuple(filters))


def _first_level_error_rate(member_count: int, universe_count: int) -> float:
    """Return an error rate at which the first filter yields somewhat fewer false positives than there are members."""
    return min(
        max(member_count, 1) / (sqrt(2) * max(universe_count, 1)), DEEP_LEVEL_ERROR_RATE
    )


def _optimal_filter_bits(count: int, error_rate: float) -> int:
    return ceil(count * -log2(error_rate) / log(2))


def _build_bloom_filter(
    keys: DataFrame, count: int, error_rate: float, min_bits: int, seed: int
) -> BloomFilter:
    """Build a partial filter per partition, then merge them with a bitwise OR of each 64-bit word."""
    n_words = ceil(max(_optimal_filter_bits(count, error_rate), min_bits) / 64)
    n_probes = min(max(round(64 * n_words / count * log(2)), 1), MAX_HASH_FUNCTIONS)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_words, np.int64)
        for batch in batches:
            for word_idx, bit_mask in _iter_probe_positions(
                _to_bytes(batch["key"]), n_words, n_probes, seed
            ):
                np.bitwise_or.at(words, word_idx, bit_mask)
        yield pa.record_batch(
            {"word": np.flatnonzero(words), "bits": words[words != 0]}
        )

    partial_filters = keys.mapInArrow(set_bits, "word long, bits long")
    merged = (
        partial_filters.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilter(words, n_probes, seed)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_keys = batch["key"].unique()
            yield pa.record_batch(
                {
                    "key": distinct_keys.filter(
                        bloom_filter.may_contain(_to_bytes(distinct_keys))
                    )
                }
            )

    return keys.select("key").mapInArrow(filter_batches, "key string")


def _to_bytes(keys: pa.Array) -> np.ndarray:
    return keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _iter_probe_positions(
    keys: Sequence[bytes], n_words: int, n_probes: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each probe, yield every key's word index and bit mask in a filter of `n_words` 64-bit words."""
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, keys, repeat(seed))), np.uint64
    )
    for probe in range(n_probes):
        position = ((digests[::2] + np.uint64(probe) * digests[1::2]) >> 8).view(
            np.int64
        ) % (64 * n_words)
        yield position >> 6, 1 << (position & 63)
