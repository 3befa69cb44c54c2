"""Find benchmark items in texts using SimHash over sliding windows of the same length as the items."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from arrcast.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_starts,
    slice_by_size,
    slice_by_bytes,
)
from arrcast.llm.hamming_index import HammingIndex
from arrcast.llm.words import find_runs, hash_runs, hash_ngrams

TEXT_BYTES_PER_BATCH = 2**21
WORDS_PER_BATCH = 2**17

# Small enough for the vote prefix sums to stay in the CPU cache while every item length is searched.
WINDOWS_PER_BATCH = 2**15

# Similarities are rounded to this many decimal places, so that a full match scores exactly 1.
COUNTER_BITS = 9

# The Latin-1, general and CJK blocks of spaces and punctuation. All other non-ASCII characters are word characters.
UNICODE_PUNCTUATION = "\u0080-\u00bf\u2000-\u206f\u3000-\u303f"

# Thai, Lao, Burmese, Khmer, kana and ideographs are written without spaces, so each character counts as a word.
UNSPACED_SCRIPTS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
STANDALONE_CHAR_PATTERN = re.compile(f"[{UNICODE_PUNCTUATION}{UNSPACED_SCRIPTS}]")


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a text window to a benchmark item.

    The window's fingerprint must be within Hamming distance `radius` of the item's, and their shared shingles
    must cover at least `min_similarity` of the item's weight. Fingerprints are computed over single words, so
    changing one word in thirty flips about five bits. Items shorter than `min_words` are ignored.

    Search time grows with the number of distinct item lengths. For benchmarks with hundreds of them,
    `skip_unrelated` skips texts that share no shingle with the benchmark, without affecting the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    min_words: int = 1
    skip_unrelated: bool = False


class ItemLengthGroup(NamedTuple):
    """Items of length `words`, each with a row of shingle ids and their prior occurrence counts within the item."""

    words: int
    shingle_words: int
    items: np.ndarray
    fingerprints: HammingIndex
    shingles: np.ndarray
    earlier_repeats: np.ndarray


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word, ignoring case and punctuation, and return the hashes with each text's offset into them."""

    def replace_standalone_char(match: re.Match) -> str:
        return (
            " " if re.match(f"[{UNICODE_PUNCTUATION}]", match[0]) else f" {match[0]} "
        )

    def normalize_text(text: str) -> str:
        casefolded = unicodedata.normalize("NFKC", text).casefold()
        return (
            casefolded
            if casefolded.isascii()
            else STANDALONE_CHAR_PATTERN.sub(replace_standalone_char, casefolded)
        )

    data, offsets = get_bytes_and_offsets(
        pa.array(list(map(normalize_text, texts.to_pylist())), pa.large_string())
    )
    words = find_runs(
        (data >= 128) | (data - ord("a") < 26) | (data - ord("0") < 10), offsets
    )
    return hash_runs(data, words), words.offsets


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text counts from `hash_words` output. A text below shingle size is one shingle."""
    sizes = np.minimum(np.diff(offsets), shingle_words)
    counts = np.diff(offsets) - sizes + (sizes > 0)
    starts = concat_ranges(offsets[:-1], counts)
    sizes = np.repeat(sizes, counts)
    shingles = np.empty(len(starts), np.uint64)
    for size in np.unique(sizes):
        shingles[sizes == size] = hash_ngrams(hashes, size)[starts[sizes == size]]
    return shingles, counts


class BitVotePrefixSums:
    """Prefix sums of SimHash votes (+1 if set, -1 if unset) for each of the 64 bits of the word hashes.

    The counters are bit-sliced, with one array per binary digit, so a single operation updates all 64. They
    wrap on overflow, but are wide enough to give the sign of a difference over `max_words` words.
    """

    def __init__(self, hashes: np.ndarray, max_words: int):
        self.digits = []
        carries = np.full(len(hashes), ~np.uint64(0))
        for _ in range(max_words.bit_length() + 1):
            digit = np.zeros(len(hashes) + 1, np.uint64)
            np.bitwise_xor.accumulate(carries, out=digit[1:])
            # Incrementing carries where the digit was 1, and decrementing borrows where it was 0.
            carries &= ~(digit[:-1] ^ hashes)
            self.digits.append(digit)

    def fingerprints(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice, max_words: int
    ) -> np.ndarray:
        """Return the SimHash of windows of up to `max_words` words: the sign bits of votes[start] - votes[stop]."""
        *lower_digits, sign_digit = self.digits[: max_words.bit_length() + 1]
        borrows, diff_bits, borrow_flips = np.zeros(
            (3, len(sign_digit[starts])), np.uint64
        )
        for digit in lower_digits:
            np.bitwise_xor(digit[stops], digit[starts], out=diff_bits)
            np.bitwise_xor(digit[stops], borrows, out=borrow_flips)
            borrow_flips &= diff_bits
            borrows ^= borrow_flips
        borrows ^= sign_digit[starts]
        borrows ^= sign_digit[stops]
        return borrows


class BenchmarkIndex:
    """Fingerprints and weighted shingles of benchmark items. A shingle shared by `k` items has weight `1 / k`.

    When indexing only part of a benchmark, `external_counts` gives the number of `other_items` with each `shingle`.
    """

    def __init__(
        self,
        item_ids: pa.Array,
        texts: pa.Array,
        settings: MatchSettings,
        external_counts: pa.Table | None = None,
    ):
        self.item_ids, self.settings = item_ids, settings
        hashes, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        shingles, counts = hash_shingles(hashes, offsets, settings.shingle_words)

        self.shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        item_shingle_keys = np.repeat(np.arange(len(texts)), counts) << 32 | shingle_ids
        unique_keys, key_counts = np.unique(item_shingle_keys, return_counts=True)
        prior_occurrences = np.empty(len(item_shingle_keys), np.int64)
        prior_occurrences[np.argsort(item_shingle_keys, kind="stable")] = concat_ranges(
            0, key_counts
        )
        items_per_shingle = np.bincount(unique_keys & 0xFFFFFFFF)
        if external_counts is not None:
            shared_ids = np.searchsorted(
                self.shingles, external_counts["shingle"].to_numpy().view(np.uint64)
            )
            items_per_shingle[shared_ids] += external_counts["other_items"].to_numpy()
        self.weights = 1 / items_per_shingle

        self.screen_shift = 64 - max(len(self.shingles).bit_length() + 3, 18)
        self.screen = np.zeros(2 ** (64 - self.screen_shift), bool)
        self.screen[self.shingles >> self.screen_shift] = True

        self.by_length = []
        self.longest = int(lengths.max(initial=0))
        shingle_offsets = lengths_to_offsets(counts)
        fingerprints = BitVotePrefixSums(hashes, self.longest).fingerprints(
            offsets[:-1], offsets[1:], self.longest
        )
        for n_words in np.unique(
            lengths[lengths >= max(settings.min_words, 1)]
        ).tolist():
            items = np.flatnonzero(lengths == n_words)
            shingle_size = min(n_words, settings.shingle_words)
            positions = concat_ranges(shingle_offsets[items], counts[items]).reshape(
                len(items), -1
            )
            index = HammingIndex(fingerprints[items], settings.radius)
            self.by_length.append(
                ItemLengthGroup(
                    n_words,
                    shingle_size,
                    items,
                    index,
                    shingle_ids[positions],
                    prior_occurrences[positions],
                )
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's best window per matched item, as item_id, similarity, first_word and n_words."""
        results = [
            self._matches(texts[chunk])
            for chunk in slice_by_bytes(texts, TEXT_BYTES_PER_BATCH)
        ]
        return pa.concat_arrays(results or [self._matches(texts)])

    def _matches(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = (
            self._related(*hash_words(texts))
            if self.settings.skip_unrelated
            else hash_words(texts)
        )
        ids_by_size = self._shingle_numbers(hashes)
        hit_prefix_sums = {
            size: lengths_to_offsets(shingle_ids >= 0)
            for size, shingle_ids in ids_by_size.items()
        }

        matched_windows = [np.empty((5, 0))]
        for group, candidates in self._candidates(hashes, offsets):
            # A window without any of the benchmark's shingles has similarity 0.
            cumulative_hits = hit_prefix_sums[group.shingle_words]
            if not (
                has_hits := cumulative_hits[candidates[3]]
                > cumulative_hits[candidates[2]]
            ).any():
                continue
            candidates = candidates[:, has_hits]
            for chunk in slice_by_size(
                np.full(candidates.shape[1], group.words), WORDS_PER_BATCH
            ):
                text_idx, member_idx, start, stop = candidates[:, chunk]
                similarity = self._similarities(
                    group, ids_by_size[group.shingle_words], member_idx, start, stop
                )
                windows = np.array(
                    [
                        text_idx,
                        group.items[member_idx],
                        similarity,
                        start - offsets[text_idx],
                        stop - start,
                    ]
                )
                matched_windows.append(
                    _select_best_windows(
                        windows[:, similarity >= self.settings.min_similarity]
                    )
                )

        best_windows = _select_best_windows(np.concatenate(matched_windows, axis=1))
        text_idx, item_idx, _, first_word, n_words = best_windows.astype(np.int64)
        entries = pa.StructArray.from_arrays(
            [self.item_ids.take(item_idx), best_windows[2], first_word, n_words],
            ["item_id", "similarity", "first_word", "n_words"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
        )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[ItemLengthGroup, np.ndarray]]:
        """Yield windows whose fingerprint is near an item's, as rows of text index, index in group, start and stop.

        A window of each item length starts at every word. A text shorter than that length is a single window.
        """
        votes = BitVotePrefixSums(hashes, self.longest)
        lengths = np.diff(offsets)
        for group in self.by_length:
            short_text_idx = np.flatnonzero(lengths < group.words)
            fingerprints = votes.fingerprints(
                offsets[short_text_idx], offsets[short_text_idx + 1], group.words
            )
            window_idx, member_idx = group.fingerprints.search(fingerprints)
            text_idx = short_text_idx[window_idx]
            yield group, np.array(
                [text_idx, member_idx, offsets[text_idx], offsets[text_idx + 1]]
            )

        for batch_start, group in product(
            range(0, len(hashes), WINDOWS_PER_BATCH), self.by_length
        ):
            batch_stop = max(
                min(batch_start + WINDOWS_PER_BATCH, len(hashes) - group.words + 1),
                batch_start,
            )
            fingerprints = votes.fingerprints(
                slice(batch_start, batch_stop),
                slice(batch_start + group.words, batch_stop + group.words),
                group.words,
            )
            window_idx, member_idx = group.fingerprints.search(fingerprints)
            starts = batch_start + window_idx
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            stops = starts + group.words
            yield group, np.array([text_idx, member_idx, starts, stops])[
                :, stops <= offsets[text_idx + 1]
            ]

    def _related(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop the words of texts in which no benchmark shingle starts, keeping those texts as empty entries."""
        has_hits = np.zeros(len(offsets) - 1, bool)
        for shingle_ids in self._shingle_numbers(hashes).values():
            has_hits |= np.diff(lengths_to_offsets(shingle_ids >= 0)[offsets]) > 0
        return hashes[np.repeat(has_hits, np.diff(offsets))], lengths_to_offsets(
            has_hits * np.diff(offsets)
        )

    def _shingle_numbers(self, hashes: np.ndarray) -> dict[int, np.ndarray]:
        """For each shingle size, return the id of the benchmark shingle starting at each word, or -1 if none does."""
        ids_by_size = {}
        for size in {group.shingle_words for group in self.by_length}:
            shingles, ids_by_size[size] = hash_ngrams(hashes, size), np.full(
                len(hashes), -1
            )
            candidate_idx = np.flatnonzero(
                self.screen[(shingles >> self.screen_shift).view(np.int64)]
            )
            ids_by_size[size][candidate_idx] = _find_sorted_indices(
                self.shingles, shingles[candidate_idx]
            )
        return ids_by_size

    def _similarities(
        self,
        group: ItemLengthGroup,
        shingle_ids: np.ndarray,
        member_idx: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return the weighted fraction of each item covered by its window's shingles, using multiset intersection."""
        counts = np.maximum(stops - starts - group.shingle_words + 1, 0)
        window_idx = np.arange(len(member_idx))
        window_shingles = shingle_ids[concat_ranges(starts, counts)]
        window_keys = np.sort(
            (np.repeat(window_idx, counts) << 32 | window_shingles)[
                window_shingles >= 0
            ]
        )
        item_keys = window_idx[:, None] << 32 | group.shingles[member_idx]
        occurrences = np.searchsorted(
            window_keys, item_keys, "right"
        ) - np.searchsorted(window_keys, item_keys)
        weights = self.weights[group.shingles[member_idx]]
        matched_weights = weights * (occurrences > group.earlier_repeats[member_idx])
        return (
            _sum_covered_word_weights(matched_weights, group.shingle_words)
            / _sum_covered_word_weights(weights, group.shingle_words)
        ).round(COUNTER_BITS)


def _sum_covered_word_weights(weights: np.ndarray, shingle_words: int) -> np.ndarray:
    """For each row of shingle weights, sum over the words the maximum weight of any shingle containing the word.

    Summing shingle weights directly would penalize a single changed word once for every shingle that contains it.
    """
    padded = np.pad(weights, [(0, 0), (shingle_words - 1,) * 2])
    return sliding_window_view(padded, shingle_words, axis=1).max(axis=2).sum(axis=1)


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def _select_best_windows(windows: np.ndarray) -> np.ndarray:
    """Keep the most similar, then earliest, column (text, item, similarity, first_word, n_words) per text and item."""
    windows = windows[:, np.lexsort((windows[3], -windows[2], windows[1], windows[0]))]
    return windows[
        :, np.union1d(find_run_starts(windows[0]), find_run_starts(windows[1]))
    ]
