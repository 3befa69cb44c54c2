"""Document-level statistics for distinguishing prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from arrcast.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
    slice_by_bytes,
)
from arrcast.llm.words import find_runs, hash_runs, hash_ngrams

BYTES_PER_BATCH = 2**19
SHORT_WORD, LONG_WORD = 3, 20
PHRASE_WORDS = 3

SENTENCE_END_BYTES = b".?!\"')"
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "stop": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+<=>@\\^_`{|}~[]",
    "space": string.whitespace.encode(),
}
NUM_LETTER_CLASSES = 3

STATISTIC_NAMES = (
    *(f"{class_name}_bytes" for class_name in BYTE_CLASSES),
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "words_opening_with_a_letter",
    "words_closing_with_a_letter",
    "repeated_words",
    "repeats_of_commonest_word",
    "words_like_their_neighbour",
    "repeated_phrases",
    "words_per_line",
    "repeated_lines",
    "lines_ending_a_sentence",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of `STATISTIC_NAMES` values per non-null text. Most are ratios, set to 0 if the denominator is 0."""
    batch_stats = [
        _compute_batch_statistics(*get_bytes_and_offsets(texts[rows]))
        for rows in slice_by_bytes(texts, BYTES_PER_BATCH)
    ]
    return np.concatenate([np.empty((0, len(STATISTIC_NAMES))), *batch_stats]).astype(
        np.float32
    )


def _compute_batch_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    class_lookup = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        class_lookup[list(class_bytes)] = class_id
    class_ids = class_lookup[data]
    class_counts = [
        np.bincount(ids, minlength=len(BYTE_CLASSES) + 1)[:-1]
        for ids in np.split(class_ids, offsets[1:-1])
    ]

    words = find_runs(class_ids != list(BYTE_CLASSES).index("space"), offsets)
    lines = find_runs((data != ord("\n")) & (data != ord("\r")), offsets)
    word_counts = np.diff(words.offsets)
    line_counts = np.diff(lines.offsets)
    word_hashes = hash_runs(data, words)
    text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    repeated_word_ratio, top_word_ratio = _compute_repetition_ratios(
        word_hashes, word_counts
    )

    equals_previous = np.zeros(len(word_hashes), bool)
    equals_previous[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    ngram_hashes = hash_ngrams(word_hashes, PHRASE_WORDS)
    ngram_hashes = ngram_hashes[
        text_indices[: len(ngram_hashes)] == text_indices[PHRASE_WORDS - 1 :]
    ]

    return np.column_stack(
        [
            class_counts / np.maximum(np.diff(offsets), 1)[:, None],
            np.log1p(word_counts),
            _segment_mean(words.lengths, words.offsets),
            _segment_mean(words.lengths <= SHORT_WORD, words.offsets),
            _segment_mean(words.lengths >= LONG_WORD, words.offsets),
            _segment_mean(class_ids[words.starts] < NUM_LETTER_CLASSES, words.offsets),
            _segment_mean(
                class_ids[words.starts + words.lengths - 1] < NUM_LETTER_CLASSES,
                words.offsets,
            ),
            repeated_word_ratio,
            top_word_ratio,
            _segment_mean(equals_previous, words.offsets),
            _compute_repetition_ratios(
                ngram_hashes, np.maximum(word_counts - PHRASE_WORDS + 1, 0)
            )[0],
            word_counts / np.maximum(line_counts, 1),
            _compute_repetition_ratios(hash_runs(data, lines), line_counts)[0],
            _segment_mean(
                np.isin(
                    data[lines.starts + lines.lengths - 1], list(SENTENCE_END_BYTES)
                ),
                lines.offsets,
            ),
        ]
    )


def _segment_mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets]) / np.maximum(
        np.diff(offsets), 1
    )


def _compute_repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of hashes that duplicate any earlier hash and the most frequent hash."""
    # Pack the text index into the high bits so that a single sort groups equal hashes within each text.
    keys = np.sort(
        np.repeat(np.arange(len(counts)) << 40, counts) | (hashes >> 24).view(np.int64)
    )
    run_starts = find_run_starts(keys)
    text_indices = keys[run_starts] >> 40
    max_repeats = np.zeros(len(counts), np.int64)
    repeats = np.diff(run_starts, append=len(keys)) - 1
    np.maximum.at(max_repeats, text_indices, repeats)
    return np.bincount(text_indices, repeats, len(counts)) / np.maximum(
        counts, 1
    ), max_repeats / np.maximum(counts, 1)
