"""Vectorized sentence segmentation and word feature hashing for batches of texts."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrcast.llm.batches import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
)
from arrcast.llm.words import GOLDEN_GAMMA, Runs, find_runs, hash_runs

# Prefix and suffix lengths used to match inflections and compounds of a word.
AFFIX_LENGTHS = range(4, 9)

# A SIGN is a single-character word, as in scripts without spaces. A STOP ends a sentence only before whitespace.
LETTER, SIGN, PUNCTUATION, STOP, WIDE_STOP, SPACE, LINE_BREAK = range(7)
MAX_LOOKUP_CODE_POINT = 0xFFFF


def _classify_char(character: str) -> int:
    if character.isspace():
        return LINE_BREAK if character.splitlines() == [""] else SPACE
    if character in ".!?…؟।":
        return STOP
    if character in "。！？":
        return WIDE_STOP
    if unicodedata.category(character)[0] not in "LMN":
        return PUNCTUATION
    return SIGN if unicodedata.east_asian_width(character) == "W" else LETTER


# Lookup tables indexed by code point. Higher code points, mostly emoji and rare ideographs, are classified as SIGN.
CHAR_CLASS_TABLE = np.array(
    [
        *(
            _classify_char(chr(code_point))
            for code_point in range(MAX_LOOKUP_CODE_POINT)
        ),
        SIGN,
    ],
    np.uint8,
)
LOWERCASE_TABLE = np.array(
    [
        ord(chr(code_point).lower()[0])
        for code_point in range(MAX_LOOKUP_CODE_POINT + 1)
    ],
    np.uint16,
)


class Sentences:
    """Sentence segmentation of a batch of valid UTF-8 texts. Text `i` has sentences `offsets[i]` to `offsets[i + 1]`.

    A sentence ends at terminal punctuation, a line break or the end of its text, and contains at least one word.
    """

    def __init__(self, texts: pa.Array):
        code_points = np.frombuffer(
            get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        lookup_indices = np.minimum(code_points, MAX_LOOKUP_CODE_POINT)
        self._text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        self._kinds = char_classes = CHAR_CLASS_TABLE[lookup_indices]
        self._letters = np.where(
            char_classes == LETTER, LOWERCASE_TABLE[lookup_indices], code_points
        )

        sign_positions = np.flatnonzero(char_classes == SIGN)
        self._words = find_runs(
            char_classes <= SIGN,
            np.concatenate([self._text_starts, sign_positions, sign_positions + 1]),
        )

        is_terminator = (char_classes == LINE_BREAK) | (char_classes == WIDE_STOP)
        is_terminator[:-1] |= (char_classes[:-1] == STOP) & (char_classes[1:] >= SPACE)
        boundaries = np.union1d(self._text_starts, np.flatnonzero(is_terminator) + 1)
        segment_ids = np.searchsorted(boundaries, self._words.starts, "right") - 1
        first_words = find_run_starts(segment_ids)
        self._starts = boundaries[segment_ids[first_words]]
        self._stops = boundaries[segment_ids[first_words] + 1]
        self._of_word = np.repeat(
            np.arange(len(first_words)), np.diff(first_words, append=len(segment_ids))
        )
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.offsets))

    def __len__(self) -> int:
        return len(self.texts)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's start and end code point offsets in its text, excluding surrounding whitespace."""
        non_space = np.flatnonzero(self._kinds < SPACE)
        text_starts = self._text_starts[self.texts]
        start_indices = np.searchsorted(non_space, self._starts)
        end_indices = np.searchsorted(non_space, self._stops)
        return (
            non_space[start_indices] - text_starts,
            non_space[end_indices - 1] + 1 - text_starts,
        )

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sentence indices and case-insensitive 64-bit hashes for every word, bigram, prefix and suffix."""
        starts, lengths, _ = self._words
        itemsize = self._letters.itemsize
        word_hashes = hash_runs(
            self._letters.view(np.uint8),
            Runs(itemsize * starts, itemsize * lengths, self.offsets),
        )
        yield self._of_word, word_hashes.view(np.int64)
        bigram_starts = np.flatnonzero(self._of_word[:-1] == self._of_word[1:])
        yield self._of_word[bigram_starts], (
            word_hashes[bigram_starts] * GOLDEN_GAMMA + word_hashes[bigram_starts + 1]
        ).view(np.int64)
        for seed, (anchors, step) in enumerate(
            [(starts, 1), (starts + lengths - 1, -1)], 1
        ):
            word_ids = np.arange(len(starts))
            hashes = np.full(len(starts), seed << 32, np.uint64)
            for length in range(1, AFFIX_LENGTHS.stop):
                long_enough = lengths[word_ids] >= max(length, AFFIX_LENGTHS.start)
                word_ids = word_ids[long_enough]
                hashes = (
                    hashes[long_enough]
                    + self._letters[anchors[word_ids] + step * (length - 1)]
                ) * GOLDEN_GAMMA
                if length in AFFIX_LENGTHS:
                    yield self._of_word[word_ids], hashes.view(np.int64)
