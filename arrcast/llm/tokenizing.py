"""Tokenize text into token ids with the `tokenizers` library."""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, models, pre_tokenizers

from arrcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_by_size,
    slice_by_bytes,
)
from arrcast.llm.columns import text_or_empty

# Larger tasks get a higher word cache hit rate, so fewer words need to be tokenized.
MIN_TASK_INPUT_BYTES = 96 * 2**20
MAX_CACHE_BYTES = 8 * 2**20

TEXT_BATCH_BYTES = 8 * 2**20
STEP_BYTES = 2**18
WORDS_PER_CALL = 64

# Latin, Greek or Cyrillic letters with an optional leading space. Byte-level pre-tokenizers never split these.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = np.array(
    [
        256 + UNPRINTABLE.index(byte) if byte in UNPRINTABLE else byte
        for byte in range(256)
    ],
    "<u2",
)
SEPARATOR = 0

# UTF-8 lead byte of the accented Latin-1 letters, shared with the multiplication (C3 97) and division (C3 B7) signs.
LATIN_1_LEAD = 0xC3

TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.binary(), "counts": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer definition and its end-of-document token id."""

    definition: str
    end_id: int
    size: int
    splits_at_words: bool

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a local `tokenizers` JSON file. Its truncation and padding settings are ignored."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        return cls(
            definition,
            end_id,
            max(end_id, *tokenizer.get_vocab().values()) + 1,
            _supports_word_splitting(tokenizer),
        )

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize (doc_id, text) rows into doc_id and `ids`, the token ids packed as `vocabulary.id_type` bytes.

    Each text is encoded in full without adding special tokens, then the end id is appended. Null text is
    treated as empty, and malformed UTF-8 becomes the replacement character. Each task also emits one
    summary row with null `ids`, whose `counts` holds the frequency of each token id in that task.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has a single core, so the library's thread pool would only add time and memory overhead.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(vocabulary)
        counts = np.zeros(vocabulary.size, np.int64)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for row_slice in slice_by_bytes(batch["text"], TEXT_BATCH_BYTES):
                for ids in encoder.encode(batch["text"][row_slice]):
                    counts += np.bincount(
                        get_bytes_and_offsets(ids)[0].view(vocabulary.id_type),
                        minlength=len(counts),
                    )
                    yield pa.record_batch(
                        [
                            doc_ids[: len(ids)],
                            ids,
                            pa.nulls(len(ids), TOKENIZED_SCHEMA[2].type),
                        ],
                        TOKENIZED_SCHEMA,
                    )
                    doc_ids = doc_ids[len(ids) :]
                pa.default_memory_pool().release_unused()
        yield pa.RecordBatch.from_pylist([{"counts": counts}], TOKENIZED_SCHEMA)

    columns = F.col("doc_id").cast("long"), F.make_valid_utf8(
        text_or_empty("text")
    ).alias("text")
    return (
        coalesce_small_partitions(docs)
        .select(*columns)
        .mapInArrow(tokenize_partition, from_arrow_schema(TOKENIZED_SCHEMA))
    )


def coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions without a shuffle, since every task must load the tokenizer and warm its word cache."""
    input_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    num_partitions = max(
        input_bytes // MIN_TASK_INPUT_BYTES,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return docs.coalesce(min(num_partitions, 2**31 - 1))


class TextEncoder:
    """Encodes texts to the same token ids that `tokenizers` produces for each full text.

    If the tokenizer supports it, texts are split at its own pre-token boundaries and deduplicated, so
    each distinct pre-token is encoded only once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Plain words can skip added-token matching and the pre-tokenizer regex, which dominate the runtime.
        self.merger = Tokenizer(self.tokenizer.model)
        self.known_words = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield packed token ids in chunks of binary arrays, with one value per input text."""
        (data, offsets), id_type = get_bytes_and_offsets(texts), self.vocabulary.id_type
        boundaries = (
            _find_pretoken_boundaries(data, offsets)
            if self.vocabulary.splits_at_words
            else np.unique(offsets)
        )
        text_starts = np.searchsorted(boundaries, offsets.astype(boundaries.dtype))
        pretokens = to_binary_array(data, boundaries).dictionary_encode()
        del boundaries
        pretoken_ids = (
            self._pieces if self.vocabulary.splits_at_words else self._whole_texts
        )(pretokens.dictionary)

        for row_slice in slice_by_size(np.diff(offsets), 4 * STEP_BYTES):
            bounds = text_starts[row_slice.start : row_slice.stop + 1]
            id_bytes, id_offsets = get_bytes_and_offsets(
                pretoken_ids.take(pretokens.indices[bounds[0] : bounds[-1]])
            )
            id_offsets = id_offsets[bounds - bounds[0]] // id_type.itemsize
            ids = np.insert(
                id_bytes.view(id_type), id_offsets[1:], self.vocabulary.end_id
            )
            yield to_binary_array(ids, id_offsets + np.arange(len(id_offsets)))

    def _pieces(self, pretokens: pa.Array) -> pa.Array:
        """Encode distinct pre-tokens, caching the plain words for later batches."""
        matches = pc.index_in(self.known_words, pretokens)
        cached_indices = matches.drop_null().to_numpy()
        cached_ids = self.known_ids.filter(matches.is_valid())
        is_uncached = np.ones(len(pretokens), bool)
        is_uncached[cached_indices] = False
        is_plain = pc.match_substring_regex(
            pretokens.view(pa.string()), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        word_indices = np.flatnonzero(is_uncached & is_plain)
        other_indices = np.flatnonzero(is_uncached & ~is_plain)

        word_ids = self._plain_words(pretokens.take(word_indices))
        if self.known_words.nbytes < MAX_CACHE_BYTES:
            self.known_words = pa.concat_arrays(
                [self.known_words, pretokens.take(word_indices)]
            )
            self.known_ids = pa.concat_arrays([self.known_ids, word_ids])
        order = np.empty(len(pretokens), np.int64)
        order[np.concatenate([cached_indices, word_indices, other_indices])] = (
            np.arange(len(pretokens))
        )
        return pa.concat_arrays(
            [cached_ids, word_ids, self._whole_texts(pretokens.take(other_indices))]
        ).take(order)

    def _plain_words(self, words: pa.Array) -> pa.Array:
        """BPE-encode many words per call, delimited by a separator byte that occurs in no longer token."""
        separator_id = self.merger.token_to_id(chr(BYTE_TO_UNICODE[SEPARATOR]))
        chunks = [pa.array([], pa.binary())]
        for row_slice in slice_by_bytes(words, STEP_BYTES // 4):
            data, offsets = get_bytes_and_offsets(words[row_slice])
            byte_level_text = (
                BYTE_TO_UNICODE[np.insert(data, offsets[1:], SEPARATOR)]
                .tobytes()
                .decode("utf-16-le")
            )
            starts = (offsets + np.arange(len(offsets)))[:-1:WORDS_PER_CALL].tolist()
            ids, _ = self._run(
                self.merger,
                [
                    byte_level_text[start:stop]
                    for start, stop in pairwise([*starts, None])
                ],
            )
            ends = np.flatnonzero(ids == separator_id)
            chunks.append(
                to_binary_array(
                    ids[ids != separator_id], np.append(0, ends - np.arange(len(ends)))
                )
            )
        return pa.concat_arrays(chunks)

    def _whole_texts(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[row_slice].view(pa.string()).to_pylist()
            for row_slice in slice_by_bytes(texts, STEP_BYTES // 4)
        )
        chunks = (
            to_binary_array(*self._run(self.tokenizer, batch)) for batch in batches
        )
        return pa.concat_arrays([pa.array([], pa.binary()), *chunks])

    def _run(
        self, tokenizer: Tokenizer, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return (
            np.fromiter(
                chain.from_iterable(id_lists), self.vocabulary.id_type, offsets[-1]
            ),
            offsets,
        )


def _find_pretoken_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, spaces before a word, punctuation after a word, and line starts."""
    boundaries = []
    for start in range(0, len(data) + 1, STEP_BYTES):
        window = np.pad(
            data[max(start - 2, 0) : start + STEP_BYTES + 1], (0 if start else 2, 2)
        )
        count = min(STEP_BYTES, len(data) + 1 - start)
        prev2_byte, prev_byte, curr_byte, next_byte = (
            window[shift : shift + count] for shift in range(4)
        )
        follows_letter = ((prev_byte | 0x20) - ord("a") < 26) | (
            (prev2_byte == LATIN_1_LEAD) & (prev_byte | 0x20 != 0xB7)
        )
        is_punctuation = (
            (curr_byte < 0x80)
            & ((curr_byte | 0x20) - ord("a") >= 26)
            & (curr_byte != ord("|"))
        )
        is_boundary = (
            ((curr_byte == ord(" ")) & _is_ordinary_lead_byte(next_byte))
            | (follows_letter & is_punctuation)
            | (
                (prev2_byte - ord("!") < 94)
                & (prev_byte == ord("\n"))
                & _is_ordinary_lead_byte(curr_byte)
            )
        )
        is_boundary[
            text_offsets[(text_offsets >= start) & (text_offsets < start + count)]
            - start
        ] = True
        boundaries.append((start + np.flatnonzero(is_boundary)).astype(np.int32))
    return np.concatenate(boundaries)


def _is_ordinary_lead_byte(lead_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that cannot start an added token or a Unicode whitespace character."""
    return (
        (lead_bytes > ord(" "))
        & (lead_bytes != ord("<"))
        & (lead_bytes != 0xC2)
        & (lead_bytes - 0xE1 > 2)
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE tokenizer, where no token can span a `_find_pretoken_boundaries` boundary."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    if not isinstance(model, models.BPE) or not isinstance(
        pre_tokenizer, pre_tokenizers.ByteLevel
    ):
        return False
    if (
        tokenizer.normalizer is not None
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        return False
    if (
        model.dropout
        or model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return False
    for added in tokenizer.get_added_tokens_decoder().values():
        if (
            added.lstrip
            or added.rstrip
            or added.single_word
            or not re.fullmatch(r"<\|[A-Za-z]+\|>", added.content)
        ):
            return False
    tokens = tokenizer.get_vocab().keys()
    separator = chr(BYTE_TO_UNICODE[SEPARATOR])
    return (
        set(map(chr, BYTE_TO_UNICODE)) <= tokens
        and sum(separator in token for token in tokens) == 1
    )
