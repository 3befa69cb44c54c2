"""A common interface for byte-level and SentencePiece tokenizers: encode texts to ids and map ids to bytes."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arrcast.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    slice_by_size,
    slice_by_bytes,
)
from arrcast.llm.tokenizing import BYTE_TO_UNICODE, STEP_BYTES, TextEncoder, Vocabulary

SPACE_MARK = "▁"

# Maps space-prefixed texts to one binary value of packed ids per text.
Encoder = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class TokenTable:
    """Lookup table from token id to bytes, with the dtype used to store ids."""

    spellings: pa.Array
    id_type: np.dtype

    def __len__(self) -> int:
        return len(self.spellings)

    def lengths(self) -> np.ndarray:
        return np.diff(get_bytes_and_offsets(self.spellings)[1])

    def unpack(self, encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts as a flat array, and each text's offset into it."""
        data, offsets = get_bytes_and_offsets(encoded)
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Return the concatenated token bytes of each text."""
        ids, offsets = self.unpack(encoded)
        data, byte_offsets = get_bytes_and_offsets(self.spellings.take(ids))
        return to_binary_array(data, byte_offsets[offsets])


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer from the `tokenizers` library. Special token strings are encoded as plain text."""

    vocabulary: Vocabulary
    table: TokenTable

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelTokenizer":
        vocabulary = Vocabulary.from_file(path, end_id=0)
        char_to_byte = {
            chr(code_point): bytes([byte])
            for byte, code_point in enumerate(BYTE_TO_UNICODE)
        }
        tokens = map(
            Tokenizer.from_str(vocabulary.definition).id_to_token,
            range(vocabulary.size),
        )
        token_bytes = [
            b"".join(char_to_byte.get(char) or char.encode() for char in token or "")
            for token in tokens
        ]
        return cls(
            vocabulary,
            TokenTable(pa.array(token_bytes, pa.binary()), vocabulary.id_type),
        )

    def encoder(self) -> Encoder:
        # Each task has a single core, so the library's thread pool would only add time and memory overhead.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        text_encoder = TextEncoder(self.vocabulary)
        text_encoder.tokenizer.encode_special_tokens = True

        def strip_end_ids(encoded: pa.Array) -> pa.Array:
            ids, offsets = self.table.unpack(encoded)
            return to_binary_array(
                np.delete(ids, offsets[1:] - 1), offsets - np.arange(len(offsets))
            )

        return lambda texts: pa.concat_arrays(
            map(strip_end_ids, text_encoder.encode(texts))
        )


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece model that prepends a space to every text."""

    model: bytes
    table: TokenTable
    splits_at_words: bool

    @classmethod
    def from_file(cls, path: str) -> "PieceTokenizer":
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(piece_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]
        table = TokenTable(
            pa.array(token_bytes, pa.binary()),
            np.dtype("<u2" if len(pieces) <= 2**16 else "<u4"),
        )
        return cls(
            model, table, not any(re.search(b"[^ ] ", token) for token in token_bytes)
        )

    def encoder(self) -> Encoder:
        """Return an encoder that tokenizes each distinct word only once, provided no piece spans a word boundary."""
        processor = SentencePieceProcessor(model_proto=self.model)
        id_type = self.table.id_type

        def encode_words(words: pa.Array) -> pa.Array:
            ids = processor.encode(
                [word[1:] for word in words.to_pylist()], num_threads=1
            )
            id_lists = pa.array(ids, pa.list_(pa.from_numpy_dtype(id_type)))
            return to_binary_array(
                id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(np.int64)
            )

        def encode(texts: pa.Array) -> pa.Array:
            data, offsets = get_bytes_and_offsets(texts)
            boundaries = (
                _find_word_boundaries(data, offsets)
                if self.splits_at_words
                else offsets
            )
            words = to_binary_array(data, boundaries).dictionary_encode()
            word_offsets = np.searchsorted(boundaries, offsets)
            distinct_words = words.dictionary
            word_ids = pa.concat_arrays(
                [
                    encode_words(distinct_words[rows])
                    for rows in slice_by_bytes(distinct_words, STEP_BYTES)
                ]
            )
            chunks = []
            for rows in slice_by_size(np.diff(offsets), 4 * STEP_BYTES):
                chunk_offsets = word_offsets[rows.start : rows.stop + 1]
                id_bytes, byte_offsets = get_bytes_and_offsets(
                    word_ids.take(words.indices[chunk_offsets[0] : chunk_offsets[-1]])
                )
                chunks.append(
                    to_binary_array(
                        id_bytes, byte_offsets[chunk_offsets - chunk_offsets[0]]
                    )
                )
            return pa.concat_arrays(chunks)

        return encode


AnyTokenizer = ByteLevelTokenizer | PieceTokenizer


def load_tokenizer(path: str) -> AnyTokenizer:
    """Load a tokenizer from a local file: a byte-level vocabulary for `.json`, otherwise a SentencePiece model."""
    return (ByteLevelTokenizer if path.endswith(".json") else PieceTokenizer).from_file(
        path
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and the first space after each word, unless that space ends the text."""
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
