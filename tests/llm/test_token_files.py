import heapq
import os
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from arrcast.errors import ArrcastError, MissingTableError
from arrcast.llm import queries
from arrcast.llm.batches import lengths_to_offsets
from arrcast.llm.huffman import IDS_PER_CHECKPOINT, HuffmanCode, compute_code_lengths
from arrcast.llm.shared_files import read_manifest
from arrcast.llm.token_files import read_token_files, write_token_files
from arrcast.llm.tokenizing import TextEncoder, Vocabulary
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u0085\x1c,.$|'<1aZé×ßяω中😀",
    "  ",
    "'s",
    "'ll",
    " the",
    " über",
    "<|endoftext|>",
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_path(), end_id=2)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        np.frombuffer(ids, encoder.vocabulary.id_type).tolist()
        for chunk in chunks
        for ids in chunk.to_pylist()
    ]


@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=20))
def test_nonbinding_length_limit_matches_standard_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert np.array(counts) @ compute_code_lengths(np.array(counts), 20) == cost


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
def test_length_limited_code_is_optimal(counts):
    feasible_lengths = (
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(2.0**-n for n in lengths) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), 3)
    assert lengths.max() <= 3 and (2.0 ** -lengths.astype(int)).sum() == 1
    assert np.array(counts) @ lengths == min(
        np.dot(counts, candidate) for candidate in feasible_lengths
    )


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError, match="room for 9 ids"):
        compute_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    encoded = HuffmanCode(np.array([2, 1, 3, 0, 3], np.uint8)).encode(
        np.array([1, 0, 2, 4]), np.array([0, 4])
    )
    assert encoded.payload.tolist() == [0b0_10_110_11, 0b1_0000000]


@pytest.mark.parametrize("max_bits", [6, 18, 25])
def test_decoding_can_start_at_any_checkpoint(max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    counts = np.array([1, IDS_PER_CHECKPOINT, IDS_PER_CHECKPOINT + 1, 1, 1000])
    ids = np.random.default_rng(0).integers(0, 40, counts.sum())
    encoded = code.encode(ids, lengths_to_offsets(counts))
    assert code.bits == max_bits
    assert (
        code.decode(encoded.payload, encoded.checkpoint_bits, counts).tolist()
        == ids.tolist()
    )
    tail_length = 1000 % IDS_PER_CHECKPOINT
    assert (
        code.decode(
            encoded.payload, encoded.checkpoint_bits[-1:], np.array([tail_length])
        ).tolist()
        == ids[-tail_length:].tolist()
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        max_size=5,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encoder.vocabulary.splits_at_words
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    texts = ["", "Two  Words, twice.", generate_text(1, 200)]
    vocabulary = Vocabulary.from_file(path, end_id=70_000)
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
        for text in texts
    ]
    assert (
        not vocabulary.splits_at_words
        and encode_texts(TextEncoder(vocabulary), texts) == expected
    )


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, tmp_path, vocabulary, library_ids
):
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(doc_id, doc_id), "a") for doc_id in range(200)
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows), "ids", "serial", "start"
    )
    output_dir = str(tmp_path / "token files")
    write_token_files(docs, output_dir, vocabulary, block_bytes=1000)

    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(
        (doc_id, library_ids(text)) for doc_id, text, _ in rows
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, *_ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored),
    ][:-1]
    assert (
        read_token_files(spark, output_dir, doc_ids=(50, 59)).orderBy("start").collect()
        == stored[51:61]
    )


@pytest.mark.parametrize("rows, stored", [([], []), ([(7, None, None)], [(7, 0, [2])])])
def test_empty_or_single_token_input_round_trips(
    spark, tmp_path, vocabulary, rows, stored
):
    write_token_files(create_documents_df(spark, rows), str(tmp_path), vocabulary)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == stored


def test_corrupt_blocks_and_orphan_files_do_not_affect_other_blocks(
    spark, tmp_path, vocabulary
):
    docs = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 300), "a") for doc_id in range(40)]
    )
    with pytest.raises(MissingTableError):
        read_token_files(spark, str(tmp_path))
    write_token_files(docs, str(tmp_path), vocabulary, block_bytes=1)
    with pytest.raises(ArrcastError, match="not empty"):
        write_token_files(docs, str(tmp_path), vocabulary)

    (tmp_path / "part-0000000-lost.tokens").write_bytes(b"what a lost executor left")
    block = read_manifest(spark, str(tmp_path)).filter("min_doc_id = 0").first()
    content = bytearray(Path(tmp_path, block.file).read_bytes())
    content[block.offset + block.length - 1] ^= 1
    Path(tmp_path, block.file).write_bytes(content)
    assert read_token_files(spark, str(tmp_path), doc_ids=(1, 39)).count() == 39
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(tmp_path)).count()


def test_stored_token_ids_query_on_sample_corpus(
    spark, larger_source_dir, sample_rows, library_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows("documents", "doc_id", "text")):
        ids = library_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert collect_sorted_tuples(
        queries.stored_token_ids(spark, larger_source_dir)
    ) == sort_rows(expected)
