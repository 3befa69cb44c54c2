import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arrcast.llm import queries
from arrcast.llm.intervals import coalesce
from arrcast.llm.token_alignment import SUMMARY_COLUMNS, TokenAlignment
from arrcast.llm.token_spans import load_tokenizer
from tests.llm.support import (
    create_documents_df,
    get_final_plan,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_tuples,
    add_conflicting_columns,
)

TOKENIZER_FILES = (queries.TOKENIZER_FILE, queries.SECOND_TOKENIZER_FILE)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "the",
    "'s",
    "été",
    "中文",
    "😀",
    "12",
    ");",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def paths() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES]


@pytest.fixture(scope="module")
def tokenizers(paths):
    return [load_tokenizer(path) for path in paths]


@pytest.fixture(scope="module")
def rows(sample_rows) -> list[tuple]:
    rng = random.Random(5)
    random_rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 12)), None)
        for doc_id in range(600)
    ]
    corpus_rows = sample_rows("documents", "doc_id", "text", "source")[:500]
    return [
        *make_edge_case_documents(long_words=70_000),
        *random_rows,
        (900, "a▁b", None),
        *corpus_rows,
    ]


@pytest.fixture(scope="module")
def plain(paths, rows) -> list[tuple]:
    """Compute the reference summary by encoding full texts with both libraries and mapping each byte to its token."""
    hf_tokenizer = Tokenizer.from_file(paths[0])
    sp_tokenizer = SentencePieceProcessor(model_file=paths[1])
    hf_tokenizer.encode_special_tokens = True
    alignments = []
    for doc_id, text, _ in rows:
        is_alignable = text and "▁" not in text
        a_ids, b_ids = (
            (
                hf_tokenizer.encode(" " + text, add_special_tokens=False).ids,
                sp_tokenizer.encode(text),
            )
            if is_alignable
            else ([], [])
        )
        a_sizes = [len(hf_tokenizer.id_to_token(token_id)) for token_id in a_ids]
        b_sizes = [
            (
                1
                if sp_tokenizer.is_byte(i)
                else len(sp_tokenizer.id_to_piece(i).replace("▁", " ").encode())
            )
            for i in b_ids
        ]
        byte_to_token = (
            [index for index, size in enumerate(sizes) for _ in range(size)]
            for sizes in (a_sizes, b_sizes)
        )
        links = [(a_ids[i], b_ids[j]) for i, j in set(zip(*byte_to_token, strict=True))]
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(s, initial=0))}
            for s in (a_sizes, b_sizes)
        )
        spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
        groups = [
            (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
            for start, end in spans
        ]
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        alignments.append(
            (
                (doc_id, len(a_ids), len(b_ids), len(groups), len(links)),
                links,
                serialized_groups,
            )
        )

    pair_counts = Counter(pair for _, links, _ in alignments for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return sort_rows(
        (
            *stats,
            sum(pair_counts[pair] == max_counts[pair[0]] for pair in links),
            sum(map(pair_counts.get, links)),
            serialized_groups,
        )
        for stats, links, serialized_groups in alignments
    )


@given(st.sets(st.integers(1, 19)), st.sets(st.integers(1, 19)))
def test_coalesce_matches_pairwise_interval_comparison(a_boundaries, b_boundaries):
    a, b = (sorted({0, 20} | boundaries) for boundaries in (a_boundaries, b_boundaries))
    merged = coalesce(np.diff(a), np.diff(b))
    shared = sorted(set(a) & set(b))
    assert merged.borders.tolist() == shared
    assert (merged.a_firsts.tolist(), merged.b_firsts.tolist()) == tuple(
        list(map(s.index, shared)) for s in (a, b)
    )
    overlaps = [
        (i, j)
        for i in range(len(a) - 1)
        for j in range(len(b) - 1)
        if a[i] < b[j + 1] and b[j] < a[i + 1]
    ]
    assert list(zip(merged.a_of_link, merged.b_of_link)) == overlaps


def test_summary_matches_brute_force_with_broadcast_or_joined_counts(
    spark, tokenizers, rows, plain
):
    alignment = TokenAlignment(
        add_conflicting_columns(
            create_documents_df(spark, rows), "a", "b", "pair", "groups"
        ),
        *tokenizers,
    )
    broadcast_summary_df = alignment.summary()
    assert collect_sorted_tuples(
        broadcast_summary_df
    ) == plain and "Exchange" not in get_final_plan(broadcast_summary_df)
    assert collect_sorted_tuples(alignment.summary(max_broadcast_pairs=10)) == plain


def test_tokenizer_agreement_query_hashes_groups(spark, rows, plain, tmp_path):
    create_documents_df(spark, rows, partitions=1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in plain
    ]
    assert collect_sorted_tuples(
        queries.tokenizer_agreement(spark, str(tmp_path))
    ) == sort_rows(expected)


def test_both_tokenizations_of_a_group_decode_to_its_byte_span(spark, tokenizers):
    texts = ["Unbelievably, 中文 😀 works.", "  two\nlines "]
    docs = create_documents_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)], partitions=1
    )
    groups_df = TokenAlignment(docs, *tokenizers).groups()
    reconstructed = [b"", b""]
    for doc_id, start, end, *id_lists in groups_df.orderBy("doc_id", "start").collect():
        reconstructed[doc_id] += (expected := f" {texts[doc_id]}".encode()[start:end])
        for tokenizer, ids in zip(tokenizers, id_lists):
            assert b"".join(tokenizer.table.spellings.take(ids).to_pylist()) == expected
    assert reconstructed == [f" {text}".encode() for text in texts]


def test_malformed_text_has_no_tokens(spark, tokenizers):
    # Synthetic byte sequence that is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted_tuples(TokenAlignment(docs, *tokenizers).summary()) == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]


def test_empty_input_returns_empty_result(spark, tokenizers):
    alignment = TokenAlignment(create_documents_df(spark, []), *tokenizers)
    assert alignment.summary().columns == list(SUMMARY_COLUMNS)
    assert (
        alignment.summary().isEmpty()
        and alignment.groups().isEmpty()
        and alignment.pair_counts.isEmpty()
    )
