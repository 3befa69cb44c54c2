"""Align the output of two tokenizers, A and B, on the same texts, for cross-tokenizer distillation.

A group is the byte span between two consecutive token boundaries that both tokenizers share. A link is
an A token and a B token whose bytes overlap. Texts are tokenized once and never shuffled; only the
counts of linked ids are shuffled, after partial aggregation within each task.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.functions import named, over
from arrcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
    slice_by_bytes,
)
from arrcast.llm.intervals import coalesce
from arrcast.llm.token_spans import AnyTokenizer, TokenTable
from arrcast.llm.tokenizing import TEXT_BATCH_BYTES, coalesce_small_partitions
from arrcast.sources.scratch import materialize

# Broadcast up to this many id pairs (17 bytes each). Above that, fall back to a sort-merge join.
MAX_BROADCAST_PAIRS = 8_000_000

BYTES_PER_BATCH = 2**18
MAX_BUFFERED_PAIRS = 2**22

SIZES_SCHEMA = "n_a long, n_b long, n_groups long, n_links long"
SUMMARY_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)


class TokenAlignment:
    """Materializes both tokenizations of each (doc_id, text) row once and derives alignment tables from them.

    Each text is encoded in full, with a leading space and without special tokens. It has no tokens if it
    is null, empty or malformed, or if either tokenization fails to round-trip. Every row is treated as a
    document, even with a null or duplicate doc_id. Other columns are ignored; empty input gives empty output.
    """

    def __init__(self, docs: DataFrame, a: AnyTokenizer, b: AnyTokenizer):
        self._tables = a.table, b.table
        self._tokens = materialize(
            _tokenize_with_both(docs, a, b).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )

    def groups(self) -> DataFrame:
        """Return each group's doc_id, byte range [`start`, `end`) in the space-prefixed text, `a_ids` and `b_ids`."""
        schema = "doc_id long, start long, end long, a_ids array<int>, b_ids array<int>"
        return self._mapped(
            lambda slices: (aligned.group_rows() for aligned in slices), schema
        )

    @cached_property
    def pair_counts(self) -> DataFrame:
        """The number of `documents` linking each (a_id, b_id). `best` marks the top count per a_id, including ties."""
        b_vocab_size = len(self._tables[1])
        grouped = self._mapped(
            _count_documents_per_pair, "pair long, documents long"
        ).groupBy("pair")
        pairs = grouped.agg(*named(documents="sum(documents)")).select(
            *named(
                a_id=f"int(pair DIV {b_vocab_size})", b_id=f"int(pair % {b_vocab_size})"
            ),
            "documents",
        )
        # Each window partition is bounded by B's vocabulary size.
        return materialize(
            pairs.select(
                "*", *named(best=f"documents = max(documents) {over(['a_id'])}")
            )
        )

    def summary(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return each row's doc_id, its token, group and link counts, and how frequent its links are in the corpus.

        `n_best` counts the links whose pair is `best`, and `count_sum` sums `documents` over all links.
        `groups` formats the ids as `a1,a2|b1;a3|b2,b3`. For a row without tokens it is empty and all counts are 0.
        """
        pair_key = f"bigint(a_id) * {len(self._tables[1])} + b_id"
        counts = self.pair_counts.select(*named(pair=pair_key), "documents", "best")
        score_fn = (
            self._looked_up if counts.count() <= max_broadcast_pairs else self._joined
        )
        return score_fn(counts).select(*SUMMARY_COLUMNS)

    def _looked_up(self, counts: DataFrame) -> DataFrame:
        pair_keys, doc_counts, is_best = (
            column.to_numpy() for column in counts.toArrow().sort_by("pair").columns
        )

        def score_slices(slices: Iterable[AlignedSlice]) -> Iterator[pa.RecordBatch]:
            for aligned in slices:
                pairs = pa.array(aligned.pairs()).dictionary_encode()
                indices = np.searchsorted(pair_keys, pairs.dictionary.to_numpy())[
                    pairs.indices.to_numpy()
                ]
                sums = (
                    np.diff(lengths_to_offsets(values[indices])[aligned.link_offsets])
                    for values in (is_best, doc_counts)
                )
                yield pa.record_batch(
                    aligned.described() | dict(zip(("n_best", "count_sum"), sums))
                )

        return self._mapped(
            score_slices,
            f"row long, doc_id long, {SIZES_SCHEMA}, groups string, n_best long, count_sum long",
        )

    def _joined(self, counts: DataFrame) -> DataFrame:
        """Score rows with a sort-merge join. Pairs in every document are hot keys, whose partitions Spark splits."""
        schema = f"row long, doc_id long, {SIZES_SCHEMA}, groups string"
        summaries = self._mapped(
            lambda slices: (pa.record_batch(aligned.described()) for aligned in slices),
            schema,
        )
        links = self._mapped(
            lambda slices: (aligned.distinct_pairs() for aligned in slices),
            "row long, pair long, n long",
        )
        aggregations = named(
            n_best="sum(if(best, n, 0))", count_sum="sum(n * documents)"
        )
        scores = (
            links.join(counts.hint("merge"), "pair").groupBy("row").agg(*aggregations)
        )
        return summaries.join(scores, "row", "left").fillna(0, ["n_best", "count_sum"])

    def _mapped(
        self, transform: Callable[[Iterable["AlignedSlice"]], Iterator], schema: str
    ) -> DataFrame:
        tables = self._tables

        def align_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            aligner = Aligner(*tables)
            slices = (
                batch[rows]
                for batch in batches
                for rows in slice_by_bytes(batch["a"], BYTES_PER_BATCH)
            )
            return transform(AlignedSlice(rows, aligner) for rows in slices)

        return self._tokens.mapInArrow(align_partition, schema)


class Aligner:
    """Lookup tables precomputed once per task from the two token tables."""

    def __init__(self, a: TokenTable, b: TokenTable):
        self.a = a
        self.b = b
        self.a_lengths = a.lengths()
        self.b_lengths = b.lengths()
        self.ids = max(len(a), len(b))
        id_strings = pa.array(np.arange(self.ids)).cast(pa.string())
        # Every id as a string with each delimiter: "," within a side, "|" after A, ";" after B, none at the end.
        self.notation = pa.concat_arrays(
            [
                pc.binary_join_element_wise(id_strings, suffix, "")
                for suffix in (*",|;", "")
            ]
        )


class AlignedSlice:
    """Groups and links for a batch of documents, aligned in one pass since both sides share document boundaries."""

    def __init__(self, rows: pa.RecordBatch, aligner: Aligner):
        self.rows, self.aligner = rows, aligner
        self.a_ids, self.a_offsets = aligner.a.unpack(rows["a"])
        self.b_ids, self.b_offsets = aligner.b.unpack(rows["b"])
        self.merged = coalesce(
            aligner.a_lengths.take(self.a_ids), aligner.b_lengths.take(self.b_ids)
        )
        self.group_offsets = np.searchsorted(self.merged.a_firsts, self.a_offsets)
        self.link_offsets = np.searchsorted(self.merged.a_of_link, self.a_offsets)

    def pairs(self) -> np.ndarray:
        """Pack each link's two ids into a single integer key."""
        a_ids = self.a_ids[self.merged.a_of_link]
        b_ids = self.b_ids[self.merged.b_of_link]
        return a_ids.astype(np.int64) * len(self.aligner.b) + b_ids

    def distinct_pairs(self) -> pa.RecordBatch:
        """Return each distinct (`row`, `pair`) with its link count `n`."""
        pair_bits = (len(self.aligner.a) * len(self.aligner.b)).bit_length()
        keys = np.sort(
            np.repeat(
                np.arange(self.rows.num_rows) << pair_bits, np.diff(self.link_offsets)
            )
            | self.pairs()
        )
        run_starts = find_run_starts(keys)
        row_indices = keys[run_starts] >> pair_bits
        pairs = keys[run_starts] & ((1 << pair_bits) - 1)
        counts = np.diff(run_starts, append=len(keys))
        return pa.record_batch(
            {"row": self.rows["row"].take(row_indices), "pair": pairs, "n": counts}
        )

    def described(self) -> dict:
        offsets = self.a_offsets, self.b_offsets, self.group_offsets, self.link_offsets
        sizes = dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(np.diff, offsets)))
        return {
            "row": self.rows["row"],
            "doc_id": self.rows["doc_id"],
            **sizes,
            "groups": self._written_out(),
        }

    def group_rows(self) -> pa.RecordBatch:
        boundaries, a_starts, b_starts, *_ = self.merged
        row_indices = np.repeat(
            np.arange(self.rows.num_rows), np.diff(self.group_offsets)
        )
        doc_starts = boundaries[self.group_offsets[row_indices]]
        return pa.record_batch(
            {
                "doc_id": self.rows["doc_id"].take(row_indices),
                "start": boundaries[:-1] - doc_starts,
                "end": boundaries[1:] - doc_starts,
                "a_ids": pa.ListArray.from_arrays(
                    a_starts, self.a_ids.astype(np.int32)
                ),
                "b_ids": pa.ListArray.from_arrays(
                    b_starts, self.b_ids.astype(np.int32)
                ),
            }
        )

    def _written_out(self) -> pa.Array:
        _, a_starts, b_starts, *_ = self.merged
        num_ids = self.aligner.ids
        token_offsets = self.a_offsets + self.b_offsets
        indices = np.empty(token_offsets[-1], np.int32)
        indices[
            np.arange(len(self.a_ids)) + np.repeat(b_starts[:-1], np.diff(a_starts))
        ] = self.a_ids
        indices[
            np.arange(len(self.b_ids)) + np.repeat(a_starts[1:], np.diff(b_starts))
        ] = self.b_ids
        indices[a_starts[1:] + b_starts[:-1] - 1] += num_ids
        indices[a_starts[1:] + b_starts[1:] - 1] += 2 * num_ids
        indices[np.unique(token_offsets)[1:] - 1] += num_ids
        data, byte_offsets = get_bytes_and_offsets(self.aligner.notation.take(indices))
        return to_binary_array(data, byte_offsets[token_offsets]).view(pa.string())


def _tokenize_with_both(docs: DataFrame, a: AnyTokenizer, b: AnyTokenizer) -> DataFrame:
    """Return doc_id and the packed ids `a` and `b`, both empty unless both decode to the space-prefixed text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = a.encoder(), b.encoder()
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], TEXT_BATCH_BYTES):
                doc_ids, texts = batch["doc_id"][chunk], batch["text"][chunk].cast(
                    pa.binary()
                )
                a_ids, b_ids = (encoder(texts) for encoder in encoders)
                for rows in slice_by_bytes(texts, 4 * BYTES_PER_BATCH):
                    is_valid = pc.greater(pc.binary_length(texts[rows]), 1)
                    for table, ids in ((a.table, a_ids), (b.table, b_ids)):
                        is_valid = pc.and_(
                            is_valid, pc.equal(table.decode(ids[rows]), texts[rows])
                        )
                    valid_ids = (
                        pc.if_else(is_valid, ids[rows], b"") for ids in (a_ids, b_ids)
                    )
                    yield pa.record_batch(
                        [doc_ids[rows], *valid_ids], ["doc_id", "a", "b"]
                    )
                pa.default_memory_pool().release_unused()

    prefixed_text = F.concat_ws("", F.lit(" "), F.try_validate_utf8("text")).alias(
        "text"
    )
    texts = coalesce_small_partitions(docs).select(
        F.col("doc_id").cast("long"), prefixed_text
    )
    return texts.mapInArrow(encode, "doc_id long, a binary, b binary")


def _count_documents_per_pair(
    slices: Iterable[AlignedSlice],
) -> Iterator[pa.RecordBatch]:
    """Count documents per pair within a task, flushing the partial counts whenever the buffer is full."""
    pair_keys = counts = np.empty(0, np.int64)
    for new_keys in _concat_in_batches(
        aligned.distinct_pairs()["pair"].to_numpy() for aligned in slices
    ):
        new_keys.sort()
        run_starts = find_run_starts(new_keys)
        pair_keys, inverse = np.unique(
            np.concatenate([pair_keys, new_keys[run_starts]]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.concatenate([counts, np.diff(run_starts, append=len(new_keys))])
        ).astype(np.int64)
        if len(pair_keys) >= MAX_BUFFERED_PAIRS:
            yield pa.record_batch({"pair": pair_keys, "documents": counts})
            pair_keys = counts = np.empty(0, np.int64)
    yield pa.record_batch({"pair": pair_keys, "documents": counts})


def _concat_in_batches(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + len(array)) >= MAX_BUFFERED_PAIRS:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)
