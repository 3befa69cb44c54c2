"""Benchmark decontamination: detect and remove documents that contain benchmark items."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcast.functions import named
from arrcast.llm.batches import lengths_to_offsets
from arrcast.llm.benchmark_index import (
    BenchmarkIndex,
    MatchSettings,
    hash_shingles,
    hash_words,
)
from arrcast.llm.columns import (
    join_lookup_table,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from arrcast.operators.reshape import union_by_name
from arrcast.sources.scratch import materialize

# Bytes of benchmark text per index. The index is shipped to every executor and uses about ten times
# this much memory, plus 256 KB per distinct item length.
INDEX_TEXT_BYTES = 2 * 2**20

MATCHES_SCHEMA = (
    "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"
)


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    index_text_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Add a `matches` column with the best-matching window for each benchmark item (item_id, text) in a document.

    Item-length windows slide over the full text, ignoring case and punctuation. An index retrieves
    every item whose SimHash is within the Hamming radius of a window's. Each candidate is then verified
    using the exact fraction of the item covered by the window's weighted shingles. Verbatim copies are
    always found. Matches are sorted by item_id.

    A benchmark of up to `index_text_bytes` needs one scan of the documents and does not shuffle them. A
    larger one is hash-partitioned, with one scan per partition, and only the matches are materialized and
    joined back. Shingle weights are computed over the whole benchmark, so partitioning does not affect results.

    Null or empty texts and items without words never match. An item shorter than a shingle is treated as
    a single shingle, and in scripts without spaces each character counts as a word. Items with identical
    text are reported under their smallest item_id, which may be null. Texts may be of any length, duplicate
    rows are preserved, either input may be empty, and an existing `matches` column is replaced.
    """
    return unpack_columns(
        _find_matches(docs, benchmark, settings, index_text_bytes), "matches"
    )


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    index_text_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Return the rows for which `with_benchmark_matches` finds no match, preserving all columns."""
    return unpack_columns(
        _find_matches(docs, benchmark, settings, index_text_bytes).filter(
            "size(matches) = 0"
        )
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings,
    index_text_bytes: int,
) -> DataFrame:
    items = benchmark.groupBy(_sanitize_text("text").alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items = materialize(items)
    num_partitions = ceil(
        (items.select(F.sum(F.octet_length("text"))).first()[0] or 0) / index_text_bytes
    )
    empty_matches = F.array().cast(MATCHES_SCHEMA)
    if not num_partitions:
        return pack_columns(docs, matches=empty_matches)
    items = items.withColumn("part", F.pmod(F.xxhash64("text"), num_partitions))
    shared_shingles = (
        _count_cross_partition_shingles(items, settings.shingle_words)
        if num_partitions > 1
        else None
    )

    def build_matches_column(partition_id: int, text_column: str) -> Column:
        partition_items = (
            items.filter(F.col("part") == partition_id)
            .toArrow()
            .sort_by([("item_id", "ascending"), ("text", "ascending")])
        )
        cross_partition_counts = (
            None
            if shared_shingles is None
            else shared_shingles.filter(F.col("part") == partition_id).toArrow()
        )
        index = BenchmarkIndex(
            partition_items["item_id"].combine_chunks(),
            partition_items["text"].combine_chunks(),
            settings,
            cross_partition_counts,
        )
        return _matches(F.col(text_column), index)

    def materialize_matches(partition_id: int) -> DataFrame:
        partition_matches = docs.select(
            digest.alias("digest"),
            F.explode(build_matches_column(partition_id, "text")).alias("match"),
        )
        return materialize(partition_matches.distinct())

    digest = F.unhex(F.sha2(text_or_empty("text"), 256))
    packed_docs = pack_columns(docs, digest=digest)
    stored_matches = empty_matches
    if num_partitions > 1:
        # Materialize each partition's matches so that a task never holds more than one index.
        matches_df = union_by_name(
            [
                materialize_matches(partition_id)
                for partition_id in range(1, num_partitions)
            ]
        )
        packed_docs = join_lookup_table(
            packed_docs,
            matches_df.groupBy("digest").agg(*named(stored="collect_list(match)")),
            "digest",
        )
        stored_matches = F.coalesce("stored", empty_matches)
    return packed_docs.withColumn(
        "matches",
        F.sort_array(F.concat(build_matches_column(0, "row.text"), stored_matches)),
    )


def _count_cross_partition_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """For each (`part`, `shingle`), count the `other_items` that contain it in other partitions, omitting zero counts."""

    @F.arrow_udf("array<long>")
    def compute_shingle_hashes(texts: pa.Array) -> pa.Array:
        hashes, counts = hash_shingles(*hash_words(texts), shingle_words)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), hashes.view(np.int64)
        )

    item_shingles = items.select(
        "part",
        F.explode(F.array_distinct(compute_shingle_hashes("text"))).alias("shingle"),
    )
    other_items_columns = named(
        other_items="sum(count) OVER (PARTITION BY shingle) - count"
    )
    shingle_counts = (
        item_shingles.groupBy("part", "shingle")
        .count()
        .select("part", "shingle", *other_items_columns)
    )
    return materialize(shingle_counts.filter("other_items > 0"))


def _matches(text: Column, index: BenchmarkIndex) -> Column:
    @F.arrow_udf(MATCHES_SCHEMA)
    def matches(texts: pa.Array) -> pa.Array:
        return index.matches(texts)

    return matches(_sanitize_text(text))


def _sanitize_text(text: Column | str) -> Column:
    return F.make_valid_utf8(text_or_empty(text))
