"""Near-duplicate document detection using SimHash fingerprints."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcast.functions import named
from arrcast.llm.columns import (
    join_lookup_table,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from arrcast.llm.components import connected_components
from arrcast.llm.trie_join import link_similar_fingerprints
from arrcast.operators.ranking import first_per_key
from arrcast.sources.scratch import materialize, materialized

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Match up to 256 KB, extended to the end of the word, so a long text is never held in memory as one word list.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every shingle, including
    duplicates, contributes the XXH64 of its space-joined words. A text with fewer than `shingle_words`
    words is a single shingle. Null text and text without words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        packed_bits = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed_bits, "<i8"))

    return fingerprints(text_or_empty(text).cast("binary"))


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, `fingerprint` and `component_id` (the component's smallest doc_id) per row of (doc_id, text).

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`;
    no such pair is missed. Null texts and texts without words have fingerprint 0 and are matched normally.
    Duplicate rows are preserved. A component containing only null doc_ids has a null component_id.
    Other columns are ignored, and empty input gives empty output.
    """
    docs_with_roots = _assign_component_roots(docs, shingle_words, max_distance)
    component_ids = docs_with_roots.groupBy("root").agg(
        *named(component_id="min(doc_id)")
    )
    return join_lookup_table(docs_with_roots, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each component of `find_simhash_groups`.

    The row with the smallest doc_id is kept, with nulls ordered last. Ties are broken by row
    content, so the result is deterministic.
    """
    join_keys = ["rank", "content"]
    rank = F.coalesce("doc_id", F.lit(2**63 - 1))
    docs_with_roots = _assign_component_roots(
        docs, shingle_words, max_distance
    ).withColumn("rank", rank)
    canonical_keys = materialize(
        docs_with_roots.groupBy("root")
        .agg(F.min(F.struct(*join_keys)).alias("first"))
        .select("first.*")
    )

    rows = pack_columns(docs, rank=rank, content=F.xxhash64("text"))
    rows = rows.withColumn("rest", F.to_json(F.col("row").dropFields("text")))
    # The join reuses the window's shuffle. A semi join would be pushed below the window, before deduplication.
    return unpack_columns(
        first_per_key(rows, join_keys, "rest").join(canonical_keys, join_keys)
    )


def _assign_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's doc_id, `content` hash, fingerprint, and the `root` fingerprint of its connected component."""
    fingerprints = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("content"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    edges = link_similar_fingerprints(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    # Finding and merging edges in one task would need two Python workers per core, which then stay in memory.
    with materialized(edges) as materialized_edges:
        roots = connected_components(materialized_edges).withColumnRenamed(
            "node", "fingerprint"
        )
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_chunks(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each chunk of the text."""
    words, has_full_shingle = [], False
    for chunk in TEXT_CHUNK_PATTERN.finditer(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].split()
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
