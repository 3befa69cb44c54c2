"""Group rare spelling variants under frequent words at an edit distance of one.

Two such words share the prefix before the edit and the suffix after it. Words are therefore blocked on
the characters outside each half of their positions, and only compared within a block. Oversized blocks
are split recursively, which bounds the work per task however many words share a stem, and loses no pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.errors import InvalidInputError
from arrcast.functions import formulas, named
from arrcast.llm.batches import rebatch_by_key
from arrcast.llm.single_edits import find_single_edit_pairs
from arrcast.operators.reshape import union_by_name
from arrcast.sources.scratch import RollingMaterializer, materialize

# Matches runs of ASCII letters and characters in the upper quarter of Latin-1 (U+00C0 to U+00FF).
LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

WORDS_PER_BLOCK = 2048
WORDS_PER_BATCH = 100_000


@dataclass(frozen=True)
class VariantSettings:
    """Minimum word length and count, and the frequency ratio at which a neighbour becomes the canonical form."""

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5

    def __post_init__(self):
        if self.min_length < 1 or self.dominance <= 1:
            raise InvalidInputError(
                "Words need at least one letter, and a form must be more frequent than its word."
            )


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return doc_id and `word` for every match of the pattern in each text, lowercasing only A to Z.

    Null or empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    translate_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    return matches.select(
        "doc_id",
        *named(
            word=f"if(octet_length(run) = length(run), lower(run), {translate_expr})"
        ),
    )


def find_spelling_variants(
    occurrences: DataFrame,
    settings: VariantSettings = VariantSettings(),
    block_words: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for each distinct `word`, given one row per occurrence.

    Words below the minimum length or count are excluded. `n` is a word's occurrence count and `n_near`
    the number of words that differ from it by one inserted, deleted or replaced code point. The most
    frequent neighbour, with ties broken by code-point order, is its `form` if `form_n` is at least
    `dominance` times n; otherwise both are null. `root` is the last word in the chain of forms.

    Null words and other columns are ignored, word length is unbounded, and empty input gives empty output.
    `block_words` limits how many words are compared with each other and does not affect the result.
    """
    word_counts = occurrences.groupBy("word").agg(
        *named(n=f"count_if(length(word) >= {settings.min_length})")
    )
    words = materialize(word_counts.filter(F.col("n") >= max(settings.min_count, 1)))
    members = (
        _assign_blocks(words, block_words)
        .repartition("block")
        .sortWithinPartitions("longer", "low", "block")
    )
    neighbours = members.mapInArrow(
        _find_word_neighbours, "word string, n_near long, near_n long, near string"
    )
    best_expr = "min(struct(-near_n AS rarity, near)) FILTER (WHERE near IS NOT NULL)"
    dominates = f"-best.rarity >= {settings.dominance} * n"
    word_forms = (
        union_by_name([words, neighbours])
        .groupBy("word")
        .agg(*named(n="max(n)", n_near="coalesce(sum(n_near), 0)", best=best_expr))
        .withColumns(
            formulas(
                form=f"if({dominates}, best.near, NULL)",
                form_n=f"if({dominates}, -best.rarity, NULL)",
            )
        )
        .drop("best")
    )
    return _with_roots(word_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to every `block` that may contain a neighbour, as both the longer and the shorter word."""
    candidates = words.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS longer"
    )
    pending = candidates.selectExpr("*", "0 AS low", "longer AS high")
    completed = []
    while True:
        members = _split_blocks(pending)
        # A block with a single candidate edit position is bounded by the alphabet size.
        block_sizes = members.filter("high - low > 1").groupBy("block").count()
        oversized_blocks = materialize(
            block_sizes.filter(F.col("count") > block_words).select("block")
        )
        if oversized_blocks.isEmpty():
            return union_by_name([*completed, members])
        completed.append(members.join(oversized_blocks, "block", "anti"))
        pending = materialize(members.join(oversized_blocks, "block", "semi"))


def _split_blocks(members: DataFrame) -> DataFrame:
    """Emit each row once per half of its edit position range, keyed by a hash of everything outside that half."""
    midpoint = "int((low + high) DIV 2)"
    halves = members.selectExpr(
        "word",
        "n",
        "longer",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    block_key = (
        "xxhash64(longer, low, high, left(word, low), right(word, longer - high))"
    )
    return halves.filter("low < high").withColumns(formulas(block=block_key))


def _find_word_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and best neighbour of each word matched in a block. Pairs are never shuffled."""
    for members in rebatch_by_key(batches, "block", WORDS_PER_BATCH):
        sort_order = pc.sort_indices(
            members, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        rank = np.argsort(sort_order)
        n_near = np.zeros(len(rank), np.int64)
        best_rank = np.full(len(rank), len(rank))
        for pair in find_single_edit_pairs(members):
            for word_idx, neighbour_idx in (pair, pair[::-1]):
                np.add.at(n_near, word_idx, 1)
                np.minimum.at(best_rank, word_idx, rank[neighbour_idx])
        matched = np.flatnonzero(n_near)
        best_neighbours = members.take(sort_order[best_rank[matched]])
        columns = [
            members["word"].take(matched),
            n_near[matched],
            best_neighbours["n"],
            best_neighbours["word"],
        ]
        yield from pa.table(columns, ["word", "n_near", "near_n", "near"]).to_batches()


def _with_roots(word_forms: DataFrame) -> DataFrame:
    """Add `root` by pointer jumping. Counts grow geometrically along a chain, so few iterations are needed."""
    word_forms = materialize(word_forms)
    materializer = RollingMaterializer()
    pointers = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = pointers.selectExpr("word AS root", "root AS further")
        joined = materializer.store(pointers.join(next_hops, "root", "left"))
        pointers = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return word_forms.join(pointers, "word", "left").withColumn(
                "root", F.coalesce("root", "word")
            )
