"""Mix data sources to target weights using deterministic hash-threshold sampling.

If a source's target is 1.3 times its size, every document is included once, and documents whose hash is
below a threshold are included again to supply the remaining 30% of its word count. The threshold is
computed from a histogram of word counts by hash bucket, refining only the boundary bucket. Documents
are never sorted, and no Python code runs on the executors.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcast.errors import InvalidInputError
from arrcast.functions import formulas, named, over
from arrcast.llm.columns import pack_columns, unpack_columns, word_count
from arrcast.operators.running import with_rank
from arrcast.sources.scratch import materialize

HASH_BITS = 60
BUCKET_BITS = 10

# Adds a `weight` column to a DataFrame that has one row per `source`, along with its `source_size`.
WeightsFn = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> WeightsFn:
    """Assign weights by source name, using None for the null source. Unlisted sources are excluded by default."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(otherwise))))

    return add_weights


def round_robin_weights(*weights: float) -> WeightsFn:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(
            sources.withColumn("corpus", F.lit(0)),
            ["corpus"],
            ["source IS NULL", "source"],
            "place",
        )
        return ranked.withColumn(
            "weight",
            F.lit(list(map(float, weights)))[(F.col("place") - 1) % len(weights)],
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for sampling a data mix from a corpus.

    Each entry in `shares` is a word budget, expressed as a multiple of the corpus size and allocated to
    sources by weight. A source is capped at `max_repeats` times its size, and the excess is redistributed
    by weight to the other sources, up to their caps. Mixes are nested: each is a subset of every larger one.
    """

    weights: WeightsFn
    shares: tuple[float, ...] = (1.0,)
    max_repeats: int = 1

    def __post_init__(self):
        if (
            not self.shares
            or min(self.shares) < 0
            or len(set(self.shares)) < len(self.shares)
            or self.max_repeats < 1
        ):
            raise InvalidInputError(
                "A mix needs different shares that are not negative, and at least one repeat."
            )


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how each (doc_id, text, source) row is sampled, with one output row per input row and share.

    The columns are doc_id, source, share, `size` in words, the source's `source_size` and `target`, the
    number of `copies` sampled, and their total word count, `taken`. Documents are never split, so a source
    misses its target by at most half the size of the document at its threshold, however large that is.

    Null text counts as zero words, null is treated as a separate source, and a source with no words or no
    weight contributes nothing. Rows with the same doc_id and text, including nulls, are sampled together
    as one document. Other columns are ignored, and empty input produces empty output. Results are
    deterministic regardless of partitioning.
    """
    doc_sizes = _compute_document_sizes(docs)
    docs_with_copies = _with_copy_counts(
        doc_sizes, _compute_sampling_thresholds(doc_sizes, config)
    )
    return docs_with_copies.selectExpr(
        "doc_id",
        "origin.source",
        "share",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled rows with all columns, repeated as `build_mix_report` specifies for the largest share."""
    thresholds = _compute_sampling_thresholds(
        _compute_document_sizes(docs), config
    ).filter(F.col("share") == max(config.shares))
    docs_with_copies = _with_copy_counts(
        pack_columns(docs, **_hash_columns()), thresholds
    )
    return unpack_columns(
        docs_with_copies.withColumn(
            "copy", F.expr("explode(array_repeat(0, int(copies)))")
        )
    )


def _hash_columns() -> dict[str, Column]:
    """Return the join key and sampling hash. The source is wrapped in a struct to make grouping and joins null-safe."""
    return {
        "origin": F.struct(F.col("source").alias("source")),
        "draw": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS),
    }


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    hash_columns = (column.alias(name) for name, column in _hash_columns().items())
    return materialize(
        docs.select("doc_id", word_count("text").alias("size"), *hash_columns)
    )


def _with_copy_counts(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    return docs.join(thresholds, "origin").withColumns(
        formulas(copies="repeats + int(draw < threshold)")
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the target per source and share, split into full `repeats` and a remainder in words (`wanted`)."""
    source_sizes = (
        doc_sizes.groupBy("origin")
        .agg(*named(source_size="sum(size)"))
        .withColumn("source", F.col("origin.source"))
    )
    sources = materialize(
        config.weights(source_sizes).selectExpr(
            "origin", "source_size", "greatest(weight, 0D) AS weight"
        )
    )
    cap = config.max_repeats * F.col("source_size")
    share_rates = (
        F.struct(
            F.lit(float(share)).alias("share"),
            F.lit(_solve_words_per_weight(sources, cap, share)).alias("rate"),
        )
        for share in config.shares
    )
    return (
        sources.select("*", F.inline(F.array(*share_rates)))
        .withColumn("target", F.least(F.col("rate") * F.col("weight"), cap))
        .withColumns(
            formulas(words="bigint(round(target))", whole="greatest(source_size, 1)")
        )
        .select(
            "origin",
            "share",
            "source_size",
            "target",
            *named(repeats="words div whole", wanted="words % whole"),
        )
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Solve for words per unit weight by water-filling: reallocate among uncapped sources until no more hit their cap."""
    rate = 0.0
    while True:
        is_capped = rate * F.col("weight") >= cap
        total_words, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (share * total_words - capped_words) / uncapped_weight)
            <= rate
        ):
            return rate
        rate = next_rate


def _compute_sampling_thresholds(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the targets with the hash `threshold` below which a source's documents total the `wanted` word count."""
    targets = _compute_source_targets(doc_sizes, config)
    pending_targets = targets.filter("wanted > 0").selectExpr(
        "origin", "share", "wanted", "0L AS parent"
    )
    candidate_docs = doc_sizes.filter("size > 0")
    resolved_dfs = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("draw", shift)
        histogram = candidate_docs.groupBy("origin", bucket.alias("bucket")).agg(
            *named(words="sum(size)", lowest="min(draw)", highest="max(draw)")
        )
        preceding_words_expr = f"sum(words) {over(['origin', 'share'], 'bucket', 'UNBOUNDED PRECEDING')} - words"
        boundary_buckets = materialize(
            histogram.withColumn("parent", F.shiftright("bucket", BUCKET_BITS))
            .join(pending_targets, ["origin", "parent"])
            .withColumns(formulas(wanted=f"wanted - ({preceding_words_expr})"))
            .filter("wanted >= 0 AND wanted < words")
        )
        resolved_dfs.append(boundary_buckets.filter("lowest = highest"))
        pending_targets = boundary_buckets.filter("lowest < highest").selectExpr(
            "origin", "share", "wanted", "bucket AS parent"
        )
        if pending_targets.isEmpty():
            break
        candidate_docs = materialize(
            candidate_docs.withColumn("parent", bucket).join(
                pending_targets, ["origin", "parent"], "semi"
            )
        )

    rounded_threshold = named(threshold="lowest + int(2 * wanted >= words)")
    thresholds = reduce(DataFrame.union, resolved_dfs).select(
        "origin", "share", *rounded_threshold
    )
    return materialize(
        targets.join(thresholds, ["origin", "share"], "left").fillna(0, "threshold")
    )
