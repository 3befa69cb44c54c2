"""Document quality classifier: boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcast.llm.boosted_trees import Forest, TreeSettings, fit_forest
from arrcast.llm.columns import text_or_empty
from arrcast.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.7


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: TreeSettings = TreeSettings(),
) -> Forest:
    """Train a binary `quality` classifier from labels (doc_id, quality) and documents (doc_id, text).

    The model is fitted on the driver using at most `max_rows` labelled documents, sampled by a hash of
    their ids; only their statistics are collected. All features are derived from the text.

    Labels with a null in either column or no matching document are ignored, and multiple labels for a
    document are averaged. Rows are deduplicated on (doc_id, text). If the labels contain only one class,
    every text gets that class's score; with no labels or no documents, every text is accepted.
    Texts may be of any length, and other columns are ignored.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            len(STATISTIC_NAMES) * np.arange(len(texts) + 1),
            compute_text_statistics(texts).ravel(),
        )

    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("draw"),
            "label",
            extract_features(_bytes("text")).alias("statistics"),
        )
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    return fit_forest(features, examples["label"].to_numpy(), settings)


def quality_score(text: Column | str, model: Forest) -> Column:
    """Return the predicted probability that the full text has quality 1. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_text_statistics(texts)))

    return score(_bytes(text))


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least `min_score`, preserving all columns and duplicates.

    Adds no columns, so names cannot collide, and requires no shuffle. Empty input gives empty output.
    """
    return docs.filter(quality_score("text", model) >= min_score)


def _bytes(text: Column | str) -> Column:
    return text_or_empty(text).cast("binary")
