import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arrcast.llm import boosted_trees, quality, queries
from arrcast.llm.boosted_trees import TreeSettings, fit_forest
from arrcast.llm.quality import filter_by_quality, quality_score, train_quality_model
from arrcast.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from arrcast.sources.warehouse import create_small_df
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def prose_or_junk(number: int) -> tuple:
    """Return a document row with prose if `number` is odd, or synthetic low-quality text if it is even."""
    text = generate_text(number, 40 + number % 90)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        "buy " * (40 + number),
    ]
    return number, text if number % 2 else low_quality_texts[number % 3], "a"


def test_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(
        pa.array(["go go go NOW:\n1 # end.\n1 # end.", "", "end."])
    )
    actual = dict(zip(STATISTIC_NAMES, statistics[0].tolist()))
    expected = {
        "upper_case_bytes": 3 / 31,
        "symbol_bytes": 2 / 31,
        "mean_word_length": 2.2,
        "short_words": 0.7,
        "words_opening_with_a_letter": 0.6,
        "repeated_words": 0.5,
        "repeats_of_commonest_word": 0.2,
        "words_like_their_neighbour": 0.2,
        "repeated_phrases": 1 / 8,
        "repeated_lines": 1 / 3,
        "lines_ending_a_sentence": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not statistics[1].any()
    assert not any(
        value
        for name, value in zip(STATISTIC_NAMES, statistics[2])
        if name.startswith("repeat")
    )


def test_statistics_are_independent_of_batching():
    texts = [text or "" for _, text, _ in make_edge_case_documents()]
    unbatched = np.concatenate(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )
    assert np.array_equal(compute_text_statistics(pa.array(texts)), unbatched)


def test_forest_learns_interaction_and_vectorized_scores_match_tree_traversal():
    x = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((x[:, 0] > 0.3) ^ (x[:, 2] > -0.2)).astype(float)
    forest = fit_forest(x[:3000], labels[:3000], TreeSettings(feature_share=1.0))
    probabilities = forest.probabilities(x)
    assert np.mean((probabilities[3000:] > 0.5) == labels[3000:]) > 0.96

    for row, probability in zip(x[::400], probabilities[::400]):
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_filters_low_quality_documents_and_scores_edge_case_rows(spark, monkeypatch):
    training_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_forest",
        lambda *args: training_sizes.append(len(args[0])) or fit_forest(*args),
    )
    rows = [prose_or_junk(doc_id) for doc_id in range(400)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_documents()),
        "label",
        "score",
        "quality",
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (None, 1),
        (5, None),
        (7, 1),
        (9999, 0),
        (1001, 0),
    ]
    model = train_quality_model(
        docs_df, create_small_df(spark, labels, LABEL_SCHEMA), max_rows=200
    )
    assert training_sizes == [200]

    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(
        filtered_df.filter("doc_id BETWEEN 0 AND 399"), "doc_id", "text", "source"
    ) == sort_rows(rows[1::2])
    scores = dict(docs_df.select("text", quality_score("text", model)).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


@pytest.mark.parametrize(
    "labels, kept", [([], 6), ([(0, 1), (1, 1)], 6), ([(0, 0)], 0)]
)
def test_handles_empty_or_single_class_labels(spark, labels, kept):
    docs_df = create_documents_df(spark, map(prose_or_junk, range(6)))
    assert (
        filter_by_quality(
            docs_df,
            train_quality_model(docs_df, create_small_df(spark, labels, LABEL_SCHEMA)),
        ).count()
        == kept
    )


def test_holdout_accuracy_on_sample_corpus(spark, larger_source_dir, sample_rows):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, larger_source_dir).collect()
    }
    assert len(scores) == len(sample_rows("documents", "doc_id"))
    for doc_id, row in scores.items():
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2,
            row.score >= 0.7,
        )
    for class_label in (0, 1):
        class_rows = [
            scores[doc_id]
            for doc_id, label in sample_rows("labels", "doc_id", "quality")
            if label == class_label
        ]
        assert (
            np.mean(
                [row.predicted == class_label for row in class_rows if row.held_out]
            )
            >= 0.9
        )


def test_holdout_labels_and_metadata_columns_do_not_affect_scores(
    spark, source_dir, tmp_path
):
    flipped_label = F.expr(f"if({queries.HOLDOUT_FILTER}, 1 - quality, quality)")
    column_overrides = {
        "labels": {"quality": flipped_label},
        "documents": {"lang": F.lit("x"), "source": F.lit("y")},
    }
    for table_name, columns in column_overrides.items():
        modified_df = queries.read_corpus_table(
            spark, source_dir, table_name
        ).withColumns(columns)
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert collect_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(queries.quality_scores(spark, source_dir))


@pytest.mark.parametrize("seed", range(3))
def test_histogram_tree_matches_exhaustive_split_search(seed):
    rng = np.random.default_rng(seed)
    settings = TreeSettings(depth=3, bins=8)
    binned = rng.integers(0, 8, (4, 300))
    gradients = rng.normal(size=300)
    hessians = rng.uniform(0.1, 0.25, 300)

    def score_node(mask: np.ndarray) -> float:
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + settings.l2)

    def compute_leaf_values(mask: np.ndarray, depth: int) -> np.ndarray:
        if depth == 0:
            return (
                mask
                * -settings.learning_rate
                * gradients[mask].sum()
                / (hessians[mask].sum() + settings.l2)
            )
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in binned
            for threshold in range(8)
        ]
        return sum(
            compute_leaf_values(child_mask, depth - 1)
            for child_mask in max(splits, key=lambda split: sum(map(score_node, split)))
        )

    *_, leaves, leaf_indices = boosted_trees._grow_tree(
        binned, gradients, hessians, settings
    )
    np.testing.assert_allclose(
        leaves[leaf_indices], compute_leaf_values(np.ones(300, bool), settings.depth)
    )


def test_empty_input_trains_accept_all_model_and_returns_no_rows(spark):
    model = train_quality_model(
        create_documents_df(spark, []), create_small_df(spark, [(1, 0)], LABEL_SCHEMA)
    )
    assert filter_by_quality(create_documents_df(spark, []), model).isEmpty()
    assert filter_by_quality(
        create_documents_df(spark, make_edge_case_documents(10)), model
    ).count() == len(make_edge_case_documents(10))
