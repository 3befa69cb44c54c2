from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrcast.errors import InvalidInputError
from arrcast.llm import queries
from arrcast.llm.mixing import MixConfig, build_mix_report, mix_documents, named_weights
from tests.llm.support import (
    create_documents_df,
    get_final_plan,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_tuples,
    add_conflicting_columns,
    split_words,
)


def compute_training_targets(rows) -> dict:
    """Compute the expected target word count for each source.

    A budget of 150% of the corpus is split using the repeating weights 3, 1, 2. Each source is
    capped at twice its size, and the excess is redistributed among the remaining sources.
    """
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    names = sorted(word_counts, key=lambda name: (name is None, name))
    weights, budget, targets = (
        dict(zip(names, [3, 1, 2] * len(names))),
        1.5 * sum(word_counts.values()),
        {},
    )
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * word_counts[name]
            for name, allocation in allocations.items()
            if allocation > 2 * word_counts[name]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        budget -= sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_training_mix(report, rows):
    report = report.collect()
    assert sort_rows((row.doc_id, row.size) for row in report) == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for source, target in compute_training_targets(rows).items():
        source_rows = [row for row in report if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )


def test_targets_match_hand_computed_values(spark):
    rows = [
        (0, "w " * 10, "small"),
        (1, "w " * 30, None),
        (2, "w " * 100, "large"),
        (3, "w " * 60, "unweighted"),
    ]
    config = MixConfig(
        named_weights({"small": 2, None: 1, "large": 1}),
        shares=(0.1, 1, 9),
        max_repeats=2,
    )
    report_rows = (
        build_mix_report(create_documents_df(spark, rows), config)
        .orderBy("share", "doc_id")
        .collect()
    )
    assert [row.target for row in report_rows] == [
        10,
        5,
        5,
        0,
        20,
        60,
        120,
        0,
        20,
        60,
        200,
        0,
    ]


def test_threshold_sampling_matches_hash_sort_and_mixes_are_nested(spark, many_tasks):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 17)) AS text",
        "string(id % 3 > 0) AS source",
    )
    report_pdf = build_mix_report(
        docs_df,
        MixConfig(
            named_weights({}, otherwise=1), shares=(0.2, 0.21, 1.3), max_repeats=3
        ),
    ).toPandas()
    hashes_pdf = docs_df.select(
        "doc_id", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 4).alias("draw")
    ).toPandas()
    for _, group in (
        report_pdf.merge(hashes_pdf).sort_values("draw").groupby(["source", "share"])
    ):
        full_repeats, remainder = divmod(
            int(group.target.iloc[0] + 0.5), group.source_size.iloc[0]
        )
        has_extra_copy = group["size"].cumsum() - group["size"] / 2 <= remainder
        assert (
            group.taken.tolist()
            == (group["size"] * (full_repeats + has_extra_copy)).tolist()
        )
    copies = report_pdf.pivot(index="doc_id", columns="share", values="copies")
    assert (copies[0.2] <= copies[0.21]).all() and (copies[0.21] <= copies[1.3]).all()


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = (
        make_edge_case_documents(3000)
        + [(n, "w " * n, ["a", "b", "Z", None][n % 4]) for n in range(200)]
        + [(9, "", "empty")]
    )
    report_df = build_mix_report(
        create_documents_df(spark, rows, 1), queries.TRAINING_MIX
    )
    assert_training_mix(report_df, rows)

    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows, 7), "size", "draw", "copies", "share"
    )
    mixed_df = mix_documents(docs_df, queries.TRAINING_MIX)
    expected = [
        (row.doc_id, row.source, "copies")
        for row in report_df.collect()
        for _ in range(row.copies)
    ]
    assert mixed_df.columns == docs_df.columns and collect_sorted_tuples(
        mixed_df, "doc_id", "source", "copies"
    ) == sort_rows(expected)
    assert "Python" not in get_final_plan(mixed_df) and "Sort" not in get_final_plan(
        mixed_df
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_training_mix(
        build_mix_report(create_documents_df(spark, rows), queries.TRAINING_MIX), rows
    )


def test_rejects_negative_share():
    with pytest.raises(InvalidInputError):
        MixConfig(named_weights({}), shares=(-1,))


def test_report_on_sample_corpus(spark, larger_source_dir, sample_rows):
    rows = sample_rows("documents", "doc_id", "text", "source")
    assert_training_mix(queries.source_mix(spark, larger_source_dir), rows)
