from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from arrcast.llm import mixing, quality, queries
from arrcast.llm.text_statistics import compute_text_statistics
from arrcast.sources.scratch import materialize
from arrcast.sources.warehouse import create_small_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
    split_words,
)

BENCHMARK_TEXT = generate_text(5000, 40)
CLEAN_DOCS = [(i, generate_text(i, 100 + 3 * i), f"source{i % 3}") for i in range(150)]
# Synthetic low-quality text, duplicates of the longest clean documents, and documents containing the benchmark text.
LOW_QUALITY_DOCS = [
    (200 + i, generate_text(200 + i, 150).replace(" ", "$$$ "), "source0")
    for i in range(40)
]
DUPLICATE_DOCS = [
    (300 + i, CLEAN_DOCS[-1 - i % 2][1] + " end" * (i > 3), "source1") for i in range(6)
]
CONTAMINATED_DOCS = [
    (400 + i, f"{generate_text(400 + i, 200)} {BENCHMARK_TEXT}", "source2")
    for i in range(5)
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS[::2]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[::2]
    ]
    create_documents_df(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    ).write.parquet(f"{base_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{base_dir}/labels.parquet"
    )
    create_small_df(
        spark, [(0, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{base_dir}/benchmark.parquet")
    return str(base_dir)


def test_stages_produce_expected_rows_and_cli_writes_same_shards(
    spark, corpus_dir, tmp_path
):
    docs_df = queries.read_corpus_table(spark, corpus_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs[name] = Counter(
            collect_sorted_tuples(docs_df, "doc_id", "text", "source")
        )

    assert stage_outputs["quality"] == Counter(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert stage_outputs["near_dedup"] == Counter(CLEAN_DOCS + CONTAMINATED_DOCS)
    assert stage_outputs["decontamination"] == Counter(CLEAN_DOCS)
    assert (
        set(stage_outputs["mixing"]) <= set(CLEAN_DOCS)
        and max(stage_outputs["mixing"].values()) == 2
    )
    word_counts = {
        name: sum(len(split_words(row[1])) for row in rows.elements())
        for name, rows in stage_outputs.items()
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], rel=0.01
    )
    assert stage_outputs["sharding"] == stage_outputs["mixing"]

    corpus_pipeline.main([corpus_dir, str(tmp_path / "shards")])
    assert len(list(tmp_path.glob("shards/shard=*"))) == queries.NUM_SHARDS
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *docs_df.columns
    ) == collect_sorted_tuples(docs_df)


def get_expected_stage_output(
    stage_name: str, spark, corpus_dir: str, docs_df
) -> Counter:
    """Return the multiset of rows that a stage should output for the edge-case documents."""
    rows = collect_sorted_tuples(docs_df, "doc_id", "text", "source")
    if stage_name == "quality":
        statistics = compute_text_statistics(
            pa.array([(text or "").encode() for _, text, _ in rows])
        )
        scores = queries.fit_corpus_quality_model(spark, corpus_dir).probabilities(
            statistics
        )
        return Counter(
            row for row, score in zip(rows, scores) if score >= quality.MIN_SCORE
        )
    if stage_name == "near_dedup":
        return Counter({row for row in rows if split_words(row[1]) or row[0] == 1001})
    if stage_name == "mixing":
        report_rows = collect_sorted_tuples(
            mixing.build_mix_report(docs_df, queries.TRAINING_MIX),
            "doc_id",
            "source",
            "size",
            "copies",
        )
        copies_by_key = {tuple(key): count for *key, count in report_rows}
        return Counter(
            row
            for row in rows
            for _ in range(copies_by_key[row[0], row[2], len(split_words(row[1]))])
        )
    return Counter(rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents() + CLEAN_DOCS[:20]),
        "score",
        "root",
        "matches",
        "size",
        "item",
    )
    result_df = stage(spark, docs_df, corpus_dir)
    assert result_df.columns == docs_df.columns + ["shard", "slot"] * (
        name == "sharding"
    )
    assert Counter(
        collect_sorted_tuples(result_df, "doc_id", "text", "source")
    ) == get_expected_stage_output(name, spark, corpus_dir, docs_df)
    empty_df = stage(spark, materialize(docs_df.limit(0)), corpus_dir)
    assert empty_df.collect() == [] and empty_df.columns == result_df.columns
