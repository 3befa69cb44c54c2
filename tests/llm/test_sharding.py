import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrcast.errors import InvalidInputError
from arrcast.llm import queries, sharding
from arrcast.llm.sharding import (
    ITEMS_PER_TASK,
    SHARDS_PER_TASK,
    pack_vectors,
    stored_size_bytes,
    with_shards,
)
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_tuples,
    add_conflicting_columns,
)


def collect_and_validate_layout(sharded_df) -> pd.DataFrame:
    """Collect the rows, asserting that slots are contiguous and duplicate texts are adjacent within one shard."""
    rows = sharded_df.withColumns(
        {"bytes": stored_size_bytes("text"), "text": F.coalesce("text", F.lit(""))}
    ).toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )
    groups = rows.groupby("text")
    assert (groups.shard.nunique() == 1).all() and (
        groups.slot.max() - groups.slot.min() + 1 == groups.size()
    ).all()
    return rows


def pack_into_empty_bins(loads: np.ndarray, num_bins: int) -> np.ndarray:
    return pack_vectors(
        loads,
        sharding.residual_capacity(
            np.zeros((num_bins, 3), int), loads.sum(axis=0), loads
        ),
    )


def test_packing_pairs_complementary_loads():
    loads = np.array([[10, 90, 1], [10, 10, 9], [10, 90, 1], [10, 10, 9]])
    assignments = pack_into_empty_bins(loads, 2)
    assert (
        loads[assignments == 0].sum(axis=0).tolist()
        == loads[assignments == 1].sum(axis=0).tolist()
    )


@pytest.mark.parametrize("seed", range(5))
def test_packing_matches_reference_dot_product_heuristic(seed):
    loads = np.random.default_rng(seed).integers(1, 10**6, (150, 3))
    num_bins = 2 + seed
    demands = loads / (loads.sum(axis=0) / num_bins)
    pending = sharding._packing_order(demands, num_bins).tolist()
    capacity = [[1.0] * 3 for _ in range(num_bins)]
    expected = {}
    while pending:
        remaining_demand, item = demands[pending].sum(axis=0), pending.pop(0)
        scores = {
            bin_id: sum(
                free * demand / remaining**2
                for free, demand, remaining in zip(
                    capacity[bin_id], demands[item], remaining_demand
                )
            )
            for bin_id in range(num_bins)
            if capacity[bin_id][0] >= demands[item][0]
        }
        scores = scores or {bin_id: capacity[bin_id][0] for bin_id in range(num_bins)}
        expected[item] = best_bin = max(scores, key=scores.get)
        primary, *secondary = (
            free - demand for free, demand in zip(capacity[best_bin], demands[item])
        )
        capacity[best_bin] = [primary, *(max(free, 0) for free in secondary)]
    assert dict(enumerate(pack_into_empty_bins(loads, num_bins).tolist())) == expected


@given(
    st.lists(
        st.tuples(*(st.integers(min_value, 10**4) for min_value in (1, 0, 1))),
        min_size=1,
    ),
    st.integers(1, 8),
)
def test_bins_differ_by_at_most_the_largest_load(loads, num_bins):
    loads = np.array(loads)
    assert (
        np.ptp(
            np.bincount(pack_into_empty_bins(loads, num_bins), loads[:, 0], num_bins)
        )
        <= loads[:, 0].max()
    )


def test_oversized_items_stay_unassigned_without_overfill():
    loads = np.array([[9, 1, 1], [5, 1, 1], [3, 1, 1]])
    capacity = np.array([[4.0, 2, 2], [6, 2, 2]])
    assert pack_vectors(loads, capacity, overfill=False).tolist() == [
        sharding.UNASSIGNED_SHARD,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "groups, shards",
    [
        (ITEMS_PER_TASK, 16),
        (ITEMS_PER_TASK + 1, 16),
        (30_000, SHARDS_PER_TASK),
        (30_000, SHARDS_PER_TASK + 1),
    ],
)
def test_shards_differ_by_at_most_the_largest_group_at_any_size(spark, groups, shards):
    docs = spark.range(groups).selectExpr(
        "id AS doc_id", "id || repeat(' x', int(pow(1.3, id % 20))) AS text"
    )
    rows = collect_and_validate_layout(with_shards(docs, shards))
    shard_sizes = rows.groupby("shard").bytes.sum()
    assert (
        len(rows) == groups
        and len(shard_sizes) == shards
        and np.ptp(shard_sizes) <= rows.bytes.max()
    )


def test_scatter_keeps_slots_contiguous_and_separates_duplicates(spark):
    rows = [(doc_id, f"text {doc_id}", "a") for doc_id in range(300)] * 2
    layout = with_shards(create_documents_df(spark, rows), 3, scatter=True).toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in layout.groupby("shard").slot
    )
    duplicates = layout.groupby("text")
    assert (duplicates.shard.nunique() == 1).all() and duplicates.slot.agg(
        np.ptp
    ).min() > 60


@pytest.mark.parametrize("items_per_task", [2000, 100_000])
def test_all_load_dimensions_are_balanced_at_any_task_size(
    spark, many_tasks, items_per_task
):
    docs = spark.range(45_000).selectExpr(
        "id AS doc_id",
        "least(id, 44000) || repeat('x', int(pow(1.4, least(id, 44000) % 20))) AS text",
        "id % 77 AS n",
    )
    rows = collect_and_validate_layout(with_shards(docs, 5, F.col("n"), items_per_task))
    loads = rows.groupby("shard").agg({"bytes": "sum", "n": "sum", "slot": "count"})
    assert (
        list(loads.index) == list(range(5)) and (loads.max() / loads.min() < 1.02).all()
    )


def test_shard_count_above_per_task_limit(spark, many_tasks):
    num_shards = 2 * SHARDS_PER_TASK + 5
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "id || repeat('x', int(id % 300)) AS text", "id % 77 AS n"
    )
    rows = collect_and_validate_layout(with_shards(docs, num_shards, F.col("n")))
    loads = rows.groupby("shard").agg({"bytes": "sum", "n": "sum", "slot": "count"})
    assert (
        list(loads.index) == list(range(num_shards))
        and np.ptp(loads.bytes) <= rows.bytes.max()
    )
    assert (loads.max() / loads.min() < 1.1).all()

    small_layout = collect_and_validate_layout(
        with_shards(
            create_documents_df(spark, make_edge_case_documents(100)), num_shards
        )
    )
    assert sorted(set(small_layout.shard)) == list(range(small_layout.text.nunique()))


@pytest.mark.parametrize(
    "common, even_shards", [("", 8), ("y" * 200, 7)], ids=["small", "large"]
)
def test_shards_stay_balanced_with_a_skewed_group(spark, common, even_shards):
    rows = [
        (n, common if n % 3 == 0 else f"{n} {'x' * (n % 400)}", "a")
        for n in range(3000)
    ]
    shard_sizes = (
        collect_and_validate_layout(with_shards(create_documents_df(spark, rows), 8))
        .groupby("shard")
        .bytes.sum()
    )
    assert np.ptp(shard_sizes.sort_values()[:even_shards]) <= 1000


def test_grouping_by_doc_id_spreads_duplicates_across_shards(spark):
    sharded_df = with_shards(
        create_documents_df(spark, [(doc_id, "same", "a") for doc_id in range(40)]),
        4,
        group=F.col("doc_id"),
    )
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(10)
    ]


def test_edge_case_layout_is_independent_of_partitioning(spark):
    rows = make_edge_case_documents()
    sharded_df = with_shards(
        add_conflicting_columns(
            create_documents_df(spark, rows), "item", "piece", "Shard", "slot"
        ),
        3,
    )
    assert len(collect_and_validate_layout(sharded_df)) == len(rows)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "source",
        "row",
        "a.b",
        "item",
        "piece",
        "shard",
        "slot",
    ]
    repartitioned_df = with_shards(create_documents_df(spark, rows[::-1], 5), 3)
    assert collect_sorted_tuples(
        sharded_df, *repartitioned_df.columns
    ) == collect_sorted_tuples(repartitioned_df)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert with_shards(create_documents_df(spark, []), 4).collect() == []
    with pytest.raises(InvalidInputError):
        with_shards(create_documents_df(spark, []), 0)


def test_shard_layout_query_on_sample_corpus(spark, larger_source_dir, sample_rows):
    texts = {
        doc_id: text.encode()
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    report_df = queries.shard_layout(spark, larger_source_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert collect_sorted_tuples(report_df.drop("shard", "slot")) == sort_rows(expected)
    rows = collect_and_validate_layout(
        report_df.join(
            queries.read_corpus_table(spark, larger_source_dir, "documents"), "doc_id"
        )
    )
    shard_sizes = rows.groupby("shard").bytes.sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() / shard_sizes.min() < 1.01
    )
