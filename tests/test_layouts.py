"""Test read-optimized table layouts, write-time audit counts and atomic table replacement."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from arrcast.graph import LAYOUTS, Facts
from arrcast.jobs import checks
from arrcast.models import features
from arrcast.operators import skew
from arrcast.quality.audits import build_column_rule_conditions
from arrcast.sources import layouts
from arrcast.sources.deliveries import Sources
from arrcast.sources.layouts import Layout
from tests.support import assert_df_equal, count_scanned_rows, values

ALL_LAYOUTS = [
    Layout(),
    Layout(partition_by="part"),
    Layout(bucket_by=["id"]),
    Layout(lookup_by="id"),
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("layout", ALL_LAYOUTS)
def test_replace_is_atomic_and_keeps_previous_version_readable(
    spark, warehouse, layout
):
    def make_numbers(num_rows: int, id_expr: str = "id"):
        return spark.range(num_rows, numPartitions=4).selectExpr(
            f"{id_expr} AS id", "id % 2 AS part"
        )

    previous_df = warehouse.replace("numbers", make_numbers(3), layout)
    with pytest.raises(Exception, match="stopped by the test"):
        warehouse.replace(
            "numbers",
            make_numbers(100, "if(id = 70, raise_error('stopped by the test'), id)"),
            layout,
        )
    assert values(warehouse.read("numbers"), "id") == [0, 1, 2]
    warehouse.replace("numbers", warehouse.read("numbers").filter("id > 0"), layout)
    assert (values(previous_df, "id"), values(warehouse.read("numbers"), "id")) == (
        [0, 1, 2],
        [1, 2],
    )
    assert (
        warehouse.replace("numbers", make_numbers(0), layout).isEmpty()
        and warehouse.read("numbers").isEmpty()
    )
    assert (
        len(
            [
                entry
                for entry in Path(warehouse.path("numbers")).iterdir()
                if entry.is_dir()
            ]
        )
        == 2
    )


def test_table_with_hot_key_is_not_bucketed(
    spark, source_dir, warehouse, expected, monkeypatch
):
    monkeypatch.setattr(skew, "has_hot_key", lambda df, keys: True)
    facts = Facts(Sources(spark, source_dir)).store(
        published=["staged_usage"], warehouse=warehouse
    )
    assert not warehouse.description("staged_usage")["bucket_by"]
    assert (
        "partial_sum" in get_executed_plan(facts.usage_trend).rpartition("Exchange")[2]
    )
    assert_df_equal(facts.usage_trend, expected["usage_trend"])


def test_write_time_audit_counts_match_full_scan(spark, built):
    assert_df_equal(
        checks.audit_written_columns(built), checks.audit_columns(spark, built.read)
    )


@pytest.mark.parametrize("layout", ALL_LAYOUTS)
@pytest.mark.parametrize("count", [0, 20])
def test_injected_violations_are_counted_during_write(spark, warehouse, layout, count):
    invalid_exprs = (
        "id",
        "id % 2 AS part",
        "nullif(id, 3) AS mrr",
        "id AS health_score",
        "id - 2 AS new_arr",
        "'?' scenario",
    )
    df = spark.range(100).filter(f"id < {count}").distinct().selectExpr(*invalid_exprs)
    warehouse.replace("faulty", df, layout, build_column_rule_conditions(df))
    counts_df = checks.read_column_audit_counts(warehouse, ["faulty"])
    assert (
        values(counts_df, "failures") == ([1, 2, 10, 20] if count else [0] * 4)
        and not counts_df.inputFiles()
    )
    assert_df_equal(counts_df, checks.audit_columns(spark, warehouse.read, ["faulty"]))


def test_selective_key_lookup_skips_most_row_groups(
    spark, warehouse, configure, monkeypatch
):
    monkeypatch.setattr(layouts, "LOOKUP_ROW_GROUP_BYTES", 2**15)
    # Hash the IDs so that row group min/max statistics cannot prune anything.
    hashed_exprs = (
        "'co' || id % 3 AS company_id",
        "xxhash64(id) AS customer_id",
        "md5(string(id)) AS customer_name",
    )
    customers_df = spark.range(200_000, numPartitions=2).selectExpr("id", *hashed_exprs)
    stored_df = warehouse.replace(
        "customers", customers_df, LAYOUTS["staged_customers"]
    )
    part_files = Path(warehouse.location("customers")).glob("part-*")
    assert sum(pq.ParquetFile(path).num_row_groups for path in part_files) > 200

    configure("spark.sql.adaptive.enabled", "false")
    expected_df = customers_df.filter("id % 10000 = 0")
    actual_df = layouts.prefilter_by_keys(
        stored_df, expected_df.select("company_id", "customer_id")
    )
    assert count_scanned_rows(actual_df) < 200_000 / 4
    assert_df_equal(actual_df, expected_df)
    assert (
        layouts.prefilter_by_keys(stored_df, customers_df.select("customer_id")).count()
        == 200_000
    )
