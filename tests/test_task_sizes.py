"""Task count scales with input size so tasks stay bounded, regardless of the session's shuffle partition count."""

import pytest

from arrcast import graph
from arrcast.marts import revenue
from arrcast.operators import skew
from arrcast.sources.deliveries import Sources
from tests.support import assert_df_equal


def get_partition_sizes(df) -> list[int]:
    return [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def test_sum_by_month_partition_size_stays_bounded_with_4x_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revenue, "LINE_BYTES_PER_TASK", 2**13, raising=False)

    def get_monthly_partition_sizes(line_count: int) -> list[int]:
        columns = (
            "'acme' AS company_id",
            "xxhash64(id) AS customer_id",
            "0 AS earns_from",
            "11 AS earns_to",
        )
        path = str(tmp_path / f"{line_count} lines")
        spark.range(line_count, numPartitions=1).selectExpr(
            *columns, "1D AS mrr"
        ).write.parquet(path)
        return get_partition_sizes(
            revenue.sum_by_month(spark.read.parquet(path), ["mrr"])
        )

    baseline_sizes = get_monthly_partition_sizes(7000)
    scaled_sizes = get_monthly_partition_sizes(28_000)
    assert (sum(baseline_sizes), sum(scaled_sizes)) == (12 * 7000, 12 * 28_000)
    assert max(scaled_sizes) < 1.25 * max(baseline_sizes)


def test_staging_large_source_scales_partitions_and_buckets(
    spark, source_dir, warehouse, expected, monkeypatch
):
    monkeypatch.setitem(graph.BYTES_PER_TASK, "staged_usage", 2**12)
    facts = graph.Facts(Sources(spark, source_dir))
    assert (
        len(get_partition_sizes(facts.usage_trend))
        > spark.sparkContext.defaultParallelism
    )
    facts.store(published=["staged_usage"], warehouse=warehouse)
    assert (
        warehouse.description("staged_usage")["buckets"]
        > spark.sparkContext.defaultParallelism
    )
    assert_df_equal(facts.usage_trend, expected["usage_trend"])


def test_estimate_task_count_accounts_for_row_count_of_highly_compressed_input(
    spark, tmp_path
):
    lines_df = spark.range(400_000, numPartitions=1).selectExpr(
        "'acme' AS company_id", "id DIV 1000 AS customer_id"
    )
    lines_df.write.parquet(str(tmp_path / "packed"))
    assert (
        skew.estimate_task_count(spark.read.parquet(str(tmp_path / "packed")), 100_000)
        or 1
    ) >= 20
    lines_df.limit(5).write.csv(str(tmp_path / "text"))
    assert (
        skew.estimate_task_count(spark.read.csv(str(tmp_path / "text")), 100_000)
        is None
    )
