"""Scan partitions that feed a large shuffle are bounded in size. All test data is synthetic."""

import pytest

from arrcast import graph
from arrcast.operators import skew
from arrcast.sources.deliveries import Sources

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def write_usage(spark, folder, num_rows: int) -> Sources:
    usage_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "'acme' AS company_id",
        "DATE '2024-01-01' AS month",
        "xxhash64(id) AS customer_id",
        "'feature_a' AS feature_key",
        "double(id) AS usage_count",
        "1 AS active_users",
        "TIMESTAMP '2024-02-01' AS loaded_at",
    )
    usage_df.write.option("parquet.block.size", 2**13).parquet(
        str(folder / "usage_monthly.parquet")
    )
    return Sources(spark, str(folder))


def get_max_partition_size(df) -> int:
    return max(
        count
        for _, count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )


@pytest.fixture
def small_tasks(monkeypatch, configure):
    configure(MAX_PARTITION_BYTES_KEY, "128m")
    monkeypatch.setattr(skew, "SCANNED_BYTES_PER_TASK", 2**16, raising=False)


@pytest.mark.parametrize("hot", [False, True])
def test_scan_partition_size_stays_bounded_when_input_quadruples(
    spark, tmp_path, monkeypatch, small_tasks, hot
):
    monkeypatch.setattr(skew, "has_hot_key", lambda df, keys: hot)
    monkeypatch.setitem(graph.BYTES_PER_TASK, "staged_usage", 2**14)

    def measure_max_scan_size(num_rows: int) -> int:
        sources = write_usage(spark, tmp_path / str(num_rows), num_rows)
        assert graph.Facts(sources).staged_usage.count() == num_rows
        return get_max_partition_size(sources["usage_monthly"])

    small_input_max = measure_max_scan_size(15_000)
    large_input_max = measure_max_scan_size(60_000)
    assert large_input_max < 1.25 * small_input_max < 15_000


def test_stored_table_is_scanned_in_bounded_partitions_before_sort(
    spark, tmp_path, monkeypatch, small_tasks
):
    monkeypatch.setattr(skew, "SORTED_BYTES_PER_TASK", 2**14)
    usage_df = write_usage(spark, tmp_path, 20_000)["usage_monthly"]
    (repartitioned_df,) = skew.repartition_for_sort(
        ["customer_id"], usage_df.selectExpr("*", "spark_partition_id() AS reader")
    )
    scan_sizes = [
        count for _, count in repartitioned_df.groupBy("reader").count().collect()
    ]
    assert sum(scan_sizes) == 20_000 > 2 * max(scan_sizes)


@pytest.mark.parametrize(
    ("chosen", "tasks"), [("1m", 1000), ("128m", None), ("128m", 2)]
)
def test_max_partition_bytes_is_unchanged_when_already_lower_or_table_is_small(
    spark, configure, chosen, tasks
):
    configure(MAX_PARTITION_BYTES_KEY, chosen)
    skew.repartition_by_keys(spark.range(10), ["id"], tasks)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == chosen
