"""Test that streams and incremental merges converge to the batch result regardless of batching or interruptions."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from arrcast.jobs.incremental import IncrementalActuals, merge_usage
from arrcast.sources import scratch
from arrcast.sources.deliveries import Sources
from arrcast.streaming import corrections
from tests.awkward import write_edge_case_sources
from tests.support import (
    parse_date,
    parse_utc_timestamp,
    create_raw_arrow_table,
    count_scanned_rows,
    values,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_edge_case_sources(tmp_path_factory.mktemp("sources"), seed=2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to a source table's landing directory."""

    def write_batch(source: str, batch: pa.Table) -> Sources:
        landing_dir = tmp_path / "inbox" / f"{source}.parquet"
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            batch, landing_dir / f"delivery-{len(list(landing_dir.iterdir()))}.parquet"
        )
        return Sources(spark, str(landing_dir.parent))

    return write_batch


def test_correction_deletes_months_and_replay_does_not_restore_them(warehouse, deliver):
    source = "subscription_line_items"
    correction = {
        "contract_end_date": parse_date("2024-01-31"),
        "quantity": 2,
        "loaded_at": parse_utc_timestamp("2025-06-01"),
    }
    for rows, expected_mrr in [
        ([{}], [100.0] * 3),
        ([correction], [200.0]),
        ([{}], [200.0]),
    ]:
        mrr_df = corrections.live_customer_mrr(
            deliver(source, create_raw_arrow_table(source, *rows)), warehouse
        ).catch_up()
        assert values(mrr_df, "mrr") == expected_mrr


def test_csv_stream_raises_and_clears_usage_alert(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox" / "usage_monthly.csv"
    landing_dir.mkdir(parents=True)
    alert_stream = corrections.live_usage_alerts(
        Sources(spark, str(landing_dir.parent), "csv"), warehouse
    )
    query = alert_stream.follow("1 second")

    def ingest_and_get_alerts(loaded_at: str, usage_by_month: dict[int, int]) -> list:
        lines = [
            f"acme,2024-0{month}-01,1,feature_a,{count},1,{loaded_at}"
            for month, count in usage_by_month.items()
        ]
        csv_path = tmp_path / f"{loaded_at}.csv"
        csv_path.write_text(
            "\n".join(
                [",".join(create_raw_arrow_table("usage_monthly").column_names), *lines]
            )
        )
        (landing_dir / csv_path.name).hardlink_to(csv_path)
        query.processAllAvailable()
        return values(alert_stream.table.read(), "month", "usage_per_user")

    try:
        assert ingest_and_get_alerts("2024-04-01", {1: 100, 2: 100, 3: 50}) == [
            (parse_date("2024-03"), 50.0)
        ]
        assert ingest_and_get_alerts("2024-05-01", {4: 60}) == [
            (parse_date("2024-04"), 60.0)
        ]
        assert ingest_and_get_alerts("2024-05-02", {1: 1, 2: 60}) == []
    finally:
        query.stop()


def test_usage_merge_for_many_customers_scans_only_affected_months(
    spark, warehouse, configure, monkeypatch
):
    def make_events(first_id: int, month_offset_expr: str, events_per_customer: int):
        return spark.range(first_id, first_id + 5000 * events_per_customer).selectExpr(
            *(
                "id AS event_id",
                "'co' || id % 40 AS company_id",
                "id % 5000 AS customer_id",
                "1L AS user_id",
            ),
            f"timestamp(add_months(DATE '2024-01-15', int({month_offset_expr}))) AS event_ts",
            *("'feature_a' AS feature_key", "1 AS event_count"),
        )

    merge_usage(make_events(0, "id div 5000", 24), warehouse)
    materialized_dfs = []
    original_stored = scratch._stored
    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, folder: materialized_dfs.append(df) or original_stored(df, folder),
    )
    usage_df = merge_usage(
        make_events(10**6, "23", 1).union(
            make_events(2 * 10**6, "3", 1).filter("customer_id = 0")
        ),
        warehouse,
    )
    assert values(usage_df.groupBy("usage_count").count(), "usage_count", "count") == [
        (1.0, 114_999),
        (2.0, 5001),
    ]
    configure("spark.sql.adaptive.enabled", "false")
    assert 5001 <= count_scanned_rows(materialized_dfs[0]) < 24 * 5000 / 10
