"""Test point-in-time results that depend on a row's load time: segment history and forecast backtests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from arrcast.jobs import catalog, segment_history
from arrcast.jobs.segment_history import merge_segment_history
from arrcast.marts.replay import backtest_new_business
from tests.small_business import SETTINGS, with_loaded_at
from tests.support import parse_date, parse_utc_timestamp, create_raw_df, values

BACKTEST_TABLE = "new_business_backtest"


def test_late_arriving_older_version_splits_period(spark, warehouse):
    def merge_batch(customers: list[dict], *lines: dict) -> list:
        batch = create_raw_df(spark, "customers", *customers), create_raw_df(
            spark, "subscription_line_items", *lines
        )
        return values(
            merge_segment_history(*batch, warehouse),
            "period_number",
            "segment",
            "valid_to",
            "total_mrr",
        )

    assert merge_batch(
        with_loaded_at("2024-01-15", {})
        + with_loaded_at("2024-02-20", {"segment": "SMB"}),
        {},
    ) == [(1, "smb", None, 300.0)]
    periods = merge_batch(with_loaded_at("2024-02-01", {"segment": "Large"}))
    assert [
        (period_number, segment, mrr) for period_number, segment, _, mrr in periods
    ] == [
        (1, "smb", 100.0),
        (2, "large", 100.0),
        (3, "smb", 100.0),
    ]
    assert periods[0][2].timestamp() == parse_utc_timestamp("2024-02-01").timestamp()
    actuals_df = catalog.read_current_table(warehouse, segment_history.ACTUALS_TABLE)
    assert values(actuals_df, "month", "segment") == [
        (parse_date(f"2024-0{n}"), segment) for n, segment, *_ in periods
    ]


def test_backtest_forecast_ignores_rows_loaded_on_or_after_run_date(spark):
    snapshots = [
        *with_loaded_at("2024-01-31T23:59:59", {}, {"opportunity_id": "lost"}),
        *with_loaded_at("2024-02-01", {"amount": 2400.0}),
        *with_loaded_at(
            "2024-02-20",
            {
                "opportunity_id": "lost",
                "snapshot_date": parse_date("2024-02-15"),
                "stage": "Closed_Lost",
            },
        ),
        *with_loaded_at("2024-02-25", {"opportunity_id": "lost", "amount": 1.0}),
        *with_loaded_at(
            "2024-04-01",
            {
                "snapshot_date": parse_date("2024-03-31"),
                "stage": "closed won",
                "amount": 600.0,
            },
        ),
    ]
    config_dfs = (
        create_raw_df(spark, name, *SETTINGS[name])
        for name in ("stage_probability_config", "scenario_config")
    )
    backtest_df = backtest_new_business(
        create_raw_df(spark, "opportunity_snapshots", *snapshots), *config_dfs
    )
    assert values(
        backtest_df.filter("scenario = 'base'"), "run_date", *backtest_df.columns[3:]
    ) == [
        (parse_date("2024-02"), 2, 1, 1, 80.0, 80.0, 50.0, 0.625),
        (parse_date("2024-03"), 1, 1, 0, 80.0, 80.0, 50.0, 0.625),
    ]
