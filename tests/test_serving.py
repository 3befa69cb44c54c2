"""Test dashboard views, extracts and the report against a built warehouse."""

import pyarrow.compute as pc
import pytest

from arrcast.errors import MissingTableError
from arrcast.jobs import checks
from arrcast.quality import audits, rules
from arrcast.serving.dashboard import Dashboard
from arrcast.sources.warehouse import create_small_df
from tests.support import parse_date, values

MONTH = parse_date("2025-10")


def make_single_table_reader(table, **filters):
    for column, value in filters.items():
        table = table.filter(pc.field(column) == value)
    assert table.num_rows > 0
    return table


def make_reader_without(warehouse, missing_table: str):
    def read(name: str):
        if name == missing_table:
            raise MissingTableError(name)
        return warehouse.read(name)

    return read


def test_month_pickers_and_samples(built, expected):
    dashboard = Dashboard(built.reader())
    assert [row.month for row in dashboard.months().collect()] == sorted(
        expected["month_spine"]["month"].to_pylist(), reverse=True
    )
    assert set(values(dashboard.churn_risks(), "month")) == {
        dashboard.months("churn_watchlist").first().month
    }
    assert values(dashboard.timeseries(2, until=MONTH), "month") == [
        parse_date("2025-09"),
        MONTH,
    ]
    assert dashboard.sample("arr_waterfall").count() == 100


def test_timeseries_without_intervals_has_null_bounds(built):
    series_df = Dashboard(make_reader_without(built, "forecast_intervals")).timeseries(
        1
    )
    assert values(series_df, "forecast_lower", "forecast_upper") == [(None, None)]


def test_unreadable_mart_fails_only_its_own_checks(spark, built):
    results_df = checks.check_dashboard_data(
        spark, make_reader_without(built, "arr_waterfall")
    )
    assert values(results_df.filter("passed"), "check_name") == ["forecast", "summary"]
    assert results_df.count() == 4


def test_quality_checks_detect_rule_and_key_violations(spark):
    df = create_small_df(spark, [(1, 0.5), (1, 1.5), (None, None)], "k int, p double")
    assert values(rules.get_violating_rows(df, rules.probability("p")), "p") == [1.5]
    assert values(rules.find_repeated_keys(df, ["k"]), "k", "row_count") == [(1, 2)]
    assert tuple(audits.count_key_violations(df, ["k"]).first()) == (1, 1, False)
