"""Check physical plans with automatic broadcast joins disabled, to simulate large tables on a cluster."""

import re
from pathlib import Path

import pytest

from arrcast.graph import CONFIDENCE_INPUTS, Marts
from arrcast.jobs.build import TABLE_KEYS
from arrcast.marts import staging
from arrcast.serving.dashboard import Dashboard
from arrcast.sources.deliveries import Sources
from tests.support import parse_date


@pytest.fixture
def sources(spark, source_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    return Sources(spark, source_dir)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_plans_have_no_cartesian_products_nested_loop_joins_or_python_udfs(
    sources, plan
):
    marts = Marts(sources)
    for name in TABLE_KEYS:
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas", plan(marts.read(name))
        ), name


@pytest.mark.parametrize(
    "name", ["customer_mrr", "usage_trend", "deal_features", "line_months"]
)
def test_unskewed_source_is_shuffled_once(sources, plan, name):
    assert plan(Marts(sources).read(name)).count("Exchange") == 1


def test_scans_prune_unused_columns(sources, plan):
    assert not re.search(
        "customer_name|industry|status", plan(Marts(sources).revenue_actuals)
    )


def test_intermediate_forecast_tables_exclude_customer_names(sources):
    marts = Marts(sources)
    assert not [
        name
        for name in CONFIDENCE_INPUTS
        if "customer_name" in marts.read(name).columns
    ]


def test_churn_risks_prunes_partitions_by_month(sources, built, plan):
    dashboard = Dashboard(built.read)
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ = 2025-10-01",
        plan(dashboard.churn_risks(parse_date("2025-10"))),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ = Subquery", plan(dashboard.churn_risks())
    )


def test_date_and_company_filters_are_pushed_down(sources, plan):
    physical_plan = plan(
        staging.stage_usage(
            sources.as_of(parse_date("2024-01")).of_company("acme")["usage_monthly"]
        )
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(loaded_at.*EqualTo\(company_id,acme\)",
        physical_plan,
    )
