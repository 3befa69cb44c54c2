"""Test each data quality check against input with a known number of injected violations."""

import logging
import shutil

import pytest

from arrcast.functions import formulas
from arrcast.jobs import checks
from arrcast.plans import quality
from arrcast.quality.audits import TESTED_TABLES
from arrcast.sources.deliveries import Sources
from tests.support import assert_df_equal, parse_date, values, write_sources
from tests.test_command_line import run
from tests.test_revenue_rules import SMB_SETTINGS, HEALTH_WEIGHTS, make_contract_term

# Rows to append to each table, as SQL expressions by column. Omitted columns are null, which violates no rule.
INJECTED_ROWS = {
    "scenario_forecast": [
        {"company_id": "'a'", "forecast_mrr_total": "-1"},
        {"company_id": "'b'"},
    ],
    "customer_bookings": [
        {"bookings_mrr": "-1"},
        {"bookings_arr": "-1"},
        {"bookings_arr": "0"},
    ],
    "bookings_vs_revenue": [
        {"bookings_arr": "-1", "recognized_arr": "-1"},
        {"recognized_arr": "-1"},
    ],
    "arr_price_quantity": [
        {"qty_total": "-1"},
        {"mrr": "-1"},
        {"prior_avg_price": "1", "mrr_delta": "99", "residual": "2.1"},
        {"prior_avg_price": "1", "mrr_delta": "99", "residual": "1.9"},
        {"mrr_delta": "99", "residual": "50"},
    ],
    "churn_watchlist": [{"current_arr": "-0.01"}],
    "forecast_coverage": [
        {"scenario": "'base'", "renewal_coverage_ratio": "-1"},
        {"scenario": "'base'", "new_logo_share": "-1"},
        {"scenario": "'upside'"},
    ],
    "reconciliation_checks": [
        {"arr_ok": "false"},
        {"arr_ok": "false", "forecast_ok": "false"},
    ],
    "renewal_forecast": [{"p_renew": "1.01"}, {"p_renew": "-0.01"}, {"p_renew": "1"}],
    "top_arr_movers": [{"mover_rank": "0"}, {"mover_rank": "11"}, {"mover_rank": "10"}],
    "line_months": [{"month": "DATE '2100-01-01'"}],
    "renewal_features": [
        {"renewal_month": "DATE '2100-01-01'"},
        {"renewal_month": "DATE '2099-12-01'"},
    ],
}
EXPECTED_FAILURES = {
    "forecast": 1,
    "forecast_scenarios": 2,
    "bookings": 2,
    "recognized": 2,
    "decomposition": 2,
    "residual": 1,
    "watchlist": 1,
    "coverage": 1,
    "coverage_scenarios": 1,
    "arr_balance": 2,
    "forecast_balance": 1,
    "p_renew": 2,
    "mover_rank": 2,
    "leakage": 1,
}


def make_reader_with_injected_rows(warehouse, injected_rows: dict[str, list[dict]]):
    def read(name: str):
        df = warehouse.read(name)
        for row in injected_rows.get(name, []):
            row_df = (
                warehouse.spark.range(1, numPartitions=1)
                .withColumns(formulas(**row))
                .drop("id")
            )
            df = df.unionByName(row_df, allowMissingColumns=True)
        return df

    return read


def test_business_rules_count_injected_violations(spark, built):
    results = (
        checks.audit_rules(spark, reader)
        for reader in (built.read, make_reader_with_injected_rows(built, INJECTED_ROWS))
    )
    baseline, injected = (
        dict(values(result, "test_name", "failures")) for result in results
    )
    assert set(INJECTED_ROWS) == set(TESTED_TABLES)
    assert {
        name: injected[name] - baseline[name] for name in injected
    } == EXPECTED_FAILURES


def test_detects_orphan_customer_id_in_mart(spark, built):
    orphan = {"company_id": "'nobody'", "customer_id": "1L", "bookings_arr": "1D"}
    reader = make_reader_with_injected_rows(built, {"customer_bookings": [orphan] * 2})
    results_df = checks.audit_columns(spark, reader, ["customer_bookings"])
    assert values(
        results_df.filter("NOT passed"), "column_name", "rule", "failures"
    ) == [("customer_id", "orphan", 2)]


def test_checks_continue_after_missing_and_corrupt_marts(spark, built, warehouse):
    shutil.copytree(
        built.root, warehouse.root, ignore=shutil.ignore_patterns("forecast_coverage")
    )
    with open(
        f"{warehouse.location('top_arr_movers')}/part-damaged.parquet", "w"
    ) as file:
        file.write("made up: not Parquet")
    assert run("test", warehouse) == 1
    rules_df = warehouse.read("rule_tests")
    is_unreadable = "test_name IN ('coverage', 'coverage_scenarios', 'mover_rank')"
    assert (
        values(rules_df.filter(is_unreadable), "failures", "passed")
        == [(None, False)] * 3
    )
    assert_df_equal(
        rules_df.filter(f"NOT {is_unreadable}"),
        checks.audit_rules(spark, built.read).filter(f"NOT {is_unreadable}"),
    )
    for results_table in ("key_tests", "column_tests"):
        failed_df = warehouse.read(results_table).filter("NOT passed")
        assert values(failed_df, "table_name") == [
            "forecast_coverage",
            "top_arr_movers",
        ]


def test_settings_checks_count_each_invalid_row_once(warehouse, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        segment_config=[
            SMB_SETTINGS,
            SMB_SETTINGS
            | {"renewal_baseline_p": float("nan"), "renewal_upside_add": 2.0},
        ],
        slippage_config=[{"segment_group": "mid_smb ", "stage": "Proposal"}],
        health_weights_config=[HEALTH_WEIGHTS | {"weight_crm": 0.6}],
        scenario_config=[{"scenario": "base"}, {}],
    )
    assert run("test-settings", warehouse, "--sources", source_dir) == 1
    assert warehouse.read("settings_tests").count() == 20
    assert values(
        warehouse.read("settings_tests").filter("NOT passed"),
        "table_name",
        "rule",
        "failures",
    ) == [
        ("health_weights_config", "range", 1),
        ("scenario_config", "missing", 1),
        ("segment_config", "range", 1),
        ("segment_config", "repeated", 2),
        ("slippage_config", "missing", 1),
        ("slippage_config", "unknown", 1),
    ]


def test_validation_logs_all_failures_and_applies_custom_targets(
    spark, warehouse, tmp_path, caplog
):
    source_dir = write_sources(
        tmp_path / "sources", customers=[{"company_id": f"co{i}"} for i in range(25)]
    )
    with caplog.at_level(logging.INFO, "arrcast"):
        checks.validate_sources(Sources(spark, source_dir), warehouse)
    assert (
        caplog.text.count("fails segment_mix") == 75
        and "75 failures in all" in caplog.text
    )

    targets_path = tmp_path / "targets.toml"
    for toml_text, exit_code in (
        ("segment_mix = { smb = 1 }", 0),
        ("segment_mix = { smb = 7 }", 2),
        ("segment_mx = 1", 2),
    ):
        targets_path.write_text(toml_text)
        assert (
            run(
                "validate",
                warehouse,
                "--sources",
                source_dir,
                "--targets",
                targets_path,
            )
            == exit_code
        )


@pytest.fixture(scope="module")
def ten_customers(tmp_path_factory) -> str:
    """Write sources where customer n has an MRR of 100 * n and a usage count of n. Customer 1 churns after 3 of 24 months."""
    stage_histories = [
        ["proposal", "discovery", "closed won"],
        ["closed lost"],
        ["closed lost"],
        ["proposal"],
    ]
    return write_sources(
        tmp_path_factory.mktemp("sources"),
        customers=[
            {
                "customer_id": n,
                "segment": "smb" if n <= 6 else "medium",
                "crm_health_input": n,
            }
            for n in range(1, 11)
        ],
        subscription_line_items=[
            make_contract_term(
                "2023-01-01",
                "2023-03-31" if n == 1 else "2024-12-31",
                customer_id=n,
                quantity=n,
            )
            for n in range(1, 11)
        ],
        opportunity_snapshots=[
            {
                "opportunity_id": deal_id,
                "snapshot_date": parse_date(f"2024-0{month}"),
                "stage": stage,
            }
            for deal_id, history in zip("abcd", stage_histories)
            for month, stage in enumerate(history, 1)
        ],
        usage_monthly=[
            {"customer_id": n, "usage_count": float(n)} for n in range(1, 11)
        ],
    )


@pytest.mark.parametrize(
    ("check", "columns", "rows"),
    [
        (
            quality.segment_mix_check,
            "segment share passed",
            [
                ("enterprise", 0.0, True),
                ("large", 0.0, False),
                ("medium", 0.4, False),
                ("smb", 0.6, True),
            ],
        ),
        (
            quality.logo_churn_check,
            "segment n_months at_risk churned annualized_rate",
            [("medium", 24, 4, 0, 0.0), ("smb", 24, 6, 1, 1 / 6 * 12 / 2)],
        ),
        (
            quality.concentration_check,
            "n_customers total_arr top5_share passed",
            [(9, 54 * 1200.0, 40 / 54, False)],
        ),
        (
            quality.deal_flow_check,
            "n_deals close_rate regression_share passed",
            [(4, 1 / 3, 0.25, True)],
        ),
        (
            quality.usage_signal_check,
            "usage_cv crm_usage_corr passed",
            [((82.5 / 9) ** 0.5 / 5.5, 1.0, False)],
        ),
    ],
)
def test_plausibility_checks_match_hand_computed_values(
    spark, ten_customers, check, columns, rows
):
    assert values(check(spark, ten_customers), *columns.split()) == list(
        map(pytest.approx, rows)
    )
