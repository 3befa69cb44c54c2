"""Test the revenue and forecast rules on cases small enough to verify by hand."""

import pytest

from arrcast.graph import Marts
from arrcast.marts import (
    deals,
    health,
    reliability,
    revenue,
    staging,
    summary,
    telemetry,
)
from arrcast.sources.deliveries import Sources
from arrcast.sources.warehouse import create_small_df
from tests.support import (
    parse_date,
    parse_utc_timestamp,
    create_raw_df,
    values,
    write_sources,
)

SMB_SETTINGS = {
    "segment": "smb",
    "segment_group": "mid_smb",
    "renewal_baseline_p": 0.8,
    "renewal_upside_add": 0.3,
    "renewal_downside_sub": 0.1,
    "expansion_growing_uplift_pct": 0.02,
    "expansion_flat_uplift_pct": 0.01,
    "expansion_declining_uplift_pct": -0.01,
}
HEALTH_WEIGHTS = {
    "segment_group": "mid_smb",
    "weight_crm": 0.5,
    "weight_usage": 0.3,
    "weight_trend": 0.2,
    "default_crm_if_null": 0.4,
}
SCENARIOS = [
    {"scenario": "base"},
    {
        "scenario": "upside",
        "stage_probability_adjustment": 0.05,
        "expansion_adjustment": 0.01,
    },
    {
        "scenario": "downside",
        "stage_probability_adjustment": -0.07,
        "expansion_adjustment": -0.5,
    },
]


@pytest.fixture
def model(spark, tmp_path):
    return lambda **tables: Marts(Sources(spark, write_sources(tmp_path, **tables)))


def make_contract_term(start: str, end: str, **overrides) -> dict:
    return {
        "contract_id": start,
        "contract_start_date": parse_date(start),
        "contract_end_date": parse_date(end),
    } | overrides


def test_deduplication_keeps_latest_record_including_nulls(spark):
    latest = {
        "customer_name": None,
        "segment": "LARGE",
        "loaded_at": parse_utc_timestamp("2025-02-01"),
    }
    staged_df = staging.stage_customers(
        create_raw_df(spark, "customers", latest, {}, latest, {"company_id": "other"})
    )
    assert values(staged_df, "company_id", "customer_name", "segment_group") == [
        ("acme", None, "enterprise_large"),
        ("other", "Customer", "mid_smb"),
    ]


def test_usage_deduplication_breaks_ties_by_greatest_raw_month_then_feature_key(spark):
    raw_df = create_raw_df(
        spark,
        "usage_monthly",
        {"usage_count": 1.0},
        {
            "usage_count": 2.0,
            "month": parse_date("2024-01-31"),
            "feature_key": "FEATURE_A",
        },
        {
            "usage_count": 3.0,
            "month": parse_date("2024-01-31"),
            "feature_key": "Feature_A",
        },
    )
    assert values(
        staging.stage_usage(raw_df), "month", "feature_key", "usage_count"
    ) == [(parse_date("2024-01"), "feature_a", 3.0)]


def test_annual_line_is_prorated_monthly_and_capped_at_five_years(spark):
    line = make_contract_term(
        "2020-01-20",
        "2026-01-19",
        billing_frequency="Annual",
        quantity=2,
        unit_price=1200.0,
        discount_pct=0.25,
    )
    months = values(
        revenue.line_months(
            staging.stage_lines(create_raw_df(spark, "subscription_line_items", line))
        ),
        "month",
        "mrr",
    )
    assert (len(months), months[0], months[-1]) == (
        60,
        (parse_date("2020-01"), 150.0),
        (parse_date("2024-12"), 150.0),
    )


def test_arr_bridge_uses_calendar_months_and_churn_rates_count_gaps(model):
    prices = {
        "2024-01": 100.0,
        "2024-02": 200.0,
        "2024-03": 50.0,
        "2024-05": 50.0,
        "2024-06": 50.0,
        "2024-07": 0.0,
    }
    marts = model(
        customers=[{}],
        subscription_line_items=[
            make_contract_term(month, month, unit_price=p)
            for month, p in prices.items()
        ],
    )
    categories = [
        category
        for _, category in values(marts.arr_changes, "month", "bridge_category")
    ]
    assert categories == ["NEW", "EXPANSION", "CONTRACTION", "NEW", "FLAT", "CHURN"]
    assert values(marts.churn_rates.filter("lost_customers = 1"), "month") == [
        parse_date("2024-04"),
        parse_date("2024-07"),
    ]


def test_quantity_and_price_effects_sum_to_mrr_delta(model):
    lines = [
        make_contract_term("2024-01", "2024-01", quantity=10, unit_price=5.0),
        make_contract_term("2024-02", "2024-02", quantity=12, unit_price=6.0),
    ]
    effects_df = model(
        products=[{}], subscription_line_items=lines
    ).arr_price_quantity.filter("prior_qty_total IS NOT NULL")
    assert values(
        effects_df, "mrr_delta", "qty_effect", "price_effect", "residual"
    ) == [(22.0, 10.0, 12.0, 0.0)]


def test_usage_trend_compares_observed_months_with_inclusive_thresholds(spark):
    usage_by_month = {
        "2024-01": 100.0,
        "2024-02": 100.0,
        "2024-06": 105.0,
        "2024-07": 95.0,
        "2024-08": 104.0,
    }
    raw_df = create_raw_df(
        spark,
        "usage_monthly",
        *(
            {"month": parse_date(month), "usage_count": n}
            for month, n in usage_by_month.items()
        ),
    )
    trend_df = health.usage_trend(health.usage_totals(staging.stage_usage(raw_df)))
    assert [slope for _, slope in values(trend_df, "month", "slope_bucket")] == [
        "flat",
        "flat",
        "growing",
        "declining",
        "flat",
    ]


def test_zero_active_users_gets_max_usage_score_and_default_company_is_not_a_fallback(
    model,
):
    marts = model(
        customers=[{"crm_health_input": None}, {"company_id": "other"}],
        usage_monthly=[{"active_users": 0}, {"company_id": "other"}],
        health_weights_config=[
            HEALTH_WEIGHTS,
            HEALTH_WEIGHTS | {"company_id": "default"},
        ],
    )
    assert values(
        marts.customer_health, "company_id", "health_raw", "health_score"
    ) == [("acme", pytest.approx(0.6), 6)]


def test_renewal_forecast_requires_revenue_in_last_two_months(model):
    lines = [
        make_contract_term("2024-01", "2024-03"),
        make_contract_term("2024-01", "2024-02", customer_id=2),
        make_contract_term("2024-03", "2024-03", customer_id=3),
    ]
    marts = model(
        customers=[{"customer_id": n} for n in (1, 2, 3)],
        subscription_line_items=lines,
        segment_config=[SMB_SETTINGS],
    )
    assert values(marts.renewal_forecast, "customer_id", "scenario", "p_renew") == [
        (1, "base", pytest.approx(0.75)),
        (1, "downside", pytest.approx(0.65)),
        (1, "upside", 0.99),
    ]


def test_renewal_ignores_health_first_observed_in_renewal_month(model):
    marts = model(
        customers=[{}],
        subscription_line_items=[{}],
        usage_monthly=[{"month": parse_date("2024-03")}],
        segment_config=[SMB_SETTINGS],
        health_weights_config=[HEALTH_WEIGHTS],
    )
    assert values(
        marts.renewals_due, "health_score", "slope_bucket", "health_in_month"
    ) == [(5, "flat", 6)]


def test_scenario_adjustment_is_applied_before_clamping_prediction(spark, model):
    marts = model(
        customers=[{}], subscription_line_items=[{}], segment_config=[SMB_SETTINGS]
    )
    schema = "dataset string, company_id string, entity_id string, month date, p_ml double, source string"
    predictions_df = create_small_df(
        spark,
        [("renewals", "acme", "1", parse_date("2024-03"), 0.01, "ml_boosted")],
        schema,
    )
    assert values(
        marts.with_predictions(predictions_df).renewal_forecast, "p_renew"
    ) == pytest.approx([0.05, 0.05, 0.31])


def test_expansion_rate_is_floored_at_minus_two_percent(model):
    marts = model(
        customers=[{}],
        subscription_line_items=[{}],
        usage_monthly=[{}],
        segment_config=[SMB_SETTINGS],
        health_weights_config=[HEALTH_WEIGHTS],
        scenario_config=SCENARIOS,
    )
    assert values(marts.expansion_forecast, "forecast_mrr") == pytest.approx(
        [-2.0, 1.0, 2.0]
    )


def test_scenarios_adjust_closed_deals_but_not_unconfigured_stages(model):
    marts = model(
        opportunity_snapshots=[
            {"opportunity_id": stage, "stage": stage}
            for stage in ("CLOSED_WON", "Closed Lost", "limbo")
        ],
        stage_probability_config=[
            {"segment": "smb", "stage": "closed won", "p_base": 1.0},
            {"segment": "smb", "stage": "closed lost", "p_base": 0.0},
        ],
        scenario_config=SCENARIOS,
    )
    probabilities = [
        p for *_, p in values(marts.deal_weighted_value, "stage", "scenario", "p_close")
    ]
    assert probabilities == pytest.approx([0, 0, 0.05, 1, 0.93, 1, 0, 0, 0])


def test_driver_ties_break_in_component_order_and_zero_change_has_null_share(spark):
    forecast_df = create_small_df(
        spark,
        [
            ("acme", parse_date(month), "smb", "base", 0.0, 5.0, -5.0, 0.0)
            for month in ("2024-01", "2024-02")
        ],
        """company_id string, month date, segment string, scenario string, forecast_mrr_renewal double,
        forecast_mrr_new_biz double, forecast_mrr_expansion double, forecast_mrr_total double""",
    )
    assert values(
        summary.forecast_drivers(forecast_df), "top_driver", "top_driver_share"
    ) == [
        ("new_biz", None),
        ("residual", None),
    ]


def test_win_probabilities_handle_cycles_and_stages_that_never_close(spark):
    stage_histories = {
        "wins": ["proposal", "Legal Review", "negotiation", "closed won", "closed won"],
        "loses": ["negotiation", "proposal", "closed lost"],
        "circles": ["prospecting", "prospecting", "discovery", "prospecting"],
    }
    snapshots = [
        {
            "opportunity_id": opportunity_id,
            "snapshot_date": parse_date(f"2024-0{month}"),
            "stage": stage,
        }
        for opportunity_id, stages in stage_histories.items()
        for month, stage in enumerate(stages, 1)
    ]
    probabilities_df = deals.stage_win_probabilities(
        staging.stage_deals(create_raw_df(spark, "opportunity_snapshots", *snapshots))
    )
    assert values(probabilities_df, "stage", "n_moves", "p_win") == [
        ("discovery", 1, 0),
        ("negotiation", 2, pytest.approx(2 / 3)),
        ("proposal", 2, pytest.approx(1 / 3)),
        ("prospecting", 2, 0),
    ]


def test_event_months_use_utc_regardless_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    events_df = create_raw_df(
        spark,
        "usage_events",
        {"event_id": 1, "event_ts": parse_utc_timestamp("2026-01-31T23:59:59")},
    )
    assert values(telemetry.usage_rollup(events_df), "month") == [parse_date("2026-01")]


def create_forecast_series(spark, columns: str, *rows: tuple):
    """Create a monthly base-scenario series starting in January 2024, with the given amount columns."""
    amount_schema = ", ".join(f"{name} double" for name in columns.split())
    keyed_rows = [
        ("acme", parse_date(f"2024-{month:02d}"), "smb", "base", *row)
        for month, row in enumerate(rows, 1)
    ]
    return create_small_df(
        spark,
        keyed_rows,
        f"company_id string, month date, segment string, scenario string, {amount_schema}",
    )


def collect_approx_by_month(df, columns: str) -> list:
    return [pytest.approx(row[1:]) for row in values(df, "month", *columns.split())]


def test_cohort_survival_reflects_logo_churn_and_revenue_expansion(model):
    lines = [
        make_contract_term("2024-01-01", "2024-01-31"),
        make_contract_term("2024-01-01", "2024-03-31", customer_id=2, quantity=3),
    ]
    lines.append(
        make_contract_term("2024-03-01", "2024-03-31", customer_id=2, quantity=2)
    )
    survival_df = model(
        customers=[{}, {"customer_id": 2}], subscription_line_items=lines
    ).cohort_survival
    rates = values(
        survival_df, "tenure_month", "survival_rate_logo", "survival_rate_revenue"
    )
    assert (
        rates[:4] == [(0, 1.0, 1.0), (1, 0.5, 0.75), (2, 0.5, 1.25), (3, 0.0, 0.0)]
        and len(rates) == 60
    )


def test_waterfall_classifies_each_arr_movement(model):
    seats = {1: (2, 5), 2: (4, 3), 3: (2, 0), 4: (None, 7)}
    lines = [
        make_contract_term(
            f"2024-0{month}-01",
            f"2024-0{month}-28",
            customer_id=customer_id,
            quantity=quantity,
        )
        for customer_id, history in seats.items()
        for month, quantity in enumerate(history, 1)
        if quantity is not None
    ]
    waterfall_df = model(
        customers=[{"customer_id": n} for n in seats], subscription_line_items=lines
    ).arr_waterfall
    february_df = waterfall_df.filter("scenario = 'base' AND month = '2024-02-01'")
    columns = "starting_arr new_arr expansion_arr contraction_arr churn_arr ending_arr nrr grr"
    assert collect_approx_by_month(february_df, columns) == [
        (9600, 8400, 3600, 1200, 2400, 18000, 1.0, 0.625)
    ]


def test_forecast_errors_and_derived_intervals(spark):
    errors_df = reliability.forecast_errors(
        create_forecast_series(
            spark, "forecast_mrr_total actual_mrr", (10, 0), (90, 100), (530, 300)
        )
    )
    assert collect_approx_by_month(errors_df, "error ape wape_6m") == [
        (10, None, None),
        (-10, 0.1, 0.2),
        (230, 230 / 300, 0.625),
    ]
    intervals = collect_approx_by_month(
        reliability.forecast_intervals(errors_df),
        "volatility forecast_lower forecast_upper",
    )
    assert intervals == [(0.625, 3.75, 16.25), (0.2, 72, 108), (0.625, 198.75, 861.25)]


def test_confidence_score_penalizes_each_exposure_type(spark):
    forecast_df = create_forecast_series(
        spark, "forecast_mrr_total forecast_mrr_new_biz", (200, 40), (0, 0), (10, 0)
    )
    exposure_df = create_forecast_series(
        spark, "total top_total unhealthy_total", (160, 64, 50), (0, 0, 0), (10, 30, 20)
    )
    scores = collect_approx_by_month(
        reliability.forecast_confidence(forecast_df, exposure_df), "confidence_score"
    )
    assert scores == [(100 - 10 - 7 - 10,), (100,), (100 - 40 - 25,)]


def test_coverage_uses_only_remaining_months_in_series(spark):
    coverage_df = reliability.forecast_coverage(
        create_forecast_series(
            spark, "forecast_mrr_total forecast_mrr_new_biz", *[(100, 25)] * 3
        ),
        create_forecast_series(spark, "renewing_arr", *[(1200,)] * 3).drop("scenario"),
        create_forecast_series(spark, "top5_share", (0.8,)).drop("scenario"),
        create_forecast_series(
            spark, "new_arr ending_arr", (30, 120), (0, 120), (0, 0)
        ),
    )
    columns = "new_biz_coverage_ratio renewal_coverage_ratio concentration_ratio_top5 new_logo_share"
    assert collect_approx_by_month(coverage_df, columns) == [
        (0.25, 1.5, 0.8, 0.25),
        (0.25, 3, 0, 0),
        (0, 0, 0, None),
    ]


def test_summary_sums_segments_and_averages_confidence(spark):
    columns = "forecast_mrr_renewal forecast_mrr_new_biz forecast_mrr_expansion forecast_mrr_total actual_mrr"
    smb_df = create_forecast_series(
        spark, columns, (50, 30, 10, 90, 100), (60, 30, 10, 100, 125)
    )
    forecast_df = smb_df.union(smb_df.replace("smb", "large"))
    intervals_df = forecast_df.selectExpr(
        "*", "forecast_mrr_total - 5 AS forecast_lower", "200D AS forecast_upper"
    )
    confidence_df = forecast_df.selectExpr(
        "*", "if(segment = 'smb', 60, 90) AS confidence_score"
    )
    summary_df = summary.executive_summary(forecast_df, intervals_df, confidence_df)
    columns = "total_forecast_mrr forecast_error forecast_error_pct growth_mom avg_confidence_score forecast_lower"
    assert collect_approx_by_month(summary_df, columns) == [
        (180, -20, -0.1, 0, 75, 170),
        (200, -50, -0.2, 0.25, 75, 190),
    ]


def test_invoices_are_reconciled_against_contracts_by_month(model):
    payments = [
        {"amount_invoiced": 300.0},
        {"month": parse_date("2024-02"), "customer_id": 9, "amount_invoiced": 40.0},
    ]
    reconciliation_df = model(
        subscription_line_items=[{}], payments_monthly=payments
    ).invoice_reconciliation
    columns = (
        "contracted_mrr gap cumulative_gap unbilled_customers uncontracted_customers"
    )
    assert collect_approx_by_month(reconciliation_df, columns) == [
        (100, 200, 200, 0, 0),
        (100, -60, 140, 1, 1),
    ]


def test_coverage_counts_only_deals_open_at_latest_snapshot(model):
    snapshots = [
        {"opportunity_id": "gone", "snapshot_date": parse_date("2024-01-15")},
        {"opportunity_id": "open"},
        {
            "opportunity_id": "odd",
            "stage": "limbo",
            "opportunity_type": None,
            "amount": 600.0,
        },
        {
            "opportunity_id": "open",
            "snapshot_date": parse_date("2024-04-30"),
            "stage": "Closed_Won",
        },
    ]
    coverage_df = model(
        customers=[{}],
        subscription_line_items=[{}],
        opportunity_snapshots=snapshots,
        stage_probability_config=[
            {"segment": "smb", "stage": "proposal", "p_base": 0.25}
        ],
        scenario_config=SCENARIOS,
    ).open_deal_coverage
    assert values(
        coverage_df,
        "opportunity_type",
        "open_deals",
        "arr",
        "coverage_ratio",
        "weighted_coverage_ratio",
    ) == [
        ("All", 0, 0.0, None, None),
        ("All", 2, 1200.0, 1.5, 0.25),
        ("new_biz", 1, 1200.0, 1.0, 0.25),
        ("unknown", 1, 1200.0, 0.5, 0.0),
    ]
