"""Synthetic test data for two small, fully configured companies whose customers are all up for renewal."""

from arrcast.vocabulary import SCENARIOS
from tests.support import parse_date, parse_utc_timestamp

COMPANIES = ("acme", "bolt")
CUSTOMERS = [
    {"company_id": company, "customer_id": customer_id}
    for company in COMPANIES
    for customer_id in range(1, 6)
]

RATES = {
    "renewal_baseline_p": 0.8,
    "renewal_upside_add": 0.03,
    "renewal_downside_sub": 0.05,
    "expansion_growing_uplift_pct": 0.02,
    "expansion_flat_uplift_pct": 0.005,
    "expansion_declining_uplift_pct": -0.01,
}
HEALTH_WEIGHTS = {
    "weight_crm": 0.2,
    "weight_usage": 0.7,
    "weight_trend": 0.1,
    "default_crm_if_null": 0.5,
}
SEGMENT_TO_GROUP = {"smb": "mid_smb", "large": "enterprise_large"}


def for_each_company(*rows: dict) -> list[dict]:
    return [row | {"company_id": company} for company in COMPANIES for row in rows]


def with_loaded_at(timestamp: str, *rows: dict) -> list[dict]:
    return [row | {"loaded_at": parse_utc_timestamp(timestamp)} for row in rows]


SETTINGS = {
    "segment_config": for_each_company(
        *(
            {"segment": segment, "segment_group": group} | RATES
            for segment, group in SEGMENT_TO_GROUP.items()
        )
    ),
    "stage_probability_config": for_each_company(
        {"segment": "smb", "stage": "proposal", "p_base": 0.4}
    ),
    "slippage_config": for_each_company(
        {"segment_group": "mid_smb", "stage": "proposal", "slippage_months": 1}
    ),
    "health_weights_config": for_each_company(
        *(
            {"segment_group": group} | HEALTH_WEIGHTS
            for group in SEGMENT_TO_GROUP.values()
        )
    ),
    "scenario_config": [
        {
            "scenario": scenario,
            "expansion_adjustment": adjustment / 10,
            "stage_probability_adjustment": adjustment,
        }
        for scenario, adjustment in zip(SCENARIOS, (0.0, 0.05, -0.07))
    ],
}

SOURCE_ROWS = {
    "customers": CUSTOMERS,
    "products": for_each_company({}),
    "subscription_line_items": [
        customer | {"unit_price": 100.1 * customer["customer_id"]}
        for customer in CUSTOMERS
    ],
    "opportunity_snapshots": for_each_company(
        {}, {"opportunity_id": "e", "amount": 600.0}
    ),
    "usage_monthly": [
        customer
        | {
            "month": parse_date(month),
            "usage_count": 90.0 + customer["customer_id"] * int(month[-1]),
        }
        for customer in CUSTOMERS
        for month in ("2023-12", "2024-01", "2024-02", "2024-03")
    ],
}
