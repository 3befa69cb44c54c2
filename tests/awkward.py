"""Synthetic source tables for tests, with few distinct keys, many versions per key, and edge-case values."""

import random
from datetime import timedelta
from pathlib import Path

from arrcast.vocabulary import SEGMENTS, STAGES
from tests.support import parse_date, parse_utc_timestamp, write_sources

NAN, INF = float("nan"), float("inf")
COMPANIES = ["acme", "acme", "acme", "007", "Ünï/co=de", "no settings"]
CUSTOMER_IDS = [*range(1, 16), -3, 2**62]
SEGMENT_SPELLINGS = [
    "smb",
    "smb",
    "SMB",
    "smb ",
    "Enterprise",
    "large",
    "all",
    "ÉLITE",
    "",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "NA",
    "#1 | 𝄞",
    "null",
]


def write_edge_case_sources(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def random_date(months: int = 20):
        return (
            parse_date("2024-01-15") + timedelta(days=30 * rng.randrange(months))
        ).replace(day=choice([1, 1, 15, 28]))

    def maybe_edge_case(value, *edge_cases):
        return value if rng.random() < 0.85 else choice(edge_cases)

    def generate_rows(count: int, make_row) -> list[dict]:
        load_times = (
            parse_utc_timestamp("2024-01-01")
            + timedelta(days=rng.randrange(700), microseconds=n)
            for n in range(count)
        )
        rows = [
            {"company_id": choice(COMPANIES), "loaded_at": loaded_at} | make_row()
            for loaded_at in load_times
        ]
        return rng.sample(rows + rows[: count // 10], count + count // 10)

    def make_line_item() -> dict:
        start = random_date(14)
        end = min(
            start + timedelta(days=choice([0, 27, 90, 365, 365])),
            parse_date("2025-06-30"),
        )
        return {
            "contract_id": f"k{rng.randrange(5)}",
            "customer_id": maybe_edge_case(choice(CUSTOMER_IDS), 99),
            "product_id": choice(["p1", "p2", "P1", "gone"]),
            "contract_start_date": maybe_edge_case(
                start, None, parse_date("2020-02-29")
            ),
            "contract_end_date": maybe_edge_case(
                end, None, start - timedelta(days=choice([1, 40]))
            ),
            "billing_frequency": choice(
                ["monthly", "annual", "ANNUAL", "annual ", None]
            ),
            "quantity": maybe_edge_case(rng.randrange(1, 40), None, 0, -7),
            "unit_price": maybe_edge_case(
                rng.randrange(100, 9000) / 100, None, NAN, INF, 0.0, -5.0
            ),
            "discount_pct": maybe_edge_case(
                choice([0.0, 0.1, 0.125]), None, NAN, -INF, 1.0, 5.0
            ),
            "status": maybe_edge_case(
                choice(["active", "Active", "non_renewing"]),
                None,
                "cancelled",
                "CANCELLED",
            ),
        }

    def make_snapshot() -> dict:
        return {
            "opportunity_id": f"d{rng.randrange(14)}",
            "snapshot_date": random_date(),
            "customer_id": choice([None, 1, 99]),
            "segment": maybe_edge_case(choice(SEGMENT_SPELLINGS), None),
            "stage": maybe_edge_case(
                choice([*STAGES, "CLOSED_WON"]), None, "Legal_Review", ""
            ),
            "amount": maybe_edge_case(rng.uniform(100, 9000), None, NAN, -INF, -50.0),
            "expected_close_date": maybe_edge_case(
                random_date(), None, parse_date("1999-01-01")
            ),
            "opportunity_type": maybe_edge_case(
                choice(["new_biz", "NEW_BIZ", "renewal"]), None, "other"
            ),
        }

    def make_usage() -> dict:
        return {
            "customer_id": maybe_edge_case(choice(CUSTOMER_IDS), 99),
            "month": random_date(),
            "feature_key": choice(["feature_a", "FEATURE_A", "Feature_B", "βeta"]),
            "usage_count": maybe_edge_case(
                float(rng.randrange(500)), None, NAN, INF, 0.0, -20.0
            ),
            "active_users": maybe_edge_case(rng.randrange(1, 5), None, 0),
        }

    def make_event(event_id: int) -> dict:
        return {
            "event_id": event_id,
            "company_id": choice(COMPANIES),
            "customer_id": choice([None, 1, 2]),
            "user_id": choice([None, 1, 2, 3]),
            "feature_key": choice([None, "feature_a", "FEATURE_A", "All"]),
            "event_ts": parse_utc_timestamp(choice(["2026-02-01", "1970-01-01"]))
            + timedelta(microseconds=choice([-1, 0, 1])),
            "event_count": choice([None, 1, 2**31 - 1]),
        }

    configured_companies = ["acme", "007", "Ünï/co=de", "default"]
    segment_groups = ["enterprise_large", "mid_smb"]
    events = [make_event(event_id) for event_id in range(300)]
    open_ended_contract = {
        "contract_id": "forever",
        "contract_start_date": parse_date("2020-07-01"),
        "contract_end_date": parse_date("2099-12-31"),
    }
    return write_sources(
        folder,
        customers=generate_rows(
            140,
            lambda: {
                "customer_id": choice(CUSTOMER_IDS),
                "customer_name": choice(EDGE_CASE_NAMES),
                "segment": choice(SEGMENT_SPELLINGS),
                "region": choice(EDGE_CASE_NAMES),
                "crm_health_input": maybe_edge_case(rng.randrange(1, 11), None, -4, 85),
            },
        ),
        products=generate_rows(
            16,
            lambda: {
                "product_id": choice(["p1", "p2", "P1"]),
                "product_family": choice([" A ", "b", "Pro", None]),
            },
        ),
        subscription_line_items=[
            *generate_rows(700, make_line_item),
            open_ended_contract,
        ],
        opportunity_snapshots=generate_rows(700, make_snapshot),
        usage_monthly=generate_rows(2500, make_usage),
        usage_events=events + events[:40],
        payments_monthly=generate_rows(
            400,
            lambda: {
                "customer_id": choice(CUSTOMER_IDS),
                "month": random_date(),
                "amount_invoiced": maybe_edge_case(
                    rng.uniform(0, 900), None, NAN, -30.0
                ),
                "amount_collected": maybe_edge_case(rng.uniform(0, 900), None, INF),
            },
        ),
        segment_config=[
            {
                "company_id": company,
                "segment": segment,
                "segment_group": "mid_smb",
                "renewal_baseline_p": choice([0.1, 0.75, 0.98]),
                "renewal_upside_add": 0.03,
                "renewal_downside_sub": 0.05,
                "expansion_growing_uplift_pct": 0.015,
                "expansion_flat_uplift_pct": 0.004,
                "expansion_declining_uplift_pct": -0.019,
            }
            for company in configured_companies
            for segment in SEGMENTS
        ],
        stage_probability_config=[
            {
                "company_id": company,
                "segment": segment,
                "stage": stage,
                "p_base": p,
                "p_upside": 1.0,
                "p_downside": 0.0,
            }
            for company in configured_companies
            for segment in ("smb", "large")
            for stage, p in zip(STAGES, (0.1, 0.2, 0.4, 0.7, 1.0, 0.0))
        ],
        slippage_config=[
            {
                "company_id": company,
                "segment_group": group,
                "stage": stage,
                "slippage_months": rng.randrange(-1, 4),
            }
            for company in configured_companies
            for group in segment_groups
            for stage in STAGES[:4]
        ],
        health_weights_config=[
            {"company_id": company, "segment_group": group, "default_crm_if_null": 0.5}
            | {"weight_crm": 0.5, "weight_usage": 0.3, "weight_trend": 0.2}
            for company in configured_companies
            for group in segment_groups
        ],
        scenario_config=[
            {"scenario": "base"},
            {
                "scenario": "downside",
                "expansion_adjustment": -0.005,
                "stage_probability_adjustment": -0.07,
            },
            {
                "scenario": "moonshot",
                "expansion_adjustment": 0.1,
                "stage_probability_adjustment": 0.5,
            },
        ],
    )
