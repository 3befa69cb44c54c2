"""Test that approximations stay within their error bounds and results with no SQL reference match brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from arrcast.marts import health, telemetry
from arrcast.plans import forecast, usage
from arrcast.vocabulary import OPEN_STAGES, STAGES
from tests.awkward import write_edge_case_sources
from tests.support import DuckDBReference, assert_df_equal, values


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_edge_case_sources(tmp_path_factory.mktemp("sources"), seed=1)


@pytest.fixture
def wanted(folder):
    return DuckDBReference(folder)


def assert_rank_error_within_one_percent(
    estimates: pd.DataFrame, usage_trend: pd.DataFrame
) -> None:
    groups = usage_trend.groupby(["company_id", "month"])["usage_per_user"]
    assert len(estimates) == len(groups)
    for row in estimates.itertuples():
        sorted_usage = sorted(groups.get_group((row.company_id, row.month)).dropna())
        if sorted_usage:
            min_rank = max(1, math.floor(0.89 * len(sorted_usage)))
            max_rank = math.ceil(0.91 * len(sorted_usage))
            assert (
                sorted_usage[min_rank - 1]
                <= row.p90_usage_per_user
                <= sorted_usage[max_rank - 1]
            )
        else:
            assert math.isnan(row.p90_usage_per_user)


def test_approx_percentile_is_within_rank_error_bound(spark, folder, wanted):
    estimates = usage.usage_p90_approx(spark, folder).toArrow()
    assert_rank_error_within_one_percent(
        estimates.to_pandas(), wanted.frame("usage_trend")
    )
    assert_df_equal(
        estimates.drop_columns("p90_usage_per_user"),
        wanted["usage_p90"].drop_columns("p90_usage_per_user"),
    )


def test_approx_percentile_for_large_company(spark):
    usage_df = spark.range(200_003).selectExpr(
        "'acme' AS company_id",
        "'m' AS month",
        "double(id * 7919 % 200003) AS usage_per_user",
    )
    assert health.usage_p90_approx(
        usage_df
    ).first().p90_usage_per_user == pytest.approx(180_000, abs=400)


def test_approx_health_matches_reference_given_same_percentile(spark, folder, wanted):
    scores = usage.customer_health_approx(spark, folder).toArrow()
    estimates = scores.group_by(
        ["company_id", "month", "p90_usage_per_user"]
    ).aggregate([])
    scored_months = wanted.frame("usage_trend").merge(estimates.to_pandas())
    assert_rank_error_within_one_percent(estimates.to_pandas(), scored_months)
    wanted.connection.from_arrow(estimates).create("usage_p90")
    expected_scores = wanted["customer_health"].join(estimates, ["company_id", "month"])
    assert_df_equal(scores, expected_scores.select(scores.column_names))


def test_approx_active_users_is_exact_at_low_cardinality(spark, folder, wanted):
    exact_counts = wanted.query(
        """SELECT company_id, month, coalesce(feature, 'All') AS feature_key, count(DISTINCT person) AS active_users
        FROM (
            SELECT *, date_trunc('month', make_timestamp(epoch_us(event_ts)))::DATE AS month,
                lower(feature_key) AS feature, (customer_id, user_id) AS person
            FROM usage_events WHERE customer_id IS NOT NULL AND user_id IS NOT NULL AND feature_key IS NOT NULL
        ) GROUP BY company_id, month, ROLLUP (feature)"""
    )
    assert_df_equal(usage.active_users_approx(spark, folder), exact_counts)


def test_approx_active_users_is_within_five_percent_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "id AS event_id",
        "'acme' AS company_id",
        "id % 100 AS customer_id",
        "id DIV 100 % 3000 AS user_id",
        "if(id < 50000, 'rare', 'Common') AS feature_key",
        "TIMESTAMP '2026-01-15' AS event_ts",
        "1 AS event_count",
    )
    actual = dict(
        values(telemetry.active_users_approx(events_df), "feature_key", "active_users")
    )
    assert actual == pytest.approx(
        {"All": 300_000, "common": 300_000, "rare": 50_000}, rel=0.05
    )


def test_win_probabilities_match_markov_chain_limit(spark, folder, wanted):
    snapshots = wanted.frame("staged_deals").sort_values("snapshot_date")
    snapshots = snapshots[snapshots["stage"].isin(STAGES)]
    transitions = snapshots.assign(
        target=snapshots.groupby(["company_id", "opportunity_id"])["stage"].shift(-1)
    )
    transitions = transitions[transitions["stage"].isin(OPEN_STAGES)].dropna(
        subset="target"
    )
    expected = []
    for company, group in transitions.groupby("company_id"):
        counts = (
            pd.crosstab(group["stage"], group["target"])
            .reindex(index=STAGES, columns=STAGES, fill_value=0)
            .to_numpy()
        )
        chain = counts + np.diag(counts.sum(axis=1) == 0)
        win_probs = np.linalg.matrix_power(
            chain / chain.sum(axis=1, keepdims=True), 4096
        )[:, STAGES.index("closed won")]
        expected += [
            (company, stage, n, pytest.approx(p))
            for stage, n, p in zip(STAGES, counts.sum(axis=1), win_probs)
            if n
        ]
    actual = values(
        forecast.stage_win_probabilities(spark, folder),
        "company_id",
        "stage",
        "n_moves",
        "p_win",
    )
    assert actual == sorted(expected)
