"""Sorts of customer-month tables scale their partition count with input size. All test data is synthetic."""

import re

import pytest

from arrcast.graph import FEATURE_INPUTS, WATCHLIST_INPUTS, Marts
from arrcast.marts import health
from arrcast.operators import skew
from arrcast.sources.deliveries import Sources
from tests.small_business import SETTINGS
from tests.support import assert_df_equal, parse_date, write_sources


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    customers = [{"customer_id": customer_id} for customer_id in range(30)]
    lines = [
        row
        | {
            "quantity": 1 + row["customer_id"],
            "contract_end_date": parse_date(f"2024-0{4 + row['customer_id'] % 3}-30"),
        }
        for row in customers
    ]
    usage = [
        row
        | {
            "month": parse_date(f"2024-0{month}"),
            "usage_count": (100.0 + row["customer_id"]) / month,
        }
        for row in customers
        for month in range(1, 7)
    ]
    tables = SETTINGS | {
        "customers": customers,
        "subscription_line_items": lines,
        "usage_monthly": usage,
    }
    sources = Sources(
        spark, write_sources(tmp_path_factory.mktemp("monthly"), **tables)
    )
    return Marts(sources).store(*WATCHLIST_INPUTS, *FEATURE_INPUTS)


@pytest.fixture
def sized_shuffles(spark, monkeypatch, capsys):
    """Return a function that lists the keys of a step's shuffles with more partitions than cores.

    It lowers the bytes-per-task target to simulate large inputs and asserts that the output is unchanged.
    """

    def get_shuffle_keys(build_df) -> list[str]:
        baseline = build_df().toArrow()
        assert baseline.num_rows
        monkeypatch.setattr(skew, "SORTED_BYTES_PER_TASK", 150, raising=False)
        df = build_df()
        df.explain()
        shuffles = re.findall(
            r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM",
            capsys.readouterr().out,
        )
        assert_df_equal(df, baseline)
        num_cores = spark.sparkContext.defaultParallelism
        return [
            re.sub(r"#\w+", "", keys)
            for keys, num_partitions in shuffles
            if int(num_partitions) > num_cores
        ]

    return get_shuffle_keys


def make_uncached_reader(marts: Marts, name: str):
    return lambda: marts.share().read(name)


@pytest.mark.parametrize("hot", [False, True])
def test_revenue_concentration_shuffle_scales_with_input(
    stored, sized_shuffles, monkeypatch, hot
):
    monkeypatch.setattr(skew, "has_hot_key", lambda df, keys: hot)
    (keys,) = set(sized_shuffles(make_uncached_reader(stored, "revenue_concentration")))
    assert ("customer_id" in keys) == hot


def test_renewal_features_shuffles_scale_with_input(stored, sized_shuffles):
    expected_keys = {
        f"customer_id, company_id, {month_col}"
        for month_col in ("month_before", "month_after")
    }
    assert (
        set(sized_shuffles(make_uncached_reader(stored, "renewal_features")))
        == expected_keys
    )


def test_scored_revenue_shuffles_scale_with_input(stored, sized_shuffles):
    assert (
        sized_shuffles(make_uncached_reader(stored, "scored_revenue"))
        == ["customer_id, company_id, month"] * 2
    )


def test_usage_p90_shuffle_scales_with_input(stored, sized_shuffles):
    assert sized_shuffles(lambda: health.usage_p90(stored.customer_usage)) == [
        "company_id, month"
    ]


def test_customers_at_risk_shuffles_scale_with_input(stored, sized_shuffles):
    assert (
        sized_shuffles(make_uncached_reader(stored, "customers_at_risk"))
        == ["customer_id, company_id, month"] * 2
    )


@pytest.mark.parametrize(
    ("hot", "keys"),
    [(False, "company_id, month, segment"), (True, "customer_id, company_id")],
)
def test_customer_exposure_shuffle_scales_with_input(
    stored, sized_shuffles, monkeypatch, hot, keys
):
    monkeypatch.setattr(skew, "has_hot_key", lambda df, group_keys: hot)
    marts = stored.with_predictions(None).store("scored_revenue", "renewal_outlook")
    assert set(sized_shuffles(make_uncached_reader(marts, "customer_exposure"))) == {
        keys
    }


@pytest.mark.parametrize(
    ("hot", "keys"),
    [(False, "company_id, month, segment"), (True, "customer_id, company_id")],
)
def test_largest_changes_shuffle_scales_with_input(
    stored, sized_shuffles, monkeypatch, hot, keys
):
    monkeypatch.setattr(skew, "has_hot_key", lambda df, group_keys: hot)
    assert sized_shuffles(make_uncached_reader(stored, "largest_changes")) == [keys]
