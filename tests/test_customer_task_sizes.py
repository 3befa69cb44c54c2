"""Test that no task holds all customers, or a fixed fraction of them. All test data is synthetic."""

import re

import pytest

from arrcast import graph
from arrcast.marts import reliability
from arrcast.operators import running, skew
from arrcast.plans.portfolio import KPI_INPUTS
from arrcast.sources.deliveries import Sources
from tests.small_business import SETTINGS
from tests.support import assert_df_equal, parse_date, write_sources


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    customers = [{"customer_id": customer_id} for customer_id in range(30)]
    line_items = [
        row
        | {
            "quantity": 1 + row["customer_id"],
            "contract_end_date": parse_date("2024-06-30"),
        }
        for row in customers
    ]
    usage = [
        {
            "customer_id": customer_id,
            "month": parse_date(f"2024-0{month}"),
            "usage_count": (100.0 + customer_id) / month,
        }
        for customer_id in range(5, 35)
        for month in range(1, 7)
    ]
    tables = SETTINGS | {
        "customers": customers,
        "subscription_line_items": line_items[:25],
        "usage_monthly": usage,
    }
    return Sources(spark, write_sources(tmp_path_factory.mktemp("customers"), **tables))


@pytest.fixture
def customer_broadcasts(capsys):
    def find_broadcast_joins(df) -> list[str]:
        df.explain()
        return re.findall(
            r"BroadcastHashJoin \[[^]]*customer_id", capsys.readouterr().out
        )

    return find_broadcast_joins


@pytest.mark.parametrize("name", ["account_months", "customer_usage"])
def test_customers_are_broadcast_only_within_row_limit(
    sources, customer_broadcasts, monkeypatch, name
):
    marts = graph.Marts(sources).store("customer_profiles")
    broadcast_df = marts.read(name)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 29, raising=False)
    shuffled_df = marts.share().read(name)
    assert customer_broadcasts(broadcast_df) and not customer_broadcasts(shuffled_df)
    assert_df_equal(shuffled_df, broadcast_df)


@pytest.fixture(scope="module")
def stored(sources):
    return graph.Marts(sources).store(*graph.WATCHLIST_INPUTS, "scored_revenue")


@pytest.fixture
def wide_shuffles(spark, capsys):
    """Return a function listing the keys of a plan's shuffles whose explicit partition count exceeds the core count."""

    def find_shuffle_keys(df) -> list[str]:
        df.explain()
        shuffles = re.findall(
            r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM",
            capsys.readouterr().out,
        )
        num_cores = spark.sparkContext.defaultParallelism
        return [
            re.sub(r"#\w+", "", keys)
            for keys, num_partitions in shuffles
            if int(num_partitions) > num_cores
        ]

    return find_shuffle_keys


def test_renewal_health_join_partitions_scale_with_input_size(
    stored, wide_shuffles, monkeypatch
):
    baseline_df = stored.share().renewals_due
    monkeypatch.setattr(skew, "SORTED_BYTES_PER_TASK", 150)
    repartitioned_df = stored.share().renewals_due
    assert (wide_shuffles(baseline_df), wide_shuffles(repartitioned_df)) == (
        [],
        ["customer_id, company_id"] * 2,
    )
    assert_df_equal(repartitioned_df, baseline_df)


def test_closing_month_aggregation_partitions_scale_with_input_size(
    stored, wide_shuffles, monkeypatch
):
    baseline_df = stored.share().customer_exposure
    monkeypatch.setattr(reliability, "OUTLOOK_BYTES_PER_TASK", 300, raising=False)
    repartitioned_df = stored.share().customer_exposure
    assert (wide_shuffles(baseline_df), wide_shuffles(repartitioned_df)) == (
        [],
        ["customer_id, company_id"],
    )
    assert_df_equal(repartitioned_df, baseline_df)


def test_revenue_concentration_repartitions_only_for_account_ranking(
    stored, wide_shuffles, monkeypatch
):
    baseline_df = stored.share().revenue_concentration
    monkeypatch.setattr(skew, "SORTED_BYTES_PER_TASK", 150)
    repartitioned_df = stored.share().revenue_concentration
    assert wide_shuffles(repartitioned_df) == ["company_id, month, segment"]
    assert_df_equal(repartitioned_df, baseline_df)


def test_kpi_inputs_do_not_broadcast_customers_above_row_limit(
    sources, customer_broadcasts, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 29, raising=False)
    marts = graph.Marts(sources).store("customer_profiles")
    assert not [
        name for name in set(KPI_INPUTS) if customer_broadcasts(marts.read(name))
    ]


@pytest.mark.parametrize("hot", [False, True])
def test_rank_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, hot):
    monkeypatch.setattr(running, "has_hot_key", lambda df, keys: hot)
    monkeypatch.setattr(skew, "SORTED_BYTES_PER_TASK", 2**14)

    def get_max_partition_size(num_rows: int) -> int:
        df = spark.range(num_rows, numPartitions=1).selectExpr(
            "id % 1000 AS cell", "id"
        )
        ranked_df = running.with_rank(df, ["cell"], ["id"], "place").selectExpr(
            "*", "spark_partition_id() AS task"
        )
        ranked_pdf = ranked_df.toPandas()
        assert (
            len(ranked_pdf) == num_rows
            and (ranked_pdf["place"] == 1 + ranked_pdf["id"] // 1000).all()
        )
        return ranked_pdf["task"].value_counts().max()

    assert (
        get_max_partition_size(80_000) < 1.75 * get_max_partition_size(20_000) < 10_000
    )
