"""Compare the distributed operators with brute-force references, using a skewed group that spans many partitions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from arrcast.models.datasets import FeatureColumns
from arrcast.models.evaluation import count_labels_by_score
from arrcast.models.linear import fit_linear, with_linear_score
from arrcast.operators import logistic, percentiles, running
from arrcast.operators.isotonic import fit_isotonic, with_isotonic
from arrcast.operators.ranking import filter_latest_periods, sum_top_n
from arrcast.operators.reshape import MAX_AXIS_LENGTH, cross_join_axis
from arrcast.operators.running import with_rank, with_running_totals
from arrcast.operators.skew import (
    repartition_unless_skewed,
    has_hot_key,
    deduplicate_within_batches,
)
from arrcast.sources.warehouse import create_small_df
from tests import brute_force
from tests.support import values


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "16")


@pytest.fixture
def chance():
    return np.random.default_rng(1)


@pytest.fixture(params=[False, True], ids=["even", "hot"])
def either_plan(request, monkeypatch):
    for module in (percentiles, running):
        monkeypatch.setattr(module, "has_hot_key", lambda df, keys: request.param)


def groups(rng, size):
    return rng.choice(["a", "hot", "z"], size, p=[0.05, 0.8, 0.15])


def table(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def test_running_totals_carry_across_partitions(spark, chance, either_plan):
    pdf = pd.DataFrame(
        {
            "g": groups(chance, 900),
            "at": chance.permutation(900),
            "x": chance.integers(-5, 9, 900),
        }
    )
    actual = (
        with_running_totals(table(spark, pdf), ["g"], ["-at"], so_far="x")
        .toPandas()
        .sort_values("at", ascending=False)
    )
    assert (
        actual["so_far"].tolist()
        == pdf.sort_values("at", ascending=False).groupby("g")["x"].cumsum().tolist()
    )


def test_rank_orders_by_multiple_columns_with_nulls(spark, either_plan):
    df = create_small_df(
        spark,
        [("g", None, 1), ("g", 2, 3), ("g", 2, 2), ("g", 1, 4), ("h", None, 5)],
        "g string, x int, id int",
    )
    ranked_df = with_rank(df, ["g"], ["x IS NULL", "x", "id"], "place")
    assert values(ranked_df, "g", "place", "id") == [
        ("g", 1, 4),
        ("g", 2, 2),
        ("g", 3, 3),
        ("g", 4, 1),
        ("h", 1, 5),
    ]


@pytest.mark.parametrize("fraction", [0.0, 0.9, 1.0])
def test_percentile_is_exact(spark, either_plan, fraction):
    df = spark.range(120_000, numPartitions=7).selectExpr(
        """CASE WHEN id < 1 THEN 'single' WHEN id < 8 THEN 'few' WHEN id < 20 THEN 'nulls'
            WHEN id < 10100 THEN 'barely sketched' WHEN id < 40000 THEN 'ties' ELSE 'spread' END AS g""",
        """CASE WHEN g = 'nulls' OR id % 999 = 5 THEN NULL
            WHEN g = 'ties' THEN double(id % 10 = 0) ELSE tan(id) END AS x""",
    )
    actual = (
        percentiles.exact_percentile(df, ["g"], "x", fraction)
        .toPandas()
        .set_index("g")
        .sort_index()
    )
    by_group = df.toPandas().groupby("g")["x"]
    assert actual["n_values"].tolist() == by_group.count().tolist()
    np.testing.assert_allclose(
        actual["percentile"], by_group.quantile(fraction), rtol=1e-10
    )


def test_sum_top_n_matches_pandas(spark, chance):
    pdf = pd.DataFrame({"g": groups(chance, 60), "x": chance.integers(-9, 9, 60)})
    expected = [
        (name, x.sum(), x.nlargest(5).sum()) for name, x in pdf.groupby("g")["x"]
    ]
    assert (
        values(sum_top_n(table(spark, pdf), ["g"], "x", 5), "g", "total", "top_total")
        == expected
    )


def test_latest_periods_are_distinct_and_per_group(spark):
    df = create_small_df(
        spark,
        [("a", 1), ("a", 2), ("a", 3), ("a", 3), ("b", 1)],
        "g string, period int",
    )
    assert values(filter_latest_periods(df, "period", 2, ["g"]), "g", "period") == [
        ("a", 2),
        ("a", 3),
        ("a", 3),
        ("b", 1),
    ]


def test_isotonic_fit_is_optimal_regardless_of_partitioning(spark, chance):
    scores = chance.integers(0, 301, 1500) / 300
    pdf = pd.DataFrame(
        {
            "g": groups(chance, 1500),
            "p_pred": scores,
            "y_true": (chance.random(1500) < scores).astype(int),
        }
    )
    pdf.loc[pdf["g"] == "z", "y_true"] ^= 1
    counts_df = count_labels_by_score(table(spark, pdf), ["g"])
    actual = with_isotonic(
        counts_df, fit_isotonic(counts_df, ["g"]), ["g"], "p_pred", "fitted"
    ).toPandas()
    for name, group in pdf.groupby("g"):
        fitted = actual[actual["g"] == name].sort_values("p_pred")["fitted"]
        np.testing.assert_allclose(
            fitted, brute_force.isotonic(group["p_pred"], group["y_true"]), atol=1e-12
        )


def test_isotonic_curve_interpolates_between_blocks_and_clips_out_of_range(spark):
    curves_df = create_small_df(
        spark,
        [("g", 0.2, 0.4, 0.1), ("g", 0.8, 0.9, 0.5)],
        "g string, low double, high double, level double",
    )
    df = create_small_df(
        spark,
        [*(("g", x) for x in (0.0, 0.3, 0.4, 0.5, 0.8, 1.0)), ("no curve", 0.5)],
        "g string, x double",
    )
    assert values(with_isotonic(df, curves_df, ["g"], "x", "y"), "y") == pytest.approx(
        [0.1, 0.1, 0.1, 0.2, 0.5, 0.5]
    )


@pytest.mark.parametrize(
    "rows_per_task", [10**6, 40], ids=["in one task", "distributed"]
)
def test_logistic_models_are_optimal(spark, chance, monkeypatch, rows_per_task):
    monkeypatch.setattr(logistic, "WARM_START_ROWS", rows_per_task)
    pdf = pd.DataFrame(
        {
            "g": groups(chance, 800),
            "kind": chance.choice(
                np.array(["x", "y", "rare", None]), 800, p=[0.5, 0.39, 0.01, 0.1]
            ),
            "size": np.where(
                chance.random(800) < 0.1, np.nan, chance.lognormal(3, 2, 800)
            ),
            "age": chance.integers(0, 30, 800),
            "constant": 0.1,
        }
    )
    pdf["won"] = (
        chance.random(800) < pdf["age"] / 40 + (pdf["kind"] == "x") / 5
    ).astype(int)
    pdf.loc[pdf["g"] == "a", "won"] = 1
    pdf.loc[pdf["g"] == "z", "won"] = (pdf["age"] > 14).astype(int)
    features = FeatureColumns(("kind",), ("size", "age", "constant"), "won")
    train_df = table(spark, pdf)
    actual = with_linear_score(
        train_df, fit_linear(train_df, ["g"], features), ["g"], features
    ).toPandas()
    assert len(actual) == len(pdf)
    for _, group in actual.groupby("g"):
        np.testing.assert_allclose(
            group["p_pred"],
            brute_force.fit_predict_logistic(group, group, features),
            atol=1e-8,
        )


def test_cross_join_axis_repeats_rows_and_enforces_max_length(spark):
    df = create_small_df(spark, [("a",), ("b",)], "g string")
    assert values(cross_join_axis(df, spark.range(2)), "g", "id") == [
        ("a", 0),
        ("a", 1),
        ("b", 0),
        ("b", 1),
    ]
    assert cross_join_axis(df, spark.range(0)).count() == 0
    with pytest.raises(Exception, match=f"More than {MAX_AXIS_LENGTH}"):
        cross_join_axis(df, spark.range(MAX_AXIS_LENGTH + 1)).collect()


def test_hot_key_is_not_shuffled_into_one_partition(spark):
    uniform_df = spark.range(90_000).selectExpr("id DIV 30 AS k")
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id DIV 30) AS k")
    assert not has_hot_key(uniform_df, ["k"])
    assert has_hot_key(skewed_df, ["k"])
    partition_sizes = values(
        repartition_unless_skewed(skewed_df, ["k"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 30_000


def test_very_large_key_is_hot_even_in_uniform_distribution(spark):
    assert has_hot_key(spark.range(150_000_000).selectExpr("id % 50 AS k"), ["k"])


def test_batch_deduplication_removes_duplicates_and_preserves_distinct_rows(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k", "'same' AS text"
    )
    deduplicated_df = deduplicate_within_batches(df)
    assert deduplicated_df.where("k IS NULL").count() == 9
    assert values(deduplicated_df.distinct(), "k", "text") == values(
        df.distinct(), "k", "text"
    )
