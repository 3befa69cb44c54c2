"""Test the cost of fitting a logistic regression on a large group. All test data is synthetic."""

import numpy as np
import pytest

from arrcast.models.datasets import FeatureColumns
from arrcast.models.encoding import fit_encoding
from arrcast.models.linear import fit_linear, with_linear_score
from arrcast.operators import logistic
from tests import brute_force

INPUTS = FeatureColumns(("stage",), ("age",), "won")


def examples(spark, num_rows: int, late_wins: int = 0):
    """Build training examples in which only the first `late_wins` closed deals are labeled as won."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "'all' AS fold",
        "if(id % 3 = 0, 'closed', 'open') AS stage",
        "id % 7 AS age",
        f"int(if(id % 3 = 0, id < 3 * {late_wins}, id % 11 < 2 + id % 7)) AS won",
    )


@pytest.mark.parametrize(("late_wins", "most_passes"), [(0, 5), (40, 8)])
def test_fit_converges_in_few_passes_with_nearly_separable_category(
    spark, monkeypatch, late_wins, most_passes
):
    passes = []
    original_sums = logistic._derivative_sums
    monkeypatch.setattr(logistic, "WARM_START_ROWS", 400)
    monkeypatch.setattr(
        logistic,
        "_derivative_sums",
        lambda *args: passes.append(1) or original_sums(*args),
    )
    train_df = examples(spark, 100_000, late_wins)
    scored_pdf = with_linear_score(
        train_df.distinct(), fit_linear(train_df, ["fold"], INPUTS), ["fold"], INPUTS
    ).toPandas()
    np.testing.assert_allclose(
        scored_pdf["p_pred"],
        brute_force.fit_predict_logistic(train_df.toPandas(), scored_pdf, INPUTS),
        atol=1e-7,
    )
    assert len(passes) <= most_passes


def test_fit_encoding_avoids_object_hash_aggregate_on_input_rows(spark, capsys):
    train_df = examples(spark, 1000).selectExpr(
        "fold", "stage", "1e9 + age + 5 * int(stage = 'open') AS age", "won"
    )
    encoding_df = fit_encoding(train_df, ["fold"], INPUTS)
    encoding_df.explain()
    assert (
        "ObjectHashAggregate" not in capsys.readouterr().out.rpartition("Exchange")[2]
    )
    encoding = encoding_df.first()
    ages = train_df.toPandas()["age"]
    assert (encoding.n_rows, encoding.only_label, encoding.levels_stage) == (
        1000,
        None,
        ["closed", "open"],
    )
    assert (encoding.centre_age, encoding.scale_age) == pytest.approx(
        (ages.mean(), ages.std(ddof=0)), abs=1e-6
    )
