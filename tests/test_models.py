"""Test that the shared classifiers reach the optimum where one is defined and do not leak future data."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from arrcast.errors import InvalidInputError, MissingTableError
from arrcast.jobs import modelling
from arrcast.models import evaluation, selection
from arrcast.models.datasets import DEALS
from arrcast.plans import models
from arrcast.sources.warehouse import create_small_df
from tests.support import parse_date, parse_utc_timestamp, values, write_sources

METRICS_SCHEMA = "dataset string, model_name string, cutoff_month date, segment string, brier double, logloss double"


def make_synthetic_deals(
    num_months: int, deals_per_month: int, win_rate_fn
) -> pd.DataFrame:
    rng = np.random.default_rng(3)
    size = num_months * deals_per_month
    deals = pd.DataFrame(
        {
            "company_id": "acme",
            "opportunity_id": np.arange(size).astype(str),
            "snapshot_month": [date(2024, 1 + n % num_months, 1) for n in range(size)],
            "segment": rng.choice(np.array(["smb", "large", None]), size),
            "stage": rng.choice(["discovery", "proposal"], size),
            "opportunity_type": "new_biz",
            "amount": rng.choice([np.nan, -5.0, 100.0, 5000.0, 1e7], size),
            "deal_age_months": rng.integers(0, 12, size),
        }
    )
    return deals.assign(
        closed_won_flag=(rng.random(size) < win_rate_fn(deals)).astype("int32")
    )


def store_deals(warehouse, deals: pd.DataFrame):
    return warehouse.replace(
        DEALS.feature_table,
        warehouse.spark.createDataFrame(pa.Table.from_pandas(deals)),
    )


def test_boosted_trees_learn_interaction_without_label_leakage(warehouse):
    deals = make_synthetic_deals(
        2,
        1500,
        lambda pdf: np.where(
            (pdf["stage"] == "proposal") == (pdf["deal_age_months"] < 4), 0.9, 0.1
        ),
    )

    def run_backtest(features: pd.DataFrame) -> pd.DataFrame:
        store_deals(warehouse, features)
        return (
            modelling.backtest_models(warehouse, DEALS)
            .orderBy("model_name", "entity_id")
            .toPandas()
        )

    baseline = run_backtest(deals)
    assert set(baseline["cutoff_month"]) == {parse_date("2024-02")}
    auc_by_model = dict(
        values(
            warehouse.read("backtest_metrics").where("segment = 'all'"),
            "model_name",
            "auc",
        )
    )
    assert auc_by_model["boosted"] > 0.85 > 0.7 > auc_by_model["logistic"]
    assert (
        baseline.merge(deals, left_on="entity_id", right_on="opportunity_id")
        .groupby(["model_name", "segment_x", "stage", "amount", "deal_age_months"])[
            "p_pred"
        ]
        .nunique()
        .eq(1)
        .all()
    )

    deals.loc[deals["snapshot_month"] == parse_date("2024-02"), "closed_won_flag"] ^= 1
    np.testing.assert_allclose(
        run_backtest(deals)["p_pred"], baseline["p_pred"], atol=1e-12
    )


def test_boosted_trees_predict_base_rate_with_too_few_rows_to_split(warehouse):
    deals = make_synthetic_deals(1, 4, lambda pdf: np.array([1, 0, 0, 0]))
    store_deals(warehouse, deals)
    assert values(
        modelling.train_models(warehouse, DEALS, ["boosted"]), "p_ml"
    ) == pytest.approx([0.25] * 4)


def test_single_renewal_month_skips_validation_fit_and_backtest(spark, tmp_path):
    line_items = [
        {},
        {"contract_id": "next", "contract_end_date": parse_date("2024-06-30")},
    ]
    source_dir = write_sources(
        tmp_path, customers=[{}], subscription_line_items=line_items
    )
    encoded_df = models.encode_renewal_features(spark, source_dir)
    assert values(encoded_df, "split", "segment_index", "z_mrr") == [
        ("validation", None, None)
    ]
    assert models.fit_renewal_logistic(spark, source_dir).isEmpty()
    assert models.backtest_renewal_models(spark, source_dir).isEmpty()
    assert values(models.train_renewal_models(spark, source_dir), "p_renew_ml") == [
        1.0,
        1.0,
    ]


def test_single_class_training_data_gives_constant_prediction(warehouse):
    store_deals(warehouse, make_synthetic_deals(2, 5, lambda pdf: 1))
    assert set(
        values(modelling.train_models(warehouse, DEALS), "model_name", "p_ml")
    ) == {
        ("logistic", 1.0),
        ("boosted", 1.0),
    }
    assert values(
        warehouse.read("validation_metrics"), "model_name", "n_rows", "auc", "accuracy"
    ) == [
        ("boosted", 10, 0.0, 1.0),
        ("logistic", 10, 0.0, 1.0),
    ]


def test_empty_features_fail_training_and_return_empty_backtest(warehouse):
    schema = store_deals(warehouse, make_synthetic_deals(1, 9, lambda pdf: 1)).schema
    warehouse.replace(DEALS.feature_table, create_small_df(warehouse.spark, [], schema))
    with pytest.raises(InvalidInputError, match="deal_features"):
        modelling.train_models(warehouse, DEALS)
    assert modelling.backtest_models(warehouse, DEALS).isEmpty()


def create_metrics_df(spark, *rows):
    schema = "dataset string, model_name string, cutoff_month date, segment string, y_true int, p_pred double"
    return create_small_df(
        spark,
        [("renewals", "logistic", parse_date("2024-01"), *row) for row in rows],
        schema,
    )


def test_metrics_count_auc_ties_as_half_and_exclude_single_row_segments(spark):
    predictions_df = create_metrics_df(
        spark, ("smb", 1, 0.5), ("smb", 1, 0.9), ("large", 0, 0.5), ("all", 0, 0.0)
    )
    assert values(
        evaluation.classification_metrics(predictions_df),
        "segment",
        "n_rows",
        "auc",
        "accuracy",
    ) == [
        ("all", 4, 0.875, 0.75),
        ("smb", 2, 0.0, 1.0),
    ]


def test_bin_and_threshold_lower_bounds_are_inclusive(spark):
    predictions_df = create_metrics_df(
        spark, *(("smb", 1, p) for p in (-0.2, 0.1, 0.3, 0.7, 1.0))
    )
    assert values(evaluation.calibration_bins(predictions_df), "bin_id") == [
        1,
        2,
        4,
        8,
        10,
    ]
    assert values(
        evaluation.threshold_costs(predictions_df).where("threshold_pct = 30"),
        "tp",
        "fn",
        "expected_cost",
    ) == [(3, 2, 10.0)]


def test_reports_require_backtest_results(warehouse):
    for write_report in (
        modelling.write_calibration_bins,
        modelling.write_threshold_costs,
    ):
        with pytest.raises(MissingTableError, match="backtest_results"):
            write_report(warehouse)


@pytest.mark.parametrize(
    ("losses", "choice"),
    [
        ({"logistic": 0.504, "boosted": 0.5}, ("logistic", "stability_guardrail")),
        ({"logistic": 0.51, "boosted": 0.5}, ("boosted", "champion")),
        ({"logistic": 0.5, "boosted": 0.6}, ("logistic", "champion")),
        ({"boosted": 9.0}, ("boosted", "single_model")),
        ({}, ("logistic", "no_backtest_data_default")),
    ],
)
def test_select_champion(spark, losses, choice):
    metrics_df = create_small_df(
        spark,
        [
            ("deals", name, parse_date("2024-01"), "all", 0.0, loss)
            for name, loss in losses.items()
        ],
        METRICS_SCHEMA,
    )
    assert values(
        selection.select_champion(metrics_df).where("dataset = 'deals'"),
        "preferred_model",
        "selection_reason",
    ) == [choice]


def test_quality_gate_only_warns_when_one_model_fails(spark, warehouse, caplog):
    rows = [
        ("deals", "logistic", parse_date("2024-01"), "all", 0.30, 0.80),
        ("deals", "boosted", parse_date("2024-01"), "all", 0.31, 0.1),
    ]
    warehouse.replace("backtest_metrics", create_small_df(spark, rows, METRICS_SCHEMA))
    assert values(
        modelling.check_quality_gates(warehouse), "model_passed", "dataset_passed"
    ) == [
        (False, True),
        (True, True),
    ]
    assert [
        record.levelname
        for record in caplog.records
        if "boosted" in record.getMessage()
    ] == ["WARNING"]


def test_changing_model_selection_reuses_stored_predictions(spark, warehouse):
    assert modelling.load_published_predictions(warehouse).isEmpty()
    predictions = [
        ("deals", model, "acme", "d", parse_date("2024-01"), parse_date(as_of), p, None)
        for model, as_of, p in [
            ("logistic", "2024-01", 0.1),
            ("logistic", "2024-02", 0.2),
            ("boosted", "2024-01", 0.3),
        ]
    ]
    warehouse.replace(
        "predictions", create_small_df(spark, predictions, modelling.PREDICTION_SCHEMA)
    )

    def publish_and_load(*choices):
        if choices:
            schema = "dataset string, preferred_model string, updated_at timestamp"
            modelling.publish_selection(
                warehouse,
                create_small_df(
                    spark, [("deals", *choice) for choice in choices], schema
                ),
            )
        return values(modelling.load_published_predictions(warehouse), "source", "p_ml")

    assert publish_and_load() == [("ml_logistic", 0.2)]
    assert publish_and_load(
        ("logistic", None), ("boosted", parse_utc_timestamp("2020-01-01"))
    ) == [("ml_boosted", 0.3)]
    assert publish_and_load(
        ("boosted", parse_utc_timestamp("2020-01-01")),
        ("typo", parse_utc_timestamp("2021-01-01")),
    ) == [("ml_logistic", 0.2)]
