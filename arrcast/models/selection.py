"""Champion model selection for the forecast, and quality gates for release."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from arrcast.functions import formulas, is_in, literal, lookup, named, over
from arrcast.models.datasets import (
    BACKTEST_CUTOFFS,
    DATASETS,
    DEFAULT_MODEL,
    MODEL_NAMES,
)
from arrcast.models.evaluation import BACKTEST_KEYS
from arrcast.operators.ranking import first_per_key
from arrcast.operators.reshape import create_constants_df, union_by_name

# Lower is better: mean log loss and Brier score, plus a smaller penalty for month-to-month variation.
MODEL_SCORE = """avg(logloss) + 0.5D * avg(brier)
    + 0.25D * coalesce(stddev_samp(logloss), 0D) + 0.10D * coalesce(stddev_samp(brier), 0D)"""

# Minimum relative improvement required to switch away from the simpler model.
MIN_CHAMPION_MARGIN = 0.01

GOOD_CALIBRATION_BRIER = 0.25


class QualityThresholds(NamedTuple):
    """Maximum backtest Brier score and log loss allowed for release."""

    brier: float
    logloss: float


DEFAULT_QUALITY_THRESHOLDS = {
    "renewals": QualityThresholds(0.25, 0.75),
    "deals": QualityThresholds(0.30, 0.80),
}


def filter_latest_cutoffs(
    metrics: DataFrame, n_cutoffs: int, keys: tuple[str, ...] = ("dataset",)
) -> DataFrame:
    """Filter a metrics table to each group's latest `n_cutoffs` cutoffs."""
    ranked = metrics.withColumns(
        formulas(age=f"dense_rank() {over(keys, 'cutoff_month DESC')}")
    )
    return ranked.filter(f"age <= {n_cutoffs}").drop("age")


def build_manual_selection(
    spark: SparkSession, choices: Mapping[str, str]
) -> DataFrame:
    """Build a selection table from configured choices. Datasets without a valid choice get the default model."""
    model_by_dataset = {
        name: choices[name] if choices.get(name) in MODEL_NAMES else DEFAULT_MODEL
        for name in DATASETS
    }
    return create_constants_df(spark, "dataset", DATASETS).withColumns(
        formulas(
            preferred_model=lookup(
                "dataset",
                {name: literal(model) for name, model in model_by_dataset.items()},
            ),
            selection_reason="'configured'",
            **{f"score_{name}": "double(NULL)" for name in MODEL_NAMES},
        )
    )


def select_champion(metrics: DataFrame) -> DataFrame:
    """Select each dataset's preferred model from its six latest backtests and record the reason."""
    recent = filter_latest_cutoffs(metrics.filter("segment = 'all'"), BACKTEST_CUTOFFS)
    scores = recent.groupBy("dataset", "model_name").agg(*named(score=MODEL_SCORE))
    pivoted_scores = (
        union_by_name(
            [scores, create_constants_df(metrics.sparkSession, "dataset", DATASETS)]
        )
        .groupBy("dataset")
        .agg(
            *named(
                **{
                    f"score_{name}": f"max(score) FILTER (WHERE model_name = '{name}')"
                    for name in MODEL_NAMES
                }
            )
        )
    )
    reason = f"""CASE
        WHEN score_logistic IS NULL AND score_boosted IS NULL THEN 'no_backtest_data_default'
        WHEN score_logistic IS NULL OR score_boosted IS NULL THEN 'single_model'
        WHEN abs(score_logistic - score_boosted) < {MIN_CHAMPION_MARGIN} * greatest(score_logistic, score_boosted)
            THEN 'stability_guardrail'
        ELSE 'champion' END"""
    boosted_wins = """selection_reason = 'single_model' AND score_logistic IS NULL
        OR selection_reason = 'champion' AND score_boosted < score_logistic"""
    return pivoted_scores.withColumns(formulas(selection_reason=reason)).selectExpr(
        "dataset",
        f"if({boosted_wins}, 'boosted', 'logistic') AS preferred_model",
        "selection_reason",
        "score_logistic",
        "score_boosted",
    )


def quality_gates(
    metrics: DataFrame, thresholds: Mapping[str, QualityThresholds] | None = None
) -> DataFrame:
    """Check each model's latest backtest against the thresholds. A dataset passes if any of its models does."""
    pass_conditions = {
        name: f"brier <= {literal(limit.brier)} AND logloss <= {literal(limit.logloss)}"
        for name, limit in (DEFAULT_QUALITY_THRESHOLDS | dict(thresholds or {})).items()
    }
    latest = first_per_key(
        metrics.filter("segment = 'all'"),
        ["dataset", "model_name"],
        "cutoff_month DESC",
    )
    gates = latest.select(
        *BACKTEST_KEYS,
        "brier",
        "logloss",
        *named(model_passed=lookup("dataset", pass_conditions)),
    )
    return gates.withColumns(
        formulas(dataset_passed=f"bool_or(model_passed) {over(['dataset'])}")
    )


def with_backtest_sizes(gates: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each backtest's counts of scored rows and positives to its quality gate result."""
    sizes = scores.groupBy(*BACKTEST_KEYS).agg(
        *named(n_rows="count(*)", n_positive="sum(y_true)")
    )
    return sizes.join(gates, BACKTEST_KEYS)


def model_scorecard(metrics: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the latest backtest metrics per model and segment, joined with the champion selection."""
    is_calibrated = f"avg(brier) {over(['dataset'])} <= {GOOD_CALIBRATION_BRIER}"
    return (
        filter_latest_cutoffs(metrics, 1)
        .join(selection, "dataset", "left")
        .selectExpr(
            "dataset",
            "model_name",
            "segment",
            "cutoff_month",
            "auc",
            "brier",
            "logloss",
            f"model_name = coalesce(preferred_model, {literal(DEFAULT_MODEL)}) AS is_champion",
            "selection_reason",
            f"if(dataset = 'renewals', {is_calibrated}, NULL) AS calibration_good",
        )
    )


def filter_preferred_models(df: DataFrame, selection: DataFrame) -> DataFrame:
    """Keep rows whose `model_name` matches their dataset's latest selection; a null `updated_at` counts as oldest."""
    latest = first_per_key(
        selection.filter(is_in("dataset", DATASETS)),
        ["dataset"],
        "updated_at DESC NULLS LAST",
    )
    valid = latest.filter(is_in("preferred_model", MODEL_NAMES))
    # The map has at most one entry per dataset. A map lookup avoids a join on a key with only two distinct values.
    model_by_dataset = valid.selectExpr(
        "map_from_entries(collect_list(struct(dataset, preferred_model)))"
    ).scalar()
    is_preferred = f"model_name = coalesce(try_element_at(choices, dataset), {literal(DEFAULT_MODEL)})"
    return (
        df.withColumn("choices", model_by_dataset).filter(is_preferred).drop("choices")
    )


def preferred_predictions(predictions: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the preferred model's latest prediction per entity (customer or deal) and month."""
    keys = ["dataset", "company_id", "entity_id", "month"]
    latest = first_per_key(
        filter_preferred_models(predictions, selection), keys, "as_of_month DESC"
    )
    return latest.selectExpr(
        *keys, "as_of_month", "p_ml", "concat('ml_', model_name) AS source"
    )
