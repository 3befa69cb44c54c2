"""Train, backtest and select the classifiers shared by all companies.

The prediction, backtest and metrics tables are partitioned by dataset, so renewals and
deals can be run independently or concurrently.
"""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.functions import formulas, literal
from arrcast.models import evaluation, folds, registry, selection
from arrcast.models.datasets import (
    BACKTEST_CUTOFFS,
    DATASETS,
    MODEL_NAMES,
    VALIDATION_MONTHS,
    Dataset,
)
from arrcast.operators.ranking import get_latest_periods
from arrcast.operators.reshape import union_by_name
from arrcast.session import run_concurrently
from arrcast.sources.scratch import materialize
from arrcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = """
    dataset string, model_name string, company_id string, entity_id string, month date, as_of_month date,
    p_ml double, created_at timestamp"""
SELECTION_SCHEMA = """
    dataset string, preferred_model string, selection_reason string, score_logistic double, score_boosted double,
    updated_at timestamp"""

_BACKTEST_SCHEMA = "dataset string, model_name string, cutoff_month date"
REPORT_SCHEMAS = {
    "backtest_metrics": f"""{_BACKTEST_SCHEMA},
        segment string, n_rows bigint, auc double, brier double, logloss double, accuracy double""",
    "calibration_bins": f"{_BACKTEST_SCHEMA}, bin_id int, n_rows bigint, p_pred_mean double, y_true_rate double",
    "threshold_metrics": f"""{_BACKTEST_SCHEMA},
        threshold_pct int, predicted_positive bigint, tp bigint, fp bigint, tn bigint, fn bigint,
        precision double, recall double, fpr double, fnr double""",
    "cost_curves": f"{_BACKTEST_SCHEMA}, threshold_pct int, expected_cost double",
}


def read_model_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a backtest report, or return an empty DataFrame with its schema if no backtest has run."""
    return warehouse.read_optional(name, REPORT_SCHEMAS[name])


def _to_scores(scored_df: DataFrame, dataset: Dataset) -> DataFrame:
    return scored_df.select(
        "model_name", *evaluation.example_columns(dataset), "p_pred"
    )


def _to_predictions(scores: DataFrame, as_of_month: date) -> DataFrame:
    return scores.selectExpr(
        "dataset",
        "model_name",
        "company_id",
        "entity_id",
        "cutoff_month AS month",
        f"{literal(as_of_month)} AS as_of_month",
        "p_pred AS p_ml",
        "current_timestamp() AS created_at",
    )


def _compute_overall_metrics(scores: DataFrame, as_of_month: date) -> DataFrame:
    pooled_df = scores.withColumns(
        formulas(cutoff_month=literal(as_of_month), segment="'all'")
    )
    return (
        evaluation.classification_metrics(pooled_df)
        .drop("segment")
        .withColumnRenamed("cutoff_month", "as_of_month")
    )


def _store(
    warehouse: Warehouse, name: str, df: DataFrame, dataset: Dataset
) -> DataFrame:
    return warehouse.replace_partition(name, df, "dataset", dataset.name)


def train_models(
    warehouse: Warehouse,
    dataset: Dataset,
    models: Sequence[str] = MODEL_NAMES,
    validation_months: int = VALIDATION_MONTHS,
) -> DataFrame:
    """Validate on the latest months, refit on all rows and save those models; store and return their predictions."""
    features = warehouse.read(dataset.feature_table)
    latest_months = get_latest_periods(features, dataset.month, validation_months + 1)
    splits = [
        folds.final_fold(latest_months, dataset),
        *folds.validation_folds(latest_months, dataset, validation_months),
    ]
    fit_results = folds.fit_folds(features, dataset, splits, models)
    scored_df = folds.all_scores(fit_results)
    final_scores, validation_scores = (
        _to_scores(scored_df.filter(F.col("fold") == name), dataset)
        for name in ("final", "validation")
    )
    tasks = [
        lambda: _store(
            warehouse,
            "predictions",
            _to_predictions(final_scores, latest_months[0]),
            dataset,
        ),
        lambda: _store(
            warehouse,
            "validation_metrics",
            _compute_overall_metrics(validation_scores, latest_months[0]),
            dataset,
        ),
    ]
    for name, fit_result in fit_results.items():
        saved_model = registry.SavedModel(fit_result.models["final"], latest_months[0])
        tasks.append(
            partial(registry.save_model, warehouse, dataset, name, saved_model)
        )
    return run_concurrently(warehouse.spark, tasks)[0]


def score_with_saved_models(
    warehouse: Warehouse, dataset: Dataset, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Score the dataset's entire feature table with the saved models, then overwrite and return its predictions.

    This is inference only, so labels are not required. If any model is missing, nothing is written.
    """
    features = warehouse.read(dataset.feature_table).withColumn(
        dataset.inputs.label, F.lit(None).cast("int")
    )

    def predict(model_name: str) -> DataFrame:
        classifier, as_of_month = registry.load_model(warehouse, dataset, model_name)
        scored_df = classifier.with_score(features).withColumn(
            "model_name", F.lit(model_name)
        )
        return _to_predictions(_to_scores(scored_df, dataset), as_of_month)

    prediction_dfs = run_concurrently(
        warehouse.spark, [partial(predict, name) for name in models]
    )
    return _store(warehouse, "predictions", union_by_name(prediction_dfs), dataset)


def backtest_models(
    warehouse: Warehouse,
    dataset: Dataset,
    models: Sequence[str] = MODEL_NAMES,
    cutoffs: int = BACKTEST_CUTOFFS,
) -> DataFrame:
    """Run a walk-forward backtest over the latest months and store the scores and metrics."""
    features = warehouse.read(dataset.feature_table)
    scored_df = folds.score_folds(
        features, dataset, folds.walk_forward_folds(features, dataset, cutoffs), models
    )
    results = _store(
        warehouse, "backtest_results", _to_scores(scored_df, dataset), dataset
    )
    _store(
        warehouse,
        "backtest_metrics",
        evaluation.classification_metrics(results),
        dataset,
    )
    return results


def write_calibration_bins(warehouse: Warehouse) -> DataFrame:
    """Recompute and overwrite the calibration bins from the stored backtest results."""
    return warehouse.replace(
        "calibration_bins",
        evaluation.calibration_bins(warehouse.read("backtest_results")),
    )


def write_threshold_costs(warehouse: Warehouse) -> DataFrame:
    """Overwrite the threshold metrics and cost curves from the stored backtest results, and return them joined."""
    costs = materialize(evaluation.threshold_costs(warehouse.read("backtest_results")))
    join_keys = [*evaluation.BACKTEST_KEYS, "threshold_pct"]
    metrics = warehouse.replace("threshold_metrics", costs.drop("expected_cost"))
    return metrics.join(
        warehouse.replace("cost_curves", costs.select(*join_keys, "expected_cost")),
        join_keys,
    )


def publish_selection(warehouse: Warehouse, selection_df: DataFrame) -> DataFrame:
    """Overwrite the model selection, adding `updated_at` with the current timestamp if the column is missing."""
    timestamped_df = (
        selection_df
        if "updated_at" in selection_df.columns
        else selection_df.withColumn("updated_at", F.current_timestamp())
    )
    return warehouse.replace("model_selection", timestamped_df)


def select_champions(warehouse: Warehouse) -> DataFrame:
    """Select each dataset's champion model from the stored backtests, falling back to the default if there are none."""
    return publish_selection(
        warehouse,
        selection.select_champion(read_model_report(warehouse, "backtest_metrics")),
    )


def load_published_predictions(warehouse: Warehouse) -> DataFrame:
    """Load the predictions to use in the forecast. The predictions and model selection tables are both optional."""
    predictions = warehouse.read_optional("predictions", PREDICTION_SCHEMA)
    return selection.preferred_predictions(
        predictions, warehouse.read_optional("model_selection", SELECTION_SCHEMA)
    )


def get_models_version(warehouse: Warehouse) -> str:
    """Return a hash that changes whenever models, predictions or the model selection are written. Scans no rows."""
    model_versions = [
        registry.get_model_versions(warehouse, dataset) for dataset in DATASETS.values()
    ]
    schemas = {"predictions": PREDICTION_SCHEMA, "model_selection": SELECTION_SCHEMA}
    input_files = [
        sorted(warehouse.read_optional(name, schema).inputFiles())
        for name, schema in schemas.items()
    ]
    return hashlib.sha256(repr([model_versions, input_files]).encode()).hexdigest()


def check_quality_gates(
    warehouse: Warehouse,
    thresholds: Mapping[str, selection.QualityThresholds] | None = None,
) -> DataFrame:
    """Evaluate each model against the quality gates, store the results and log any failures."""
    gates = warehouse.replace(
        "quality_gates",
        selection.quality_gates(warehouse.read("backtest_metrics"), thresholds),
    )
    # Safe to collect: at most one row per dataset and model.
    for gate in gates.filter("NOT model_passed").collect():
        log.log(
            logging.WARNING if gate.dataset_passed else logging.ERROR,
            "The %s model for %s fails its gate with Brier score %.4f and log loss %.4f; %s.",
            gate.model_name,
            gate.dataset,
            gate.brier,
            gate.logloss,
            "the other model passes" if gate.dataset_passed else "no model passes",
        )
    return gates
