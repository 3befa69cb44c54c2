"""Queries for feature tables, model training and backtests."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from arrcast import graph
from arrcast.errors import NoModelError
from arrcast.jobs import modelling, tenant_models
from arrcast.models import folds
from arrcast.models.datasets import DEALS, RENEWALS, VALIDATION_MONTHS, Dataset
from arrcast.models.tenants import FEATURES, TenantSettings
from arrcast.operators.ranking import get_latest_periods
from arrcast.plans.common import marts
from arrcast.sources.warehouse import Warehouse
from arrcast.vocabulary import COMPANY_KEY, RENEWAL_KEY

CUSTOMER_ID = "bigint(entity_id) AS customer_id"
OPPORTUNITY_ID = "entity_id AS opportunity_id"

# Drops two largely redundant features and holds out more months for validation.
REDUCED_MODEL_SETTINGS = TenantSettings(
    [name for name in FEATURES if name not in ("segment_group", "usage_per_user")], 0.75
)


def _build_feature_warehouse(
    spark: SparkSession, source_dir: str, dataset: Dataset
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    shared_tables = graph.FEATURE_INPUTS if dataset is RENEWALS else ()
    marts(spark, source_dir).store(
        *shared_tables, published=[dataset.feature_table], warehouse=warehouse
    )
    return warehouse


def renewal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the labelled renewal feature table and read it back."""
    return _build_feature_warehouse(spark, source_dir, RENEWALS).read(
        RENEWALS.feature_table
    )


def deal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the labelled deal feature table and read it back."""
    return _build_feature_warehouse(spark, source_dir, DEALS).read(DEALS.feature_table)


def encode_renewal_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the renewal features by time and encode them using statistics from the training months."""
    return folds.encode_renewals(renewal_features(spark, source_dir))


def fit_renewal_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the logistic model and return its renewal probabilities for the holdout months."""
    features_df = renewal_features(spark, source_dir)
    validation_folds = folds.validation_folds(
        get_latest_periods(features_df, RENEWALS.month, VALIDATION_MONTHS + 1), RENEWALS
    )
    scored_df = folds.score_folds(features_df, RENEWALS, validation_folds, ["logistic"])
    return scored_df.selectExpr(*RENEWAL_KEY, "renewed_flag", "p_pred AS p_renew_ml")


def train_renewal_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train both models and return their stored renewal probabilities for every feature row."""
    return modelling.train_models(
        _build_feature_warehouse(spark, source_dir, RENEWALS), RENEWALS
    ).selectExpr(
        *COMPANY_KEY,
        CUSTOMER_ID,
        "month AS renewal_month",
        "model_name",
        "as_of_month",
        "p_ml AS p_renew_ml",
    )


def train_deal_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train both models and return their stored win probabilities for every deal and month."""
    return modelling.train_models(
        _build_feature_warehouse(spark, source_dir, DEALS), DEALS
    ).selectExpr(
        *COMPANY_KEY,
        OPPORTUNITY_ID,
        "month AS snapshot_month",
        "model_name",
        "as_of_month",
        "p_ml AS p_close_ml",
    )


def backtest_renewal_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return both models' walk-forward predictions for the last six renewal months."""
    results_df = modelling.backtest_models(
        _build_feature_warehouse(spark, source_dir, RENEWALS), RENEWALS
    )
    return results_df.selectExpr(
        "cutoff_month", "model_name", *COMPANY_KEY, CUSTOMER_ID, "y_true", "p_pred"
    )


def backtest_deal_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return both models' walk-forward predictions for the last six snapshot months."""
    results_df = modelling.backtest_models(
        _build_feature_warehouse(spark, source_dir, DEALS), DEALS
    )
    return results_df.selectExpr(
        "cutoff_month", "model_name", *COMPANY_KEY, OPPORTUNITY_ID, "y_true", "p_pred"
    )


def _build_training_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    model = marts(spark, source_dir, *graph.TENANT_SET_INPUTS)
    tenant_models.export_training_sets(model.tenant_training_sets, warehouse)
    return warehouse


def tenant_training_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the per-tenant renewal training sets and read them back."""
    return tenant_models.read_training_sets(
        _build_training_warehouse(spark, source_dir)
    )


def train_tenant_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train one model per tenant and return its training status and validation metrics."""
    return tenant_models.train_tenant_models(
        _build_training_warehouse(spark, source_dir)
    ).drop("calibration")


def tenant_calibration_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return predicted versus observed renewal rates for each tenant's model, before calibration."""
    results_df = tenant_models.train_tenant_models(
        _build_training_warehouse(spark, source_dir)
    )
    return results_df.selectExpr(*COMPANY_KEY, "inline(calibration)")


def calibrate_tenant_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each tenant's validation rows with their probabilities before and after calibration."""
    warehouse = _build_training_warehouse(spark, source_dir)
    tenant_models.save_tenant_models(warehouse)
    return tenant_models.calibrate_tenant_models(warehouse)


def score_tenant_renewals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every renewal with its tenant's calibrated model and return the published probabilities."""
    warehouse = _build_training_warehouse(spark, source_dir)
    tenant_models.save_tenant_models(warehouse)
    tenant_models.calibrate_tenant_models(warehouse)
    return tenant_models.score_tenant_renewals(warehouse)


def retrain_one_tenant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retrain only the tenant with the most training rows, using `REDUCED_MODEL_SETTINGS`; return all predictions."""
    warehouse = _build_training_warehouse(spark, source_dir)
    trained_df = tenant_models.train_tenant_models(warehouse).filter("trained")
    tenant_models.calibrate_tenant_models(warehouse)
    tenant_models.score_tenant_renewals(warehouse)
    retrained_company_id = None
    if largest_tenant := trained_df.orderBy(
        trained_df.n_train.desc(), "company_id"
    ).first():
        with suppress(NoModelError):
            tenant_models.retrain_tenant(
                warehouse, largest_tenant.company_id, REDUCED_MODEL_SETTINGS
            )
            retrained_company_id = largest_tenant.company_id
    return tenant_models.review_retraining(warehouse, retrained_company_id)
