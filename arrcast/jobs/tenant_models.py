"""Export training sets, then train, calibrate and score per-company renewal models, for one company or all at once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.errors import InvalidInputError, NoModelError
from arrcast.functions import named
from arrcast.models import evaluation, tenants
from arrcast.models.datasets import TENANT_FEATURE_COLUMNS
from arrcast.models.linear import with_linear_score
from arrcast.models.tenants import TenantSettings
from arrcast.operators.reshape import union_by_name
from arrcast.session import run_concurrently
from arrcast.sources import files
from arrcast.sources.layouts import Layout
from arrcast.sources.scratch import materialize
from arrcast.sources.warehouse import Warehouse, create_empty_df
from arrcast.vocabulary import COMPANY_KEY, RENEWAL_KEY

TRAINING_SETS_TABLE = "tenant_training_sets"
SPLITS_TABLE = "tenant_splits"
MODELS_TABLE = "tenant_models"
METRICS_TABLE = "tenant_metrics"
CALIBRATED_MODELS_TABLE = "tenant_calibrated_models"
PREDICTIONS_TABLE = "tenant_predictions"

TRAINING_SET_SCHEMA = """
    company_id string, customer_id bigint, renewal_month date, as_of_month date, segment string,
    segment_group string, slope_bucket string, mrr_pre_renewal double, health_score int, usage_per_user double,
    trailing_usage_per_user double, months_to_renewal int, label_renewed int"""

# Partition by a copy of the id, so `company_id` stays in the data files with its exact type.
PARTITION_COLUMN = "company"


def export_training_sets(examples: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the training set of each company in `examples`. Large sets span several files, in sorted order."""
    sort_columns = [PARTITION_COLUMN, "customer_id", "renewal_month"]
    # Materialize first, or sampling the range boundaries would recompute the examples.
    export_df = materialize(examples).withColumn(PARTITION_COLUMN, F.col("company_id"))
    warehouse.replace_partitions(
        TRAINING_SETS_TABLE,
        export_df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        PARTITION_COLUMN,
    )


def read_training_sets(warehouse: Warehouse) -> DataFrame:
    """Read all exported training sets. Raises InvalidInputError if a required column is missing."""
    empty_df = create_empty_df(warehouse.spark, TRAINING_SET_SCHEMA)
    if warehouse.has(TRAINING_SETS_TABLE) and not files.list_matching_names(
        warehouse.spark, warehouse.path(TRAINING_SETS_TABLE), "[!_.]*"
    ):
        return empty_df
    stored_df = warehouse.read(TRAINING_SETS_TABLE)
    missing_columns = [
        column for column in empty_df.columns if column not in stored_df.columns
    ]
    if missing_columns:
        raise InvalidInputError(
            f"The exported training sets lack the columns {', '.join(missing_columns)}; export them again."
        )
    return stored_df.select(*empty_df.columns)


def save_tenant_models(
    warehouse: Warehouse,
    company: str | None = None,
    settings: TenantSettings = TenantSettings(),
) -> None:
    """Fit and save a model and its feature encoding for every trainable company, or only for `company`.

    If `company` is given and cannot be trained, raises NoModelError and leaves the tables unchanged.
    """
    examples = _filter_by_company(read_training_sets(warehouse), company)
    splits = materialize(tenants.compute_time_splits(examples, settings))
    models = tenants.fit_models(examples, splits, settings)
    if company is not None and models.isEmpty():
        missing_data = (
            "complete exported rows"
            if splits.isEmpty()
            else "one of the outcomes, or a month to validate on"
        )
        raise NoModelError(
            f"Company '{company}' cannot be trained: it lacks {missing_data}."
        )
    write_tasks = [
        partial(_store, warehouse, name, df, company)
        for name, df in ((SPLITS_TABLE, splits), (MODELS_TABLE, models))
    ]
    run_concurrently(warehouse.spark, write_tasks)


def train_tenant_models(
    warehouse: Warehouse,
    company: str | None = None,
    settings: TenantSettings = TenantSettings(),
) -> DataFrame:
    """Train and save models for one or all companies, and return their validation metrics.

    The metrics are also written as one JSON document per company, with a ten-bin curve in `calibration`.
    """
    save_tenant_models(warehouse, company, settings)
    splits, models = (
        _filter_by_company(warehouse.read(name), company)
        for name in (SPLITS_TABLE, MODELS_TABLE)
    )
    scores = materialize(
        tenants.score_validation_rows(
            _filter_by_company(read_training_sets(warehouse), company), models
        )
    )
    curves = (
        evaluation.calibration_bins(scores, COMPANY_KEY)
        .groupBy(*COMPANY_KEY)
        .agg(
            *named(
                calibration="sort_array(collect_list(struct(bin_id, n_rows, p_pred_mean, y_true_rate)))"
            )
        )
    )
    metrics = materialize(
        tenants.validation_metrics(splits, scores).join(curves, COMPANY_KEY, "left")
    )
    writer = files.create_table_writer(
        _repartition_by_company(metrics), warehouse.path(METRICS_TABLE), "json"
    ).partitionBy(PARTITION_COLUMN)
    writer.save(
        ignoreNullFields=False,
        partitionOverwriteMode="static" if company is None else "dynamic",
    )
    return metrics


def calibrate_tenant_models(
    warehouse: Warehouse, company: str | None = None
) -> DataFrame:
    """Calibrate the saved models for one or all companies, and return raw and calibrated validation scores.

    The calibration curves are stored in the same table as a copy of their models, so neither retraining nor
    an interrupted job can leave them out of sync.
    """
    models = _filter_by_company(warehouse.read(MODELS_TABLE), company)
    if company is not None and models.isEmpty():
        raise NoModelError(f"Company '{company}' has no saved model to calibrate.")
    scores = materialize(
        tenants.score_validation_rows(
            _filter_by_company(read_training_sets(warehouse), company), models
        )
    )
    curves = tenants.fit_calibration(scores).selectExpr(
        *COMPANY_KEY, "struct(low, high, level) AS curve"
    )
    _store(warehouse, CALIBRATED_MODELS_TABLE, union_by_name([models, curves]), company)
    return tenants.calibrate_validation_scores(
        scores, read_calibrated_models(warehouse, company)[1]
    )


def read_calibrated_models(
    warehouse: Warehouse, company: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the calibrated models and their calibration curves."""
    stored_df = _filter_by_company(warehouse.read(CALIBRATED_MODELS_TABLE), company)
    return stored_df.filter("curve IS NULL").drop("curve"), stored_df.filter(
        "curve IS NOT NULL"
    ).select(*COMPANY_KEY, "curve.*")


def score_tenant_renewals(
    warehouse: Warehouse, company: str | None = None
) -> DataFrame:
    """Overwrite the predictions for one or all companies, and return the full table, which may be empty."""
    examples = _filter_by_company(read_training_sets(warehouse), company)
    _store(
        warehouse,
        PREDICTIONS_TABLE,
        tenants.predict_renewals(examples, *read_calibrated_models(warehouse, company)),
        company,
    )
    return warehouse.read(PREDICTIONS_TABLE).drop(PARTITION_COLUMN)


def retrain_tenant(
    warehouse: Warehouse, company: str, settings: TenantSettings
) -> None:
    """Retrain, recalibrate and rescore one company without touching other companies' files."""
    train_tenant_models(warehouse, company, settings)
    calibrate_tenant_models(warehouse, company)
    score_tenant_renewals(warehouse, company)


def review_retraining(warehouse: Warehouse, company: str | None) -> DataFrame:
    """Return all stored predictions, with `split` and `p_raw` populated for the `retrained` company, if any."""
    is_retrained = F.col("company_id").eqNullSafe(company)
    models = read_calibrated_models(warehouse)[0].filter(is_retrained)
    examples = tenants.with_split(read_training_sets(warehouse), models)
    raw_scores = with_linear_score(
        examples, models, COMPANY_KEY, TENANT_FEATURE_COLUMNS
    ).selectExpr(*RENEWAL_KEY, "split", "p_pred AS p_raw")
    predictions = warehouse.read(PREDICTIONS_TABLE).join(
        raw_scores, RENEWAL_KEY, "left"
    )
    return predictions.select(
        *RENEWAL_KEY, is_retrained.alias("retrained"), "split", "p_raw", "p_renew_ml"
    )


def _filter_by_company(rows: DataFrame, company: str | None) -> DataFrame:
    return (
        rows if company is None else rows.filter(F.col("company_id") == company)
    ).drop(PARTITION_COLUMN)


def _repartition_by_company(rows: DataFrame) -> DataFrame:
    """Repartition by company so that all cores share the overhead of opening many small output files."""
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return rows.withColumn(PARTITION_COLUMN, F.col("company_id")).repartition(
        num_partitions, PARTITION_COLUMN
    )


def _store(
    warehouse: Warehouse, name: str, rows: DataFrame, company: str | None
) -> None:
    """Overwrite a table partitioned by company, either in full or only the partition for `company`."""
    output_df = rows.withColumn(PARTITION_COLUMN, F.col("company_id"))
    if company is not None and warehouse.has(name) and warehouse.is_partitioned(name):
        warehouse.replace_partitions(name, output_df, PARTITION_COLUMN)
        return
    warehouse.replace(name, output_df, Layout(partition_by=PARTITION_COLUMN))
    if not warehouse.is_partitioned(name):
        # An empty DataFrame creates no partition directories, so write an empty unpartitioned table instead.
        warehouse.replace(name, create_empty_df(warehouse.spark, rows.schema))
