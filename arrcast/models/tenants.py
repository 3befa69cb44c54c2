"""Calibrated per-tenant renewal models. Each company's model is trained only on its own data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from arrcast.errors import InvalidInputError
from arrcast.functions import array_of, formulas, literal, named, over
from arrcast.models.datasets import TENANT_FEATURE_COLUMNS
from arrcast.models.evaluation import curve_metrics, count_labels_by_score
from arrcast.models.linear import fit_linear, with_linear_score
from arrcast.operators.isotonic import fit_isotonic, with_isotonic
from arrcast.vocabulary import COMPANY_KEY, RENEWAL_KEY

FEATURES = (*TENANT_FEATURE_COLUMNS.categorical, *TENANT_FEATURE_COLUMNS.numeric)


@dataclass(frozen=True)
class TenantSettings:
    """The selected features and the fraction of renewal months, earliest first, used for training.

    The remaining months are used for validation and calibration. A row is complete if no selected feature is null.
    """

    features: Sequence[str] = FEATURES
    training_share: float = 0.8

    def __post_init__(self):
        if unknown := sorted(set(self.features) - set(FEATURES)):
            raise InvalidInputError(
                f"The training sets have no feature columns {', '.join(unknown)}."
            )
        if not self.features or not 0 < self.training_share < 1:
            raise InvalidInputError(
                "A model needs a feature, and a training share between 0 and 1."
            )

    def complete_rows(self, examples: DataFrame) -> DataFrame:
        """Replace unused features with constants, then drop rows containing nulls.

        Constant features get zero weight, and all models keep the same schema.
        """
        unused = [name for name in FEATURES if name not in self.features]
        constants = {
            name: "''" if name in TENANT_FEATURE_COLUMNS.categorical else "0"
            for name in unused
        }
        return examples.withColumns(formulas(**constants)).dropna()


def compute_time_splits(
    examples: DataFrame, settings: TenantSettings = TenantSettings()
) -> DataFrame:
    """Compute `last_training_month` and the training and validation row counts for each company with complete rows."""
    monthly_counts = (
        settings.complete_rows(examples).groupBy(*COMPANY_KEY, "renewal_month").count()
    )
    month_rank = f"row_number() {over(COMPANY_KEY, 'renewal_month')}"
    n_months = f"count(*) {over(COMPANY_KEY)}"
    return (
        monthly_counts.withColumns(
            formulas(
                trains=f"{month_rank} <= greatest(1, floor({settings.training_share} * {n_months}))"
            )
        )
        .groupBy(*COMPANY_KEY)
        .agg(
            *named(
                last_training_month="max(renewal_month) FILTER (WHERE trains)",
                n_train="sum(if(trains, count, 0))",
                n_val="sum(if(trains, 0, count))",
            )
        )
    )


def fit_models(
    examples: DataFrame, splits: DataFrame, settings: TenantSettings = TenantSettings()
) -> DataFrame:
    """Fit a model for each company with both classes in its training set and a non-empty validation set."""
    eligible = settings.complete_rows(examples).join(
        splits.filter("n_val > 0"), COMPANY_KEY
    )
    models = fit_linear(
        eligible.filter("renewal_month <= last_training_month"),
        COMPANY_KEY,
        TENANT_FEATURE_COLUMNS,
    )
    training_metadata = splits.selectExpr(
        *COMPANY_KEY,
        "last_training_month",
        f"{array_of(settings.features)} AS features",
    )
    return models.filter("only_label IS NULL").join(training_metadata, COMPANY_KEY)


def with_split(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Add a `split` column (train, validation or dropped), keeping only companies that have a model."""
    null_checks = [
        f"{name} IS NULL AND array_contains(features, {literal(name)})"
        for name in FEATURES
    ]
    split_expr = f"""CASE
        WHEN {TENANT_FEATURE_COLUMNS.label} IS NULL OR {" OR ".join(null_checks)} THEN 'dropped'
        WHEN renewal_month <= last_training_month THEN 'train'
        ELSE 'validation' END"""
    joined = examples.join(
        models.select(*COMPANY_KEY, "last_training_month", "features"), COMPANY_KEY
    )
    return joined.selectExpr(*examples.columns, f"{split_expr} AS split")


def score_validation_rows(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Score each model's complete held-out rows, returning `p_pred` and the label `y_true`."""
    held_out = with_split(examples, models).filter("split = 'validation'")
    scored = with_linear_score(held_out, models, COMPANY_KEY, TENANT_FEATURE_COLUMNS)
    return scored.selectExpr(
        *RENEWAL_KEY, f"{TENANT_FEATURE_COLUMNS.label} AS y_true", "p_pred"
    )


def validation_metrics(splits: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each company's training status and validation metrics."""
    return splits.join(
        curve_metrics(scores, COMPANY_KEY), COMPANY_KEY, "left"
    ).selectExpr(
        *COMPANY_KEY,
        "n_train",
        "n_val",
        "brier IS NOT NULL AS trained",
        "roc_auc",
        "pr_auc",
        "brier",
    )


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit an isotonic curve per company that maps model score to observed renewal rate."""
    return fit_isotonic(count_labels_by_score(scores, COMPANY_KEY), COMPANY_KEY)


def calibrate_validation_scores(scores: DataFrame, curves: DataFrame) -> DataFrame:
    """Return the validation rows with their raw and calibrated probabilities."""
    raw_scores = scores.selectExpr(
        *RENEWAL_KEY, f"y_true AS {TENANT_FEATURE_COLUMNS.label}", "p_pred AS p_raw"
    )
    return with_isotonic(raw_scores, curves, COMPANY_KEY, "p_raw", "p_calibrated")


def predict_renewals(
    examples: DataFrame, models: DataFrame, curves: DataFrame
) -> DataFrame:
    """Predict calibrated renewal probabilities for companies that have a model, including rows with null features."""
    raw_scores = with_linear_score(
        examples, models, COMPANY_KEY, TENANT_FEATURE_COLUMNS
    ).select(*RENEWAL_KEY, "as_of_month", "p_pred")
    return with_isotonic(raw_scores, curves, COMPANY_KEY, "p_pred", "p_renew_ml").drop(
        "p_pred"
    )
