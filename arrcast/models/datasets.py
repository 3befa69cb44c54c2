"""Dataset definitions for the classifiers: features, labels and hyperparameters."""

from dataclasses import dataclass

MODEL_NAMES = ("logistic", "boosted")
DEFAULT_MODEL = "logistic"

VALIDATION_MONTHS = 3
BACKTEST_CUTOFFS = 6


@dataclass(frozen=True)
class FeatureColumns:
    """The feature and label columns that a model reads from a feature table."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    label: str
    # Whether to drop each column's first category as the baseline. It then encodes as all zeros, as nulls do.
    has_baseline: bool = False


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a boosted model. Training makes one pass over the data per level of each tree.

    `trees` is the maximum number of trees. The last `stopping_months` of training data are held out for early
    stopping: training stops at the first tree whose relative improvement in holdout loss is below `tolerance`.
    With no holdout months, or too few earlier months, all trees are trained.
    """

    trees: int = 30
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 10
    stopping_months: int = 3
    tolerance: float = 0.002


@dataclass(frozen=True)
class Dataset:
    """A prediction task shared by all companies."""

    name: str
    feature_table: str
    entity: str
    month: str
    inputs: FeatureColumns
    # Business cost of a false negative and of a false positive.
    miss_cost: float
    alarm_cost: float
    # With too few months for a full holdout: validate on the training rows if true, otherwise hold out one month.
    validates_in_sample: bool
    boosting: BoostingParams = BoostingParams()


RENEWALS = Dataset(
    name="renewals",
    feature_table="renewal_features",
    entity="customer_id",
    month="renewal_month",
    inputs=FeatureColumns(
        categorical=("segment", "segment_group", "slope_bucket"),
        numeric=(
            "mrr_pre_renewal",
            "months_to_renewal",
            "health_score",
            "trailing_usage_per_user",
            "tenure_months",
        ),
        label="renewed_flag",
    ),
    miss_cost=5.0,
    alarm_cost=1.0,
    validates_in_sample=False,
)

DEALS = Dataset(
    name="deals",
    feature_table="deal_features",
    entity="opportunity_id",
    month="snapshot_month",
    inputs=FeatureColumns(
        categorical=("segment", "stage", "opportunity_type"),
        numeric=("amount", "deal_age_months"),
        label="closed_won_flag",
    ),
    miss_cost=2.0,
    alarm_cost=3.0,
    validates_in_sample=True,
)

DATASETS = {dataset.name: dataset for dataset in (RENEWALS, DEALS)}

# Feature columns of the per-company renewal models.
TENANT_FEATURE_COLUMNS = FeatureColumns(
    categorical=("segment", "segment_group", "slope_bucket"),
    numeric=(
        "mrr_pre_renewal",
        "health_score",
        "usage_per_user",
        "trailing_usage_per_user",
        "months_to_renewal",
    ),
    label="label_renewed",
    has_baseline=True,
)
