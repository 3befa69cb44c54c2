"""Model evaluation: ranking metrics, probability metrics, calibration and threshold costs.

The input is always a scores DataFrame with a predicted probability `p_pred` and a label `y_true`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from arrcast.functions import clamp, formulas, literal, lookup, named, ratio_or_zero
from arrcast.models.datasets import DATASETS, Dataset
from arrcast.operators.isotonic import fit_isotonic, with_isotonic
from arrcast.operators.reshape import explode_constants
from arrcast.operators.running import with_rank, with_running_totals
from arrcast.session import run_concurrently
from arrcast.sources.scratch import materialize

BACKTEST_KEYS = ["dataset", "model_name", "cutoff_month"]
COMPANY_MODEL_KEYS = ["dataset", "model_name", "company_id"]
SCORE_COLUMNS = [
    *BACKTEST_KEYS,
    "company_id",
    "entity_id",
    "segment",
    "y_true",
    "p_pred",
]

# Clip probabilities so log loss stays finite when a prediction of exactly 0 or 1 is wrong.
PROBABILITY_FLOOR = 1e-7

MIN_SEGMENT_ROWS = 2
CALIBRATION_BINS = 10
THRESHOLD_PERCENTS = range(10, 100, 10)

# Aggregates `_cumulative_label_counts` rows: the fraction of correctly ranked positive-negative pairs.
# Ties count as half.
ROC_AUC = "try_divide(sum(negatives * (true_hits - positives / 2)), double(sum(positives)) * sum(negatives))"


def example_columns(dataset: Dataset) -> list[Column]:
    """Return a dataset's identifier and label columns, aliased to the common scores schema."""
    return named(
        dataset=literal(dataset.name),
        cutoff_month=dataset.month,
        company_id="company_id",
        entity_id=f"string({dataset.entity})",
        segment="coalesce(segment, 'unknown')",
        y_true=dataset.inputs.label,
    )


def count_labels_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct score."""
    return scores.groupBy(*keys, "p_pred").agg(
        *named(positives="sum(y_true)", negatives="sum(1 - y_true)")
    )


def _cumulative_label_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend `count_labels_by_score` with the cumulative positives and negatives at or above each score."""
    label_counts = count_labels_by_score(scores, keys)
    return with_running_totals(
        label_counts, keys, ["-p_pred"], true_hits="positives", false_hits="negatives"
    )


def _mean_over_rows(if_positive: str, if_negative: str) -> str:
    return f"sum(positives * {if_positive} + negatives * {if_negative}) / sum(positives + negatives)"


BRIER_SCORE = _mean_over_rows("pow(1 - p_pred, 2)", "pow(p_pred, 2)")


def classification_metrics(scores: DataFrame) -> DataFrame:
    """Compute AUC, Brier score, log loss and accuracy per backtest, overall (segment 'all') and by segment.

    A single-class group has no pairs to rank and gets an AUC of 0.
    """
    group_keys = [*BACKTEST_KEYS, "segment"]
    clipped = scores.selectExpr(
        *BACKTEST_KEYS,
        "explode(if(segment = 'all', array('all'), array('all', segment))) AS segment",
        "y_true",
        f"{clamp('p_pred', PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)} AS p_pred",
    )
    metrics = (
        _cumulative_label_counts(clipped, group_keys)
        .groupBy(*group_keys)
        .agg(
            *named(
                n_rows="sum(positives + negatives)",
                auc=f"coalesce({ROC_AUC}, 0D)",
                brier=BRIER_SCORE,
                logloss=_mean_over_rows("-ln(p_pred)", "-ln(1 - p_pred)"),
                accuracy=_mean_over_rows("int(p_pred >= 0.5)", "int(p_pred < 0.5)"),
            )
        )
    )
    return metrics.filter(f"segment = 'all' OR n_rows >= {MIN_SEGMENT_ROWS}")


def curve_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute PR AUC, ROC AUC and Brier score per group.

    The precision-recall curve starts at precision 1 and is integrated with the trapezoidal rule.
    A single-class group gets the chance-level ROC AUC of 0.5.
    """
    precision = "true_hits / (true_hits + false_hits)"
    prev_precision = "coalesce(try_divide(true_hits - positives, true_hits + false_hits - positives - negatives), 1D)"
    return (
        _cumulative_label_counts(scores, keys)
        .groupBy(*keys)
        .agg(
            *named(
                n_rows="sum(positives + negatives)",
                n_positive="sum(positives)",
                pr_auc=f"try_divide(sum(positives * ({precision} + {prev_precision}) / 2), sum(positives))",
                roc_auc=f"coalesce({ROC_AUC}, 0.5D)",
                brier=BRIER_SCORE,
            )
        )
    )


def calibration_bins(
    scores: DataFrame, keys: Sequence[str] = tuple(BACKTEST_KEYS)
) -> DataFrame:
    """Compute the mean prediction and observed positive rate in ten equal-width bins, omitting empty bins."""
    return (
        scores.withColumns(formulas(p_pred=clamp("p_pred", 0.0, 1.0)))
        .groupBy(
            *keys,
            *named(
                bin_id=f"least(int(p_pred * {CALIBRATION_BINS}) + 1, {CALIBRATION_BINS})"
            ),
        )
        .agg(
            *named(
                n_rows="count(*)", p_pred_mean="avg(p_pred)", y_true_rate="avg(y_true)"
            )
        )
    )


def threshold_costs(scores: DataFrame) -> DataFrame:
    """Compute the confusion matrix, error rates and business cost at thresholds of 10, 20, ... 90 percent."""
    when_clauses = " ".join(
        f"WHEN p_pred >= {literal(pct / 100)} THEN {pct}"
        for pct in reversed(THRESHOLD_PERCENTS)
    )
    bin_counts = scores.groupBy(
        *BACKTEST_KEYS, "y_true", *named(reached=f"CASE {when_clauses} ELSE 0 END")
    ).count()

    def count_where(condition: str) -> str:
        return f"sum(if({condition}, count, 0))"

    meets_threshold = "reached >= threshold_pct"
    cost_exprs = {
        name: f"{literal(spec.miss_cost)} * fn + {literal(spec.alarm_cost)} * fp"
        for name, spec in DATASETS.items()
    }
    return (
        explode_constants(bin_counts, "threshold_pct", THRESHOLD_PERCENTS)
        .groupBy(*BACKTEST_KEYS, "threshold_pct")
        .agg(
            *named(
                predicted_positive=count_where(meets_threshold),
                tp=count_where(f"{meets_threshold} AND y_true = 1"),
                fp=count_where(f"{meets_threshold} AND y_true = 0"),
                tn=count_where(f"NOT {meets_threshold} AND y_true = 0"),
                fn=count_where(f"NOT {meets_threshold} AND y_true = 1"),
            )
        )
        .withColumns(
            formulas(
                precision=ratio_or_zero("tp", "tp + fp"),
                recall=ratio_or_zero("tp", "tp + fn"),
                fpr=ratio_or_zero("fp", "fp + tn"),
                fnr=ratio_or_zero("fn", "tp + fn"),
                expected_cost=lookup("dataset", cost_exprs),
            )
        )
    )


def isotonic_calibration(
    scores: DataFrame, keys: Sequence[str] = tuple(COMPANY_MODEL_KEYS)
) -> DataFrame:
    """Return each group's distinct scores with their ascending rank and calibrated probability."""
    label_counts = materialize(count_labels_by_score(scores, keys))
    ranked, curves = run_concurrently(
        scores.sparkSession,
        [
            lambda: with_rank(label_counts, keys, ["p_pred"], "score_rank"),
            lambda: materialize(fit_isotonic(label_counts, keys)),
        ],
    )
    ranked_counts = ranked.selectExpr(
        *keys, "score_rank", "p_pred", "positives + negatives AS n_rows"
    )
    return with_isotonic(ranked_counts, curves, keys, "p_pred", "p_calibrated")
