"""One-hot encoding and standard scaling, fitted on each group's training rows only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arrcast.functions import formulas, literal, named, snap
from arrcast.models.datasets import FeatureColumns

MISSING_CATEGORY = "__null__"


def category_expr(column: str, feature_columns: FeatureColumns) -> str:
    """Return SQL for a categorical column. Null is its own category unless it is encoded as the baseline."""
    return (
        column
        if feature_columns.has_baseline
        else f"coalesce({column}, {literal(MISSING_CATEGORY)})"
    )


def number(column: str) -> str:
    """Return SQL that casts a column to double and fills nulls with zero."""
    return f"coalesce(double({column}), 0D)"


def fit_encoding(
    training: DataFrame, keys: Sequence[str], feature_columns: FeatureColumns
) -> DataFrame:
    """Return one row per group with its category levels, each numeric column's centre and scale, and `n_rows`.

    `only_label` is non-null only when the group has a single class.
    """
    statistics = {
        "n_rows": "coalesce(sum(n), 0)",
        "only_label": "if(min(low_label) = max(high_label), double(min(low_label)), NULL)",
    }
    for column in feature_columns.categorical:
        levels = f"sort_array(collect_set(level_{column}))"
        statistics[f"levels_{column}"] = (
            f"slice({levels}, 2, size({levels}))"
            if feature_columns.has_baseline
            else levels
        )
    partial_stats, scales = {}, {}
    for column in feature_columns.numeric:
        is_constant = f"min(low_{column}) = max(high_{column})"
        statistics[f"centre_{column}"] = (
            f"if({is_constant}, min(low_{column}), sum(total_{column}) / sum(n))"
        )
        statistics[f"scale_{column}"] = f"if({is_constant}, 1D, NULL)"
        partial_stats[f"parts_{column}"] = (
            f"collect_list(struct(n, total_{column} / n AS mean, spread_{column} AS spread))"
        )
        # Total variance is the variance within category combinations plus the variance between them.
        sum_of_squares = f"part.n * (part.spread + pow(part.mean - centre_{column}, 2))"
        stddev = f"sqrt(try_divide(aggregate(parts_{column}, 0D, (total, part) -> total + {sum_of_squares}), n_rows))"
        scales[f"scale_{column}"] = (
            f"coalesce(scale_{column}, if({stddev} = 0, 1D, {stddev}))"
        )
    group_stats = (
        _aggregate_by_categories(training, keys, feature_columns)
        .groupBy(*keys)
        .agg(*named(**statistics, **partial_stats))
    )
    return group_stats.withColumns(formulas(**scales)).drop(*partial_stats)


def _aggregate_by_categories(
    training: DataFrame, keys: Sequence[str], feature_columns: FeatureColumns
) -> DataFrame:
    """Pre-aggregate statistics per group and category combination. Unlike `collect_set`, these support Spark codegen."""
    levels = {
        f"level_{column}": category_expr(column, feature_columns)
        for column in feature_columns.categorical
    }
    aggregations = {
        "n": "count(*)",
        "low_label": f"min({feature_columns.label})",
        "high_label": f"max({feature_columns.label})",
    }
    for column in feature_columns.numeric:
        for prefix, agg_function in {
            "low": "min",
            "high": "max",
            "total": "sum",
            "spread": "var_pop",
        }.items():
            aggregations[f"{prefix}_{column}"] = f"{agg_function}({number(column)})"
    return training.groupBy(*keys, *named(**levels)).agg(*named(**aggregations))


def category_index_expr(column: str, feature_columns: FeatureColumns) -> str:
    """Return SQL for the zero-based one-hot index, or null if no level matches. Rows must be joined with their encoding."""
    return f"nullif(int(array_position(levels_{column}, {category_expr(column, feature_columns)})), 0) - 1"


def standardise_expr(column: str) -> str:
    """Return SQL for the z-score based on the training statistics. Rows must be joined with their encoding."""
    return snap(f"({number(column)} - centre_{column}) / scale_{column}")
