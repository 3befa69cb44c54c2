"""Top-N-per-group operators.

Spark applies these limits in each task before the shuffle, so a group of any size sends only a
few rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arrcast.functions import formulas, named, over
from arrcast.operators.skew import repartition_for_ranking


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`."""
    ranked_df = df.withColumns(
        formulas(**{rank_col: f"row_number() {over(keys, order_by)}"})
    )
    return ranked_df.filter(f"`{rank_col}` <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group, sorted by `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def sum_top_n(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    members: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Return each group's sum (`total`), the sum of its `n` largest values (`top_total`) and any extra aggregates.

    `df` is scanned twice. If `members` (the columns that identify a row within its group) is given, the ranking
    input goes through `repartition_for_ranking`. Totals are pre-aggregated in the scan tasks, not the sort tasks.
    """
    partitioned_df = repartition_for_ranking(df, keys, members) if members else df
    top_n_df = top_n_per_key(
        partitioned_df.select(*keys, value_col), keys, f"{value_col} DESC", n, "_rank"
    )
    top_totals_df = top_n_df.groupBy(*keys).agg(*named(top_total=f"sum({value_col})"))
    return (
        df.groupBy(*keys)
        .agg(*named(total=f"sum({value_col})", **extra_aggs))
        .join(top_totals_df, list(keys))
    )


def filter_latest_periods(
    df: DataFrame, period_col: str, n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Filter to the `n` latest distinct values of `period_col`, overall or within each group."""
    periods_df = df.select(*keys, period_col).distinct()
    if keys:
        latest_df = top_n_per_key(periods_df, keys, f"{period_col} DESC", n, "_rank")
    else:
        latest_df = periods_df.orderBy(period_col, ascending=False).limit(n)
    return df.join(latest_df, [*keys, period_col], "semi").select(*df.columns)


def get_latest_periods(df: DataFrame, period_col: str, n: int) -> list:
    """Return the `n` latest distinct non-null values of `period_col`, newest first."""
    periods_df = df.select(period_col).dropna().distinct()
    return [
        row[0]
        for row in periods_df.orderBy(period_col, ascending=False).limit(n).collect()
    ]
