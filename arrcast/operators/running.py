"""Skew-tolerant running totals and ranks for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.functions import formulas, named, over
from arrcast.operators.skew import (
    has_hot_key,
    repartition_for_sort,
    repartition_by_range,
)
from arrcast.sources.scratch import materialize


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **sum_exprs: str
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each expression in `sum_exprs`.

    `order_by` lists ascending sort expressions that must uniquely order each group. Keys must not be null.
    """
    rows = materialize(rows)
    if has_hot_key(rows, keys):
        return _running_totals_by_range(rows, keys, order_by, sum_exprs)
    (rows,) = repartition_for_sort(keys, rows)
    running_window = over(keys, ", ".join(order_by), "UNBOUNDED PRECEDING")
    return rows.withColumns(
        formulas(
            **{
                name: f"sum({expr}) {running_window}"
                for name, expr in sum_exprs.items()
            }
        )
    )


def _running_totals_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], sum_exprs: dict
) -> DataFrame:
    """Compute running totals without shuffling a whole group to one task, as a plain window would.

    The rows are range-partitioned into evenly sized partitions. Each partition computes a local cumulative
    sum and adds the group's total from the preceding partitions as an offset.
    """
    range_df = repartition_by_range(rows, [*keys, *map(F.expr, order_by)])
    # Range boundaries are sampled, so materialize to ensure both reads below see the same partitioning.
    partitioned_df = materialize(range_df.withColumn("_slice", F.spark_partition_id()))
    partition_keys = [*keys, "_slice"]

    preceding_window = over(
        keys, "_slice", "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*named(**{f"_{name}": f"sum({expr})" for name, expr in sum_exprs.items()}))
        .select(
            *partition_keys,
            *named(
                **{f"_{name}": f"sum(_{name}) {preceding_window}" for name in sum_exprs}
            ),
        )
        .dropna(how="all", subset=[f"_{name}" for name in sum_exprs])
    )

    (partitioned_df,) = repartition_for_sort(partition_keys, partitioned_df)
    running_window = over(partition_keys, ", ".join(order_by), "UNBOUNDED PRECEDING")
    total_exprs = {
        name: f"sum({expr}) {running_window} + coalesce(_{name}, 0)"
        for name, expr in sum_exprs.items()
    }
    # Safe to broadcast: only a partition's first group can start earlier, so each has at most one offset row.
    joined_df = partitioned_df.join(F.broadcast(offsets_df), partition_keys, "left")
    return joined_df.withColumns(formulas(**total_exprs)).select(
        *rows.columns, *sum_exprs
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank: str
) -> DataFrame:
    """Add a 1-based row number within each group as the column `rank`."""
    ranked_df = with_running_totals(rows, keys, order_by, **{rank: "1"})
    return ranked_df.withColumns(formulas(**{rank: f"int({rank})"}))
