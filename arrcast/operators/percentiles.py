"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arrcast.functions import array_of, formulas, literal, named, over
from arrcast.operators.skew import has_hot_key, repartition_for_sort
from arrcast.sources.scratch import materialize

# The quantile sketch has a relative rank error of at most 1 / accuracy. The margin allows for that
# error and for the two adjacent values used in interpolation.
SKETCH_ACCURACY = 10_000
SKETCH_MARGIN = 3 / SKETCH_ACCURACY


def exact_percentile(
    rows: DataFrame, keys: Sequence[str], value: str, quantile: float
) -> DataFrame:
    """Compute each group's non-null count `n_values` and linearly interpolated `percentile`.

    Groups are fully sorted only if there is no hot key. `rows` is read more than once and should be materialized.
    """
    values = rows.selectExpr(
        *keys, f"{value} AS value", f"bigint({value} IS NOT NULL) AS copies"
    )
    if has_hot_key(rows, keys):
        values = _count_clamped_values(values, keys, quantile)
    (values,) = repartition_for_sort(keys, values)

    cumulative_counts = values.withColumns(
        formulas(
            reached=f"sum(copies) {over(keys, 'value', 'UNBOUNDED PRECEDING')}",
            n_values=f"sum(copies) {over(keys, 'value', 'BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}",
        )
    )
    target_rank = f"({literal(quantile)} * (n_values - 1))"
    neighbours = cumulative_counts.groupBy(*keys, "n_values").agg(
        *named(
            below=f"min(value) FILTER (WHERE reached > floor({target_rank}))",
            above=f"min(value) FILTER (WHERE reached > ceil({target_rank}))",
        )
    )
    interpolated = f"below + ({target_rank} - floor({target_rank})) * (above - below)"
    return neighbours.selectExpr(
        *keys, "n_values", f"if(below = above, below, {interpolated}) AS percentile"
    )


def _count_clamped_values(
    values: DataFrame, keys: Sequence[str], quantile: float
) -> DataFrame:
    """Clamp large groups to approximate bounds around the percentile, then count occurrences of each value.

    This preserves ranks within the bounds and leaves less than 0.1% of a large group to sort.
    """
    bound_quantiles = array_of(
        [max(0.0, quantile - SKETCH_MARGIN), min(1.0, quantile + SKETCH_MARGIN)]
    )
    sketches = values.groupBy(*keys).agg(
        *named(
            size="count(value)",
            bracket=f"percentile_approx(value, {bound_quantiles}, {SKETCH_ACCURACY})",
        )
    )
    bounds = materialize(
        sketches.filter(f"size > {SKETCH_ACCURACY}").select(*keys, "bracket")
    )
    clamp_expr = "CASE WHEN value < bracket[0] THEN bracket[0] WHEN value > bracket[1] THEN bracket[1] ELSE value END"
    clamped = values.join(bounds, list(keys), "left").withColumns(
        formulas(value=clamp_expr)
    )
    return clamped.groupBy(*keys, "value").agg(*named(copies="sum(copies)"))
