"""Isotonic regression of binary labels on probabilities, with one curve per group.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of merge order.
Each sorted range partition is therefore pooled locally, and only the few remaining blocks are
shuffled to one task per group.
"""

import sys
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from arrcast.functions import formulas, over

# Pickle the numeric helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of equal-width bins over [0, 1], used to match scores to curve segments with an equi-join.
LOOKUP_CELLS = 64


def fit_isotonic(label_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing curve per group, as blocks of scores from `low` to `high` with fitted value `level`.

    `label_counts` has one row per group and distinct `p_pred`, with its `positives` and `negatives`.
    """
    keys = list(keys)
    blocks = label_counts.selectExpr(
        *keys,
        "p_pred AS low",
        "p_pred AS high",
        "positives",
        "positives + negatives AS size",
    )
    sorted_blocks = blocks.repartitionByRange(*keys, "low").sortWithinPartitions(
        *keys, "low"
    )
    pooled = sorted_blocks.mapInPandas(partial(_pool_partition, keys), blocks.schema)
    curves = pooled.groupBy(*keys).applyInPandas(
        partial(_pool_group, keys), blocks.schema
    )
    return curves.selectExpr(*keys, "low", "high", "positives / size AS level")


def with_isotonic(
    df: DataFrame,
    curves: DataFrame,
    keys: Sequence[str],
    score_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the curve's value at `score_col`, which must be in [0, 1].

    Values are linearly interpolated between blocks and constant beyond the ends of the curve.
    Rows whose group has no curve are dropped.
    """
    window = over(keys, "low")
    segments = curves.selectExpr(
        *keys,
        f"if(lag(low) {window} IS NULL, 0D, low) AS _from",
        f"lead(low) {window} AS _until",
        "high AS _high",
        "level AS _level",
        f"lead(level) {window} AS _next_level",
    )
    bins = f"sequence(int(_from * {LOOKUP_CELLS}), int(coalesce(_until, 1D) * {LOOKUP_CELLS}))"
    increment = f"({score_col} - _high) / (_until - _high) * (_next_level - _level)"
    return (
        df.withColumns(
            formulas(_cell=f"coalesce(int({score_col} * {LOOKUP_CELLS}), -1)")
        )
        .join(segments.selectExpr("*", f"explode({bins}) AS _cell"), [*keys, "_cell"])
        .where(f"{score_col} >= _from AND (_until IS NULL OR {score_col} < _until)")
        .selectExpr(
            *df.columns,
            f"if({score_col} <= _high OR _until IS NULL, _level, least(_level + {increment}, _next_level)) AS {output_col}",
        )
    )


def _pool_partition(keys, batches):
    pooled = [_pool_adjacent_violators(keys, batch) for batch in batches if len(batch)]
    if pooled:
        yield _pool_adjacent_violators(keys, pd.concat(pooled))


def _pool_group(keys, blocks):
    return _pool_adjacent_violators(keys, blocks.sort_values("low"))


def _pool_adjacent_violators(keys: list[str], blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent sorted blocks until the positive rate is strictly increasing within each group."""
    is_group_start = (blocks[keys] != blocks[keys].shift()).any(axis=1).to_numpy()
    positives = blocks["positives"].to_numpy()
    size = blocks["size"].to_numpy()
    starts = np.arange(len(blocks))
    while True:
        boundaries = np.flatnonzero(
            is_group_start[starts] | (np.diff(positives / size, prepend=-1) > 0)
        )
        if len(boundaries) == len(starts):
            break
        starts = starts[boundaries]
        positives = np.add.reduceat(positives, boundaries)
        size = np.add.reduceat(size, boundaries)
    high = np.maximum.reduceat(blocks["high"].to_numpy(), starts)
    return blocks.iloc[starts].assign(high=high, positives=positives, size=size)
