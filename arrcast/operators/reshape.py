"""Helpers to union and diff DataFrames, and to cross join them with small dimensions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrcast.functions import array_of, literal

MAX_AXIS_LENGTH = 1000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows found in only one of two table versions: inserts, deletes and both versions of each update."""
    return union_by_name([old_df.exceptAll(new_df), new_df.exceptAll(old_df)])


def explode_constants(df: DataFrame, col_name: str, values: Iterable) -> DataFrame:
    """Repeat every row once per constant in `values`, adding the constant as `col_name`."""
    return df.selectExpr("*", f"explode({array_of(values)}) AS {col_name}")


def cross_join_axis(df: DataFrame, axis_df: DataFrame) -> DataFrame:
    """Cross join `df` with a small dimension, such as the scenarios or the reporting months.

    The dimension is inlined as one array via a scalar subquery, so the job fails if it exceeds `MAX_AXIS_LENGTH` rows.
    """
    array_df = (
        axis_df.coalesce(1)
        .limit(MAX_AXIS_LENGTH + 1)
        .selectExpr("collect_list(struct(*)) AS points")
    )
    error_message = f"More than {MAX_AXIS_LENGTH} values of {axis_df.columns[0]}"
    validated_df = array_df.selectExpr(
        f"if(size(points) > {MAX_AXIS_LENGTH}, raise_error('{error_message}'), points)"
    )
    return df.select("*", F.inline(validated_df.scalar()))


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's name."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs_by_name.items()
    )


def create_constants_df(
    spark: SparkSession, col_name: str, values: Iterable
) -> DataFrame:
    """Create a single-column DataFrame from a small set of constants."""
    return explode_constants(spark.range(1, numPartitions=1), col_name, values).select(
        col_name
    )
