"""Logistic models stored as DataFrame rows. Each row holds an encoding and coefficients; scoring is a join."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arrcast.functions import formulas, named
from arrcast.models.datasets import FeatureColumns
from arrcast.models.encoding import (
    category_index_expr,
    fit_encoding,
    number,
    standardise_expr,
)
from arrcast.operators.logistic import Design, fit_logistic
from arrcast.operators.reshape import cross_join_axis
from arrcast.sources import files
from arrcast.sources.scratch import materialize

# Number of consecutive rows grouped into blocks at a time, which limits each block to a few MB.
ROWS_PER_PACKING = 2**17


@dataclass(frozen=True)
class LinearModel:
    """A single model: one row of `fit_linear` output, without the group keys."""

    inputs: FeatureColumns
    row: DataFrame

    def with_score(self, rows: DataFrame) -> DataFrame:
        """Add `p_pred`, the probability of label 1."""
        return with_linear_score(rows, self.row, [], self.inputs)

    def save(self, spark: SparkSession, folder: str) -> None:
        files.create_table_writer(self.row, folder).save()

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, inputs: FeatureColumns
    ) -> "LinearModel":
        return cls(inputs, spark.read.parquet(folder))


def _build_design(inputs: FeatureColumns) -> Design:
    return Design(
        [f"z_{column}" for column in inputs.numeric],
        [f"at_{column}" for column in inputs.categorical],
    )


def _coefficient_index_exprs(inputs: FeatureColumns) -> dict[str, str]:
    """Return SQL expressions for the design's indicators and `n_coefficients`, for rows joined with their encoding."""
    exprs, offset = {}, str(1 + len(inputs.numeric))
    for column in inputs.categorical:
        exprs[f"at_{column}"] = f"{offset} + {category_index_expr(column, inputs)}"
        offset += f" + size(levels_{column})"
    return exprs | {"n_coefficients": offset}


def _encode_rows(
    rows: DataFrame, encodings: DataFrame, keys: Sequence[str], inputs: FeatureColumns
) -> DataFrame:
    numeric_exprs = {
        f"z_{column}": standardise_expr(column) for column in inputs.numeric
    }
    joined = (
        rows.join(encodings, list(keys)) if keys else cross_join_axis(rows, encodings)
    )
    return joined.withColumns(
        formulas(**numeric_exprs, **_coefficient_index_exprs(inputs))
    )


def pack_examples(
    rows: DataFrame, by: Sequence[str], inputs: FeatureColumns
) -> DataFrame:
    """Pack rows into blocks grouped by the `by` columns and the categorical features.

    Each block's `examples` column is a flat array of every row's label and numeric features.
    """
    example_fields = ", ".join(
        [f"double({inputs.label})", *map(number, inputs.numeric)]
    )
    return (
        rows.withColumns(
            formulas(packing=f"monotonically_increasing_id() DIV {ROWS_PER_PACKING}")
        )
        .groupBy("packing", *by, *inputs.categorical)
        .agg(*named(examples=f"flatten(collect_list(array({example_fields})))"))
        .drop("packing")
    )


def _encode_blocks(
    packed: Callable[[], DataFrame],
    encodings: DataFrame,
    keys: Sequence[str],
    inputs: FeatureColumns,
) -> DataFrame:
    def statistic_array_expr(statistic: str) -> str:
        return f"CAST(array({', '.join(f'{statistic}_{column}' for column in inputs.numeric)}) AS array<double>)"

    columns = formulas(
        centres=statistic_array_expr("centre"),
        scales=statistic_array_expr("scale"),
        **_coefficient_index_exprs(inputs),
    )
    return packed().join(encodings, list(keys)).withColumns(columns)


def fit_linear(
    training: DataFrame,
    keys: Sequence[str],
    inputs: FeatureColumns,
    packed: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Fit one model per group. `training` is read several times and should be materialized.

    For a few large groups, `packed` can supply the same rows in `pack_examples` format, which is faster to scan.
    """
    encodings = materialize(fit_encoding(training, keys, inputs))
    trainable = _encode_rows(
        training, encodings.filter("only_label IS NULL"), keys, inputs
    )
    get_blocks = packed and partial(_encode_blocks, packed, encodings, keys, inputs)
    coefficients = fit_logistic(
        trainable.withColumns(formulas(label=inputs.label)),
        keys,
        _build_design(inputs),
        get_blocks,
    )
    return materialize(encodings.join(coefficients, list(keys), "left"))


def with_linear_score(
    rows: DataFrame, models: DataFrame, keys: Sequence[str], inputs: FeatureColumns
) -> DataFrame:
    """Add `p_pred`, dropping rows whose group has no model. A model trained on one class predicts that class."""
    # The NaN fallback is unreachable. Without it, a downstream join on the score would make Spark push a null
    # check containing the whole expression into this join, making the generated code too large for the JVM to compile.
    probability = (
        f"coalesce(only_label, {_build_design(inputs).probability()}, double('NaN'))"
    )
    return _encode_rows(rows, models, keys, inputs).selectExpr(
        *rows.columns, f"{probability} AS p_pred"
    )
