"""Convert a stream of raw rows, including corrections to earlier rows, into a changelog.

Spark's state store holds the latest version of every row, in small groups. A micro-batch loads only
the groups it touches, regardless of the total state size. Rows are deduplicated by key, keeping the
latest `loaded_at`, so duplicate and stale rows produce no changes.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from arrcast.functions import as_rows, named
from arrcast.operators.skew import deduplicate_within_batches

BEFORE, AFTER = -1, 1
ALL_DATES = (1, "''")


def build_group_changelog(
    df: DataFrame,
    key: Sequence[str],
    group_key: Sequence[str],
    latest: tuple[int, str] = ALL_DATES,
) -> DataFrame:
    """For each group that a batch changes, emit all its old rows with `sign` BEFORE and all its current rows with AFTER.

    Groups must be bounded in size. `latest` is a (count, date expression) pair that retains only the
    rows for that many of each group's most recent dates.
    """
    return _explode_signed_rows(
        _compute_group_changes(df, key, group_key, "update", latest),
        "before",
        "after",
        df,
        key,
    )


def build_row_changelog(
    df: DataFrame, key: Sequence[str], num_state_keys: int
) -> DataFrame:
    """Emit the rows that a batch replaces with `sign` BEFORE and the rows it adds with AFTER.

    The result must be followed by an aggregation. Rows are hashed into `num_state_keys` groups to avoid
    skew. That number must not change for the lifetime of the checkpoint.
    """
    changes_df = _compute_group_changes(
        df,
        key,
        [f"pmod(xxhash64({', '.join(key)}), {num_state_keys})"],
        "append",
        ALL_DATES,
    )
    return _explode_signed_rows(
        changes_df,
        "array_except(before, after)",
        "array_except(after, before)",
        df,
        key,
    )


def _get_state_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the columns kept in state. Each row is serialized as a string array: date, load time, then these columns."""
    return [*key, *(name for name in df.columns if name not in (*key, "loaded_at"))]


def _compute_group_changes(
    df: DataFrame,
    key: Sequence[str],
    group_key: Sequence[str],
    output_mode: str,
    latest: tuple,
) -> DataFrame:
    """Return one row per changed group, with arrays of its serialized rows `before` and `after` the batch."""
    (num_dates, date_expr), key_slice, output_columns = (
        latest,
        slice(2, 2 + len(key)),
        pd.Index(["before", "after"]),
    )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (before,) = state.getOption or ("[]",)
        latest_by_key = {}
        for row in chain(
            json.loads(before),
            (
                json.loads(row_json)
                for batch in batches
                for row_json in batch["row"].values
            ),
        ):
            if int(row[1]) > int(
                latest_by_key.setdefault(tuple(row[key_slice]), row)[1]
            ):
                latest_by_key[tuple(row[key_slice])] = row
        recent_dates = sorted({row[0] for row in latest_by_key.values()}, key=str)[
            -num_dates:
        ]
        after = json.dumps(
            [row for row in latest_by_key.values() if row[0] in recent_dates],
            separators=(",", ":"),
        )
        if after != before:
            state.update((after,))
            yield pd.DataFrame([[before, after]], columns=output_columns, dtype=object)

    def to_json_array(columns: Sequence[str]) -> str:
        return f"to_json(array({', '.join(f'string({column})' for column in columns)}))"

    fields = [date_expr, "unix_micros(loaded_at)", *_get_state_columns(df, key)]
    return (
        deduplicate_within_batches(
            df.select(*named(owner=to_json_array(group_key), row=to_json_array(fields)))
        )
        .groupBy("owner")
        .applyInPandasWithState(
            update_state,
            "before string, after string",
            "rows string",
            output_mode,
            GroupStateTimeout.NoTimeout,
        )
        .select(
            *named(
                **{
                    column: f"from_json({column}, 'array<array<string>>')"
                    for column in output_columns
                }
            )
        )
    )


def _explode_signed_rows(
    changes_df: DataFrame,
    before_expr: str,
    after_expr: str,
    source_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Explode the before and after arrays into rows with the column types of `source_df`, plus a `sign` column."""
    dtypes = dict(source_df.dtypes)
    cast_exprs = {
        name: f"CAST(row[{index}] AS {dtypes[name]})"
        for index, name in enumerate(_get_state_columns(source_df, key), 2)
    }
    return (
        changes_df.selectExpr(
            as_rows(
                [(str(BEFORE), before_expr), (str(AFTER), after_expr)], "sign", "side"
            )
        )
        .selectExpr("sign", "explode(side) AS row")
        .select(
            *named(**cast_exprs, loaded_at="timestamp_micros(bigint(row[1]))"), "sign"
        )
    )
