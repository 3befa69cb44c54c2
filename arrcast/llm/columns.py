"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcast.sources.scratch import materialize


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null counts as zero."""
    # Collapse each word to one character to avoid building an array. The sentinel word absorbs leading whitespace.
    word_markers = F.regexp_replace(
        F.concat(F.lit("x "), text_or_empty(text)), r"\S+\s*", "x"
    )
    return (F.octet_length(word_markers) - 1).cast("long")


def pack_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct and add `working_columns`, so that their names cannot collide."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_columns.items())
    )


def unpack_columns(rows: DataFrame, *added_columns: str) -> DataFrame:
    """Reverse `pack_columns`, keeping `added_columns`, which replace any input columns with the same names."""
    retained_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in retained_columns), *added_columns
    )


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, join_keys: str | Sequence[str]
) -> DataFrame:
    """Left join `rows`, which may be heavily skewed, to a lookup table with one row per key.

    The lookup table is materialized first. Spark then broadcasts it if its actual size allows, and otherwise
    splits skewed partitions, which it cannot do when an aggregation feeds directly into the join.
    """
    return rows.join(
        materialize(lookup_df),
        join_keys if isinstance(join_keys, str) else list(join_keys),
        "left",
    )
