"""Parquet table layouts (partitioning, bucketing, Bloom filters) and readers that let Spark take advantage of them."""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrcast.functions import any_of, literal
from arrcast.operators.reshape import union_by_name
from arrcast.sources import files

TABLE_METADATA_FILE = "_SCHEMA"

# Bloom filters skip whole row groups, so the row group size determines the cost of a point lookup.
LOOKUP_ROW_GROUP_BYTES = 8 * 2**20
MAX_LOOKUP_KEYS = 200

# A scan evaluates every row against all of its key predicates, so cap the number of keys per scan.
KEYS_PER_SCAN = 500

# Let Spark compute per-partition counts from Parquet footers without reading rows. Requires the DataSource V2 reader.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Layout(NamedTuple):
    """Physical layout of a table, chosen to make its reads efficient.

    Filters on `partition_by` use partition pruning. Aggregations, windows and joins on the `bucket_by`
    columns avoid a shuffle; those columns must not have hot keys. Equality filters on `lookup_by` skip
    row groups. `buckets` defaults to the number of shuffle partitions.
    """

    partition_by: str | None = None
    bucket_by: Sequence[str] = ()
    lookup_by: str | None = None
    buckets: int | None = None


def write_table(
    rows: DataFrame,
    folder: str,
    layout: Layout,
    count_conditions: Mapping[str, str] | None = None,
) -> dict:
    """Write a table and return its metadata, counting the rows that match each of `count_conditions` in the same pass."""
    spark = rows.sparkSession
    observation = Observation()
    empty_df = rows.limit(0)
    num_buckets = layout.buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if layout.partition_by:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rows = rows.hint("rebalance", layout.partition_by)
    if layout.bucket_by:
        # Write one file per bucket. Spark skips this shuffle if the data is already partitioned this way.
        rows = rows.repartition(num_buckets, *layout.bucket_by)
    if count_conditions:
        # Observe after the last shuffle so that retried tasks are not double-counted.
        rows = rows.observe(
            observation,
            *(
                F.count_if(F.expr(cond)).alias(name)
                for name, cond in count_conditions.items()
            ),
        )

    writer = files.create_table_writer(rows, folder)
    if layout.partition_by:
        writer = writer.partitionBy(layout.partition_by)
    if layout.lookup_by:
        writer = writer.options(**_bloom_filter_options(layout.lookup_by))
    if layout.bucket_by:
        with _temporary_catalog_table(spark) as table_name:
            writer.bucketBy(num_buckets, *layout.bucket_by).sortBy(
                *layout.bucket_by
            ).saveAsTable(table_name)
    else:
        writer.save()
    if layout.partition_by and not files.list_matching_names(spark, folder, "*=*"):
        # Empty input creates no partitions. Write an empty file so that other tools can still infer the schema.
        files.create_table_writer(empty_df, folder).save()

    properties = {
        "bucket_by": list(layout.bucket_by),
        "buckets": num_buckets,
        "counts": observation.get if count_conditions else {},
    }
    metadata = rows.schema.jsonValue() | properties
    files.write_text(
        spark, files.join_path(folder, TABLE_METADATA_FILE), json.dumps(metadata)
    )
    return metadata


def description(spark: SparkSession, folder: str) -> dict:
    """Return the metadata saved by `write_table` (schema, `bucket_by`, `buckets`, `counts`), or `{}` if there is none."""
    path = files.join_path(folder, TABLE_METADATA_FILE)
    return json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}


def read_table(spark: SparkSession, folder: str, described: dict) -> DataFrame:
    """Read a table using the metadata returned by `description`.

    The data files alone record neither the bucketing nor the partition column's type and position.
    """
    schema = StructType.fromJson(described)
    if not described.get("bucket_by"):
        return spark.read.schema(schema).parquet(folder).select(*schema.names)
    bucket_columns = ", ".join(described["bucket_by"])
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {described["buckets"]} BUCKETS
            LOCATION {literal(files.qualify_path(spark, folder))}""")
        return spark.table(table_name)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows that match `keys_df`.

    Up to `MAX_LOOKUP_KEYS` keys are pushed down to the scan, where Bloom filters skip non-matching
    row groups. With more keys, the input is returned unfiltered.
    """
    lookup_keys = keys_df.dropna().take(MAX_LOOKUP_KEYS + 1)
    return (
        rows
        if len(lookup_keys) > MAX_LOOKUP_KEYS
        else filter_by_keys(rows, lookup_keys)
    )


def filter_by_keys(
    rows: DataFrame, keys: Sequence[Row], extra_condition: str = "false"
) -> DataFrame:
    """Return the rows that match one of `keys`, plus any rows without a key that satisfy `extra_condition`.

    Each scan filters on a batch of adjacent keys, so on a table sorted by key it reads only the relevant pages.
    """
    predicates = (
        " AND ".join(f"{name} = {literal(key[name])}" for name in key.asDict())
        for key in sorted(set(keys))
    )
    return union_by_name(
        rows.filter(any_of(batch))
        for batch in batched([extra_condition, *predicates], KEYS_PER_SCAN)
    )


def _bloom_filter_options(column: str) -> dict:
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        # Parquet omits the Bloom filter for a column that is fully dictionary-encoded.
        f"parquet.enable.dictionary#{column}": False,
        "parquet.block.size": LOOKUP_ROW_GROUP_BYTES,
    }


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the files.
    """
    name = f"arrcast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
