"""Partitioning and join strategies based on data size and key skew. These affect performance only, not results."""

from collections.abc import Iterator, Sequence
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from arrcast.functions.expressions import order_keys_by_selectivity
from arrcast.session import limit_scan_partition_bytes
from arrcast.sources import files

SAMPLE_FRACTION = 0.01
MAX_SAMPLED_FILES = 64
MAX_SAMPLED_FOOTERS = 4

# Lower bound on the estimated row size, since a row uses the same memory however well it compresses.
MIN_ROW_BYTES = 5

# Target on-disk bytes that one task sorts for a join or ranking.
SORTED_BYTES_PER_TASK = 8 * 2**20

# Parquet bytes scanned per task before a large shuffle. The task holds these rows uncompressed until they are sorted.
SCANNED_BYTES_PER_TASK = 16 * 2**20

# Every join task holds the entire broadcast table, at about 150 bytes per row regardless of file size.
MAX_BROADCAST_ROWS = 250_000

# Spark's maximum number of buckets per table.
MAX_TASKS = 100_000

# A key is hot when its row count exceeds this fraction of an average shuffle partition. The threshold
# is clamped between NEVER_HOT_ROWS and ALWAYS_HOT_ROWS.
HOT_PARTITION_SHARE = 0.25
NEVER_HOT_ROWS = 5_000
ALWAYS_HOT_ROWS = 2_000_000


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has enough rows to skew a shuffle. Reads only the key columns."""
    # The grand total sorts ahead of the most frequent key, so one shuffle yields both counts.
    counts_df = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupingSets([list(keys), []], *keys)
        .count()
    )
    total_count, max_key_count = [
        row["count"] for row in counts_df.orderBy("count", ascending=False).take(2)
    ] or (0, 0)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = (
        HOT_PARTITION_SHARE * total_count / SAMPLE_FRACTION / num_partitions
    )
    return max_key_count / SAMPLE_FRACTION > min(
        max(skew_threshold, NEVER_HOT_ROWS), ALWAYS_HOT_ROWS
    )


def _estimate_input_size(rows: DataFrame) -> tuple[float, float]:
    """Estimate the bytes and row count of the input files, taking rows per byte from the largest sampled files."""
    spark = rows.sparkSession
    paths = sorted(rows.inputFiles())
    sizes = {
        path: files.size(spark, path)
        for path in map(unquote, paths[:: 1 + len(paths) // MAX_SAMPLED_FILES])
    }
    largest_paths = sorted(sizes, key=sizes.get)[-MAX_SAMPLED_FOOTERS:]
    rows_per_byte = sum(
        files.read_footer_row_count(spark, path) for path in largest_paths
    ) / max(sum(map(sizes.get, largest_paths)), 1)
    total_bytes = sum(sizes.values()) * len(paths) / max(len(sizes), 1)
    return total_bytes, total_bytes * rows_per_byte


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int | None:
    """Estimate the task count that keeps each task's input within `bytes_per_task`, or None if one task is enough.

    Reads only file metadata. Rows that compress to less than `MIN_ROW_BYTES` get more tasks.
    """
    total_bytes, row_count = _estimate_input_size(rows)
    required_tasks = max(total_bytes, MIN_ROW_BYTES * row_count) / bytes_per_task
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        min(ceil(required_tasks / num_cores) * num_cores, MAX_TASKS)
        if required_tasks > 1
        else None
    )


def limit_scan_partition_size(rows: DataFrame, num_tasks: int | None) -> None:
    """Cap the session's scan partition size if `num_tasks` exceeds the number of cores.

    By default Spark gives each core one task of up to 128 MB of files, which can be gigabytes once decompressed.
    """
    if num_tasks and num_tasks > rows.sparkSession.sparkContext.defaultParallelism:
        limit_scan_partition_bytes(rows.sparkSession, SCANNED_BYTES_PER_TASK)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> DataFrame:
    """Hash-partition by `keys` into `num_tasks` partitions, or let Spark choose the number if None.

    Spark uses the compressed shuffle size, which gives far too few partitions for rows that are later
    exploded or repeatedly sorted and grouped. Upstream scan tasks are capped by `limit_scan_partition_size`.
    """
    keys = order_keys_by_selectivity(keys)
    limit_scan_partition_size(rows, num_tasks)
    return rows.repartition(num_tasks, *keys) if num_tasks else rows.repartition(*keys)


def repartition_for_sort(keys: Sequence[str], *tables: DataFrame) -> list[DataFrame]:
    """Co-partition tables for a join or window on non-skewed `keys`. Does nothing if all tables are small.

    This replaces the shuffle that the operation needs anyway, and makes it sort by the most selective key.
    """
    num_tasks = max(
        estimate_task_count(df, SORTED_BYTES_PER_TASK) or 0 for df in tables
    )
    return [
        repartition_by_keys(df, keys, num_tasks) if num_tasks else df for df in tables
    ]


def repartition_by_range(
    rows: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition by `order_by` so that each partition is small enough for one task to sort."""
    num_tasks = estimate_task_count(rows, SORTED_BYTES_PER_TASK)
    limit_scan_partition_size(rows, num_tasks)
    return (
        rows.repartitionByRange(num_tasks, *order_by)
        if num_tasks
        else rows.repartitionByRange(*order_by)
    )


def repartition_for_ranking(
    rows: DataFrame, groups: Sequence[str], members: Sequence[str], copies: int = 1
) -> DataFrame:
    """Repartition large inputs before ranking within `groups`, as Spark would otherwise sort whole scan partitions.

    If a group is a hot key, partition by `members` instead; each task then emits only its local top rows.
    `copies` is the maximum fan-out of each row before the sort.
    """
    num_tasks = estimate_task_count(rows, SORTED_BYTES_PER_TASK // copies)
    if not num_tasks or num_tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return repartition_by_keys(
        rows, members if has_hot_key(rows, groups) else groups, num_tasks
    )


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` unless there is a hot key.

    Downstream aggregations and windows that include the keys then need no further shuffle. With a
    hot key the input is returned unchanged, so that each of those steps does a partial aggregation
    and shuffles on its own finer-grained key. The result is the same either way.
    """
    return rows if has_hot_key(rows, keys) else repartition_by_keys(rows, keys, None)


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle. Duplicates across batches may remain.

    Spark does this map-side step automatically in batch queries. Streaming deduplication does not,
    and would shuffle every copy of a heavily duplicated row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def force_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Hint the next join to use sort-merge, which can spill to disk and split skewed partitions.

    Tables with one row per customer and month compress so well that millions of rows fall under
    the broadcast threshold on disk, yet do not fit in memory.
    """
    return rows.hint("merge")


def avoid_broadcast_if_large(rows: DataFrame) -> DataFrame:
    """Apply `force_sort_merge_join` if the input files have too many rows to broadcast; otherwise let Spark decide."""
    _, row_count = _estimate_input_size(rows)
    return force_sort_merge_join(rows) if row_count > MAX_BROADCAST_ROWS else rows
