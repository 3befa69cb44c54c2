"""Build a globally sorted index of the captures in many archives, using an external k-way merge."""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrcast.functions import named
from arrcast.llm.batches import concat_ranges, find_run_starts
from arrcast.llm.columns import (
    join_lookup_table,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from arrcast.sources.scratch import materialize

CAPTURES_PER_MERGE = 200_000
SORT_COLUMNS = ("url_key", "time", "page")
MIN_TIMESTAMP = -(2**63)

# monotonically_increasing_id() stores the partition id above this many low bits.
RUN_SHIFT = 33

# Skips the scheme, user info and www prefix, then captures the host, non-default port, path and query.
URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?"
    r"([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)/?([^?#]*)\??([^#]*)"
)


def url_key(url: Column | str) -> Column:
    """A key that sorts a site's pages together: http://www.a.example.org/x?b&a#top gives org,example,a)/x?a&b.

    Case, scheme, user, a leading www, the usual ports, the order of parameters and the fragment do not count.
    """
    lowercase_url = F.lower(text_or_empty(url))
    host, port, path, query = (
        F.regexp_extract(lowercase_url, URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.when(
        query != "", F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    base_key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")/"), path
    )
    return F.concat_ws("?", base_key, sorted_query)


def build_capture_index(
    captures: DataFrame, captures_per_merge: int = CAPTURES_PER_MERGE
) -> DataFrame:
    """Add `url_key`, `index_position` and `capture_number` to rows of (url, captured_at, page_id).

    The index is ordered by url_key, captured_at and page_id. `index_position` is the global row number
    and `capture_number` is the row number within a url_key, both zero-based.

    Each partition, usually one archive, is sorted into a materialized run. The runs are range-partitioned,
    and each task merges its segments of all runs with a loser tree. Range boundaries may fall within a
    url_key, so a hot URL is spread over many tasks.

    A null url is treated as empty, and null timestamps and page_ids sort first. Ties get consecutive
    positions. Empty input gives empty output, and existing columns with the new names are replaced.
    """
    keyed_df = pack_columns(
        captures,
        url_key=url_key("url"),
        time=F.coalesce(F.unix_micros("captured_at"), F.lit(MIN_TIMESTAMP)),
        page=F.coalesce("page_id", F.lit(MIN_TIMESTAMP)),
    )
    runs = materialize(
        keyed_df.sortWithinPartitions(*SORT_COLUMNS).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )

    num_partitions = max(
        ceil(runs.count() / captures_per_merge),
        captures.sparkSession.sparkContext.defaultParallelism,
    )
    schema = (
        StructType(list(runs.schema))
        .add("place", "long")
        .add("place_in_history", "long")
    )
    partitioned_df = runs.repartitionByRange(num_partitions, *SORT_COLUMNS, "serial")
    merged_df = materialize(
        partitioned_df.mapInArrow(_merge_sorted_runs, schema).withColumn(
            "part", F.spark_partition_id()
        )
    )

    indexed_df = join_lookup_table(
        merged_df, _compute_partition_offsets(merged_df), "part"
    ).select(
        "row",
        "url_key",
        *named(
            index_position="place + captures_before",
            capture_number="place_in_history + if(url_key <=> open_key, open_captures, 0)",
        ),
    )
    return unpack_columns(indexed_df, "url_key", "index_position", "capture_number")


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge ascending runs with a loser tree, using one comparison per tree level for each element."""
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if precedes(b, a) else (a, b)

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + n_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _merge_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    captures = pa.Table.from_batches(input_batches)
    # A shuffle does not preserve row order, so sort by serial number to reconstruct each run segment.
    serials = captures["serial"].to_numpy()
    serial_order = np.argsort(serials)
    segments = np.split(
        serial_order, find_run_starts(serials[serial_order] >> RUN_SHIFT)[1:]
    )
    sort_keys = [captures[name].to_numpy() for name in SORT_COLUMNS]

    runs = [
        zip(*(key[segment].tolist() for key in (*sort_keys, serials)), segment.tolist())
        for segment in segments
    ]
    merge_order = np.fromiter((entry[-1] for entry in loser_tree_merge(runs)), np.int64)
    captures_per_key = np.diff(
        find_run_starts(sort_keys[0][merge_order]), append=len(merge_order)
    )
    merged = captures.take(merge_order).append_column(
        "place", [np.arange(len(merge_order))]
    )
    yield from merged.append_column(
        "place_in_history", [concat_ranges(0, captures_per_key)]
    ).to_batches(10_000)


def _compute_partition_offsets(merged_df: DataFrame) -> DataFrame:
    """Return one row per partition: its row offset, and the preceding url_key with that key's capture count so far."""
    partition_stats = merged_df.groupBy("part").agg(
        *named(
            captures="count(*)",
            last_key="max(url_key)",
            last_captures="max_by(place_in_history, place) + 1",
        )
    )
    partition_window = Window.orderBy("part")
    running_key_count = F.sum("last_captures").over(
        Window.partitionBy("last_key").orderBy("part")
    )
    return partition_stats.withColumn("history_so_far", running_key_count).select(
        "part",
        (F.sum("captures").over(partition_window) - F.col("captures")).alias(
            "captures_before"
        ),
        F.lag("last_key").over(partition_window).alias("open_key"),
        F.lag("history_so_far").over(partition_window).alias("open_captures"),
    )
