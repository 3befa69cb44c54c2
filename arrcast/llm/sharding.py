"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Two steps alternate until every group has a shard. First, a single task assigns the largest pending
groups, considering all shards. The rest are then hash-partitioned into lanes, which split the remaining
capacity and fill it in parallel. A lane never exceeds its share, so packing errors cannot accumulate
across lanes: groups that do not fit are deferred to the next iteration.
"""

from collections.abc import Callable
from itertools import count
from math import ceil, gcd, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcast.errors import InvalidInputError
from arrcast.functions import formulas, named, over
from arrcast.llm.batches import lengths_to_offsets
from arrcast.llm.columns import pack_columns, text_or_empty, unpack_columns, word_count
from arrcast.operators.reshape import union_by_name
from arrcast.operators.running import with_running_totals
from arrcast.sources.scratch import materialize
from arrcast.sources.warehouse import create_small_df

LOAD_COLUMNS = ("bytes", "tokens", "documents")
ITEMS_PER_TASK = 8192

# Assigning a group costs one dot product per candidate shard, so cap the number of shards per lane.
SHARDS_PER_TASK = 256

# Items are placed while bins still have this multiple of their size free. Also the number of items per bin packed last.
HEADROOM = 8
GOLDEN_RATIO = (1 + 5**0.5) / 2

UNASSIGNED_SHARD = -1


def stored_size_bytes(text: Column | str) -> Column:
    """Return a text's size in a shard: its UTF-8 length plus one separator byte."""
    return F.octet_length(text_or_empty(text)).cast("long") + 1


def with_shards(
    docs: DataFrame,
    num_shards: int,
    token_count: Column | None = None,
    items_per_task: int = ITEMS_PER_TASK,
    group: Column | None = None,
    scatter: bool = False,
) -> DataFrame:
    """Add `shard` and `slot` (position in the shard) to rows of (doc_id, text), both contiguous from 0.

    Rows with the same `group` key (by default the text) go to the same shard: in consecutive slots, or
    with `scatter` spread evenly across it, which is the better order for training. For any number of groups
    and shards, shards differ in `stored_size_bytes` by at most the largest group, and `token_count` (by
    default the word count) and row counts are balanced within that bound. A group larger than the target
    shard size therefore gets its own shard; group by doc_id to spread duplicates instead. Slots are derived
    from hierarchical cumulative counts, so no task holds a whole shard, and only rows with the same doc_id
    and group must be in the same partition.

    Null text is treated as empty. Very long texts are never split and count at their full size. Rows with null
    or duplicate doc_ids and duplicate rows each get a slot. The result is independent of partitioning, except
    for the order of rows with the same doc_id and text. Empty input gives empty output, and existing shard or
    slot columns are overwritten.
    """
    if num_shards < 1 or items_per_task < 1:
        raise InvalidInputError(
            "There must be at least one shard, and one item per task."
        )
    rows = pack_columns(
        docs,
        item=F.xxhash64(text_or_empty("text") if group is None else group),
        draw=F.xxhash64("doc_id"),
        bytes=stored_size_bytes("text"),
        tokens=(
            word_count("text")
            if token_count is None
            else F.coalesce(token_count, F.lit(0)).cast("long")
        ),
    )
    row_loads = materialize(rows.drop("row").withColumn("documents", F.lit(1)))
    packing = _PackingState(
        row_loads.groupBy("item").agg(*_sum_load_columns()), num_shards, items_per_task
    )
    assignments = _with_slot_offsets(packing.run())
    shard_row_counts = packing.filled[:, -1].tolist()

    # Salt each group into about sqrt(total rows) buckets, keeping both bucket size and buckets per group small.
    salt = F.pmod("draw", isqrt(sum(shard_row_counts)) + 1)
    buckets = (
        row_loads.groupBy("item", salt.alias("piece")).count().join(assignments, "item")
    )
    first_slot_expr = f"first_slot + sum(count) {over(['item'], 'piece', 'UNBOUNDED PRECEDING')} - count"
    buckets = buckets.select(
        "item", "piece", "shard", *named(first_slot=first_slot_expr)
    )

    slot_expr = f"first_slot + row_number() {over(['item', 'piece'], 'row.doc_id')} - 1"
    slotted = (
        rows.withColumn("piece", salt)
        .join(buckets, ["item", "piece"])
        .withColumns(formulas(slot=slot_expr))
    )
    return unpack_columns(
        _interleave_slots(slotted, shard_row_counts) if scatter else slotted,
        "shard",
        "slot",
    )


def residual_capacity(
    bin_loads: np.ndarray, total_loads: np.ndarray, *pending_loads: np.ndarray
) -> np.ndarray:
    """Return each bin's target share of `total_loads` minus its `bin_loads`, allowing for large `pending_loads`."""
    known_loads = np.vstack([bin_loads, *pending_loads])
    return (
        np.array(
            [
                _compute_target_load(loads, total, len(bin_loads))
                for loads, total in zip(known_loads.T, total_loads)
            ]
        )
        - bin_loads
    )


def pack_vectors(
    loads: np.ndarray,
    capacity: np.ndarray,
    later: np.ndarray | int = 0,
    overfill: bool = True,
) -> np.ndarray:
    """Return a bin index for each row of `loads`, whose first column is the primary dimension to balance.

    Each item goes to the bin whose remaining `capacity` has the highest dot product with it, both normalized
    by the load still to be assigned, in this call or `later`. Only bins with room in the primary dimension are
    eligible. If there are none, the item goes to the bin with the most room when `overfill` is set, and
    otherwise gets `UNASSIGNED_SHARD`.
    """
    scale = np.maximum(capacity.max(axis=0), 1)
    demands = loads / scale
    order = _packing_order(demands, len(capacity))
    remaining_demand = np.maximum(
        np.cumsum(demands[order][::-1], axis=0)[::-1] + later / scale, 1e-12
    )
    residual = np.maximum(capacity / scale, 0)
    primary_residual = capacity[:, 0] / scale[0]
    assignments = np.full(len(loads), UNASSIGNED_SHARD)
    for item, weighted_demand in zip(
        order.tolist(), demands[order] / remaining_demand**2
    ):
        demand = demands[item]
        best_bin = np.where(
            primary_residual >= demand[0], residual @ weighted_demand, -np.inf
        ).argmax()
        if primary_residual[best_bin] < demand[0]:
            if not overfill:
                continue
            best_bin = primary_residual.argmax()
        assignments[item] = best_bin
        primary_residual[best_bin] -= demand[0]
        residual[best_bin] = np.maximum(residual[best_bin] - demand, 0)
    return assignments


def _packing_order(demands: np.ndarray, num_bins: int) -> np.ndarray:
    """Order very large items first, then the rest with sizes interleaved, and the last few by descending size.

    With a fully descending order, only small items would be left for a bin that needs bytes but not rows.
    """
    sizes = demands.sum(axis=1)
    order = np.argsort(-sizes, kind="stable")
    sort_keys = (
        np.arange(len(sizes))
        * GOLDEN_RATIO
        % 1
        * np.maximum(1 - HEADROOM * sizes[order], 0)
    )
    order = order[np.argsort(sort_keys, kind="stable")]
    tail = order[-HEADROOM * num_bins :]
    tail[:] = tail[np.argsort(-sizes[tail], kind="stable")]
    return order


def _compute_target_load(loads: np.ndarray, total: int, num_bins: int) -> float:
    """Return the load per bin when oversized items get their own bins and the remainder is spread evenly."""
    remainders = total - lengths_to_offsets(np.sort(loads)[::-1][: num_bins - 1])
    return max((remainders / (num_bins - np.arange(len(remainders)))).min(), 1.0)


class _PackingState:
    """State of the group-to-shard assignment. Only aggregate loads (`filled`) are collected to the driver."""

    def __init__(self, items: DataFrame, num_shards: int, items_per_task: int):
        self._waiting = materialize(items)
        self._items_per_task = items_per_task
        self._steps = []
        self._total = _collect_loads_by(
            self._waiting.withColumn("corpus", F.lit(0)), "corpus", 1
        )[0]
        self.filled = np.zeros((num_shards, len(LOAD_COLUMNS)), np.int64)

    def run(self) -> DataFrame:
        """Return each item with its shard, the `step` and `lane` that assigned it, and its row `offset` within those."""
        self._place_largest()
        while self._unplaced().any():
            self._place_in_lanes()
            self._place_largest()
        return union_by_name(self._steps)

    def _unplaced(self) -> np.ndarray:
        return self._total - self.filled.sum(axis=0)

    def _place_largest(self) -> None:
        shard_loads = self.filled
        total_loads = self._total
        unassigned_loads = self._unplaced()

        def assign_shards(_: int, loads: np.ndarray) -> np.ndarray:
            return pack_vectors(
                loads,
                residual_capacity(shard_loads, total_loads, loads),
                later=unassigned_loads - loads.sum(axis=0),
            )

        relative_size = sum(
            F.col(name) / max(total, 1)
            for name, total in zip(LOAD_COLUMNS, total_loads.tolist())
        )
        largest_items = self._waiting.orderBy(relative_size.desc(), "item").limit(
            self._items_per_task
        )
        assignments = self._step(
            largest_items.withColumn("lane", F.lit(0).cast("long")), assign_shards
        )
        self._waiting = self._waiting.join(assignments, "item", "anti")

    def _place_in_lanes(self) -> None:
        """Split shards into pools (`team`) of similar capacity. Each lane fills a load-proportional share of one pool."""
        capacity = residual_capacity(self.filled, self._total)
        open_shards = np.argsort(-capacity[:, 0], kind="stable")[
            : max(np.count_nonzero(capacity[:, 0] > 0), 1)
        ]
        num_pools = ceil(len(open_shards) / SHARDS_PER_TASK)
        lanes_per_pool = ceil(self._waiting.count() / num_pools / self._items_per_task)
        pool_id = (
            F.pmod(F.xxhash64("item", F.lit(len(self._steps))), len(open_shards))
            % num_pools
        )
        lane_items = self._waiting.withColumns(
            {
                "team": pool_id,
                "lane": pool_id + num_pools * F.pmod("item", lanes_per_pool),
            }
        )
        pool_loads = np.maximum(_collect_loads_by(lane_items, "team", num_pools), 1)

        def assign_shards(lane: int, loads: np.ndarray) -> np.ndarray:
            pool_shards = open_shards[lane % num_pools :: num_pools]
            share = loads.sum(axis=0) / pool_loads[lane % num_pools]
            bins = pack_vectors(loads, capacity[pool_shards] * share, overfill=False)
            return np.where(
                bins == UNASSIGNED_SHARD, UNASSIGNED_SHARD, pool_shards[bins]
            )

        self._waiting = (
            self._step(lane_items, assign_shards)
            .filter(F.col("shard") == UNASSIGNED_SHARD)
            .select("item", *LOAD_COLUMNS)
        )

    def _step(
        self,
        lane_items: DataFrame,
        assign_shards: Callable[[int, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Apply `assign_shards` to each lane's loads, materialize the result and update the shard loads."""

        def pack_lane(table: pa.Table) -> pa.Table:
            table = table.sort_by("item")
            shard_ids = assign_shards(
                table["lane"][0].as_py(),
                np.column_stack([table[name] for name in LOAD_COLUMNS]),
            )
            order = np.argsort(shard_ids, kind="stable")
            table, shard_ids = table.take(order), shard_ids[order]
            cumulative_counts = lengths_to_offsets(table["documents"].to_numpy())
            offsets = (
                cumulative_counts[:-1]
                - cumulative_counts[np.searchsorted(shard_ids, shard_ids)]
            )
            return table.append_column("shard", [shard_ids]).append_column(
                "offset", [offsets]
            )

        schema = ", ".join(
            f"`{name}` long"
            for name in ("item", *LOAD_COLUMNS, "lane", "shard", "offset")
        )
        result = materialize(
            lane_items.select("item", *LOAD_COLUMNS, "lane")
            .groupBy("lane")
            .applyInArrow(pack_lane, schema)
        )
        assignments = result.filter(F.col("shard") != UNASSIGNED_SHARD)
        self.filled = self.filled + _collect_loads_by(
            assignments, "shard", len(self.filled)
        )
        self._steps.append(assignments.withColumn("step", F.lit(len(self._steps))))
        return result


def _sum_load_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in LOAD_COLUMNS]


def _collect_loads_by(items: DataFrame, key_column: str, num_keys: int) -> np.ndarray:
    """Collect the summed loads grouped by `key_column`, which must hold zero-based indices."""
    loads = np.zeros((num_keys, len(LOAD_COLUMNS)), np.int64)
    for key, *sums in items.groupBy(key_column).agg(*_sum_load_columns()).collect():
        loads[key] = sums
    return loads


def _with_slot_offsets(assignments: DataFrame) -> DataFrame:
    """Return each item's shard and the `first_slot` of its documents, which follow those of earlier steps and lanes."""
    lane_keys = ["shard", "step", "lane"]
    lane_counts = assignments.groupBy(*lane_keys).agg(*named(held="sum(documents)"))
    running_totals = with_running_totals(
        lane_counts, ["shard"], ["step", "lane"], reached="held"
    )
    return assignments.join(running_totals, lane_keys).select(
        "item", *named(shard="int(shard)", first_slot="reached - held + offset")
    )


def _interleave_slots(slotted: DataFrame, shard_row_counts: list[int]) -> DataFrame:
    """Permute each shard's slots with a golden-ratio stride, so that any consecutive range is spread evenly."""

    def find_coprime_stride(length: int) -> int:
        return next(
            stride
            for stride in count(round(length / GOLDEN_RATIO**2))
            if gcd(stride, length) == 1
        )

    rows = [
        (shard, length, find_coprime_stride(length))
        for shard, length in enumerate(shard_row_counts)
    ]
    strides = create_small_df(
        slotted.sparkSession, rows, "shard int, length long, stride long"
    )
    return slotted.join(F.broadcast(strides), "shard").withColumns(
        formulas(slot="bigint(CAST(slot AS decimal(18)) * stride % length)")
    )
