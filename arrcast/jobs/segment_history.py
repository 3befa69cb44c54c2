"""Incrementally maintain the customer segment history (SCD Type 2) and revenue by point-in-time segment."""

from functools import partial

from pyspark.sql import DataFrame

from arrcast.jobs.incremental import (
    ACTUALS_SCHEMA,
    compute_actuals_deltas,
    merge_actuals_deltas,
)
from arrcast.marts import revenue, segments, staging
from arrcast.operators.reshape import union_by_name
from arrcast.session import run_concurrently
from arrcast.sources.keyed_table import keyed_table
from arrcast.sources.scratch import materialize
from arrcast.sources.source_state import SourceState
from arrcast.sources.warehouse import Warehouse
from arrcast.vocabulary import CUSTOMER_KEY, SEGMENT_MONTH_KEY

HISTORY_TABLE = "customer_segment_history"
ACTUALS_TABLE = "actuals_by_past_segment"


def merge_segment_history(
    customers: DataFrame, lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge a delivery of raw customers and contract lines into the history and actuals, and return the history.

    Every customer version is kept in state, because a late-arriving older version can split a period
    or move its start. Only the customers in the delivery are recomputed, and the merge is idempotent.
    The actuals are written last; to recover from an interruption, merge the same delivery again.
    """
    spark = warehouse.spark
    incoming_versions = segments.segment_versions(customers)
    actuals_table = keyed_table(
        warehouse, ACTUALS_TABLE, SEGMENT_MONTH_KEY, ACTUALS_SCHEMA
    )
    versions_table = keyed_table(
        warehouse,
        f"state/{HISTORY_TABLE}/versions",
        segments.VERSION_KEYS,
        incoming_versions.schema,
        CUSTOMER_KEY,
    )
    line_state = SourceState(
        warehouse, HISTORY_TABLE, "subscription_line_items", lines.schema
    )
    commit_version = actuals_table.next_version()

    old_versions = versions_table.read(before=0)
    old_lines = line_state.table.read(before=0)
    if commit_version:
        affected_keys = materialize(
            union_by_name(
                [customers.select(*CUSTOMER_KEY), lines.select(*CUSTOMER_KEY)]
            ).distinct()
        )
        lookups = [
            lambda: materialize(versions_table.read(commit_version, affected_keys)),
            lambda: materialize(line_state.known(commit_version, affected_keys)),
        ]
        old_versions, old_lines = run_concurrently(spark, lookups)
    tasks = [
        partial(_attribute_revenue_to_segments, old_versions, old_lines),
        partial(
            _attribute_revenue_to_segments,
            union_by_name([old_versions, incoming_versions]).distinct(),
            union_by_name([old_lines, lines]),
        ),
        partial(
            versions_table.write,
            commit_version,
            incoming_versions.join(old_versions, segments.VERSION_KEYS, "anti"),
        ),
        partial(line_state.absorb, commit_version, old_lines, lines),
    ]
    old_revenue, new_revenue, *_ = run_concurrently(spark, tasks)

    periods = segments.segment_history(new_revenue)
    history_table = keyed_table(
        warehouse, HISTORY_TABLE, segments.PERIOD_KEYS, periods.schema
    )
    history_table.write_difference(
        commit_version, segments.segment_history(old_revenue), periods
    )
    old_actuals = actuals_table.read(before=commit_version)
    deltas = (
        compute_actuals_deltas(df.dropna(subset="month"), sign)
        for df, sign in ((old_revenue, -1), (new_revenue, 1))
    )
    actuals_table.write_difference(
        commit_version, old_actuals, merge_actuals_deltas(old_actuals, *deltas)
    )
    return history_table.read()


def read_actuals_by_past_segment(warehouse: Warehouse) -> DataFrame:
    """Return MRR per company, month and segment, using each customer's segment as of the start of the month."""
    return (
        keyed_table(warehouse, ACTUALS_TABLE, SEGMENT_MONTH_KEY, ACTUALS_SCHEMA)
        .read()
        .select(*SEGMENT_MONTH_KEY, "mrr")
    )


def _attribute_revenue_to_segments(versions: DataFrame, lines: DataFrame) -> DataFrame:
    mrr = revenue.customer_mrr(staging.stage_lines(lines))
    return materialize(
        segments.revenue_by_period(segments.segment_periods(versions), mrr)
    )
