"""Incrementally update stored results from deliveries, recomputing only the affected customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.errors import MissingTableError
from arrcast.functions import month_of, named, snap
from arrcast.marts import revenue, staging, telemetry
from arrcast.operators.reshape import union_by_name
from arrcast.operators.skew import repartition_unless_skewed
from arrcast.session import run_concurrently
from arrcast.sources.deliveries import Sources, loaded_before
from arrcast.sources.keyed_table import keyed_table
from arrcast.sources.scratch import materialize, materialized
from arrcast.sources.source_state import SourceState
from arrcast.sources.warehouse import Warehouse
from arrcast.vocabulary import CUSTOMER_KEY, FEATURE_MONTH_KEY, SEGMENT_MONTH_KEY

# MRR differences within this tolerance are not reported as restatements.
RESTATEMENT_THRESHOLD = 0.001

# Default lookback window for restatements, in months before the latest contract start.
REVIEW_MONTHS = 6

ARR_TYPE = "decimal(38, 6)"
ACTUALS_SCHEMA = f"company_id string, month date, segment string, mrr double, arr {ARR_TYPE}, customers bigint"


def compute_actuals_deltas(segmented_mrr: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate customer months into ARR and customer count deltas per segment and month. Use sign -1 to retract."""
    agg_exprs = named(
        arr=f"sum(CAST({sign} * arr AS {ARR_TYPE}))", customers=f"{sign} * count(*)"
    )
    return segmented_mrr.groupBy(*SEGMENT_MONTH_KEY).agg(*agg_exprs)


def merge_actuals_deltas(*dfs: DataFrame) -> DataFrame:
    """Sum stored totals and deltas per segment and month, dropping groups with no remaining customers."""
    agg_exprs = named(
        mrr=snap("double(sum(arr)) / 12"), arr="sum(arr)", customers="sum(customers)"
    )
    return (
        union_by_name(dfs)
        .groupBy(*SEGMENT_MONTH_KEY)
        .agg(*agg_exprs)
        .filter("customers > 0")
    )


class IncrementalActuals:
    """Incrementally maintained revenue actuals that handle late and corrected customers and contract lines.

    A merge retracts the affected customers' previous contributions and adds their current ones. ARR
    is summed as a decimal, so rounding errors do not accumulate across merges. The totals are written
    last, so an interrupted merge is invisible to readers and is overwritten by the next one.
    """

    NAME = "incremental_actuals"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.totals = keyed_table(
            warehouse, self.NAME, SEGMENT_MONTH_KEY, ACTUALS_SCHEMA
        )

    def merge(self, customers: DataFrame, lines: DataFrame) -> DataFrame:
        """Merge one delivery of raw rows and return the MRR before and after it per company, month and segment."""
        version = self.totals.next_version()
        if version == 0:
            self._first_load(customers, lines)
        else:
            self._later_load(customers, lines, version)
        return compute_restatements(self.actuals(before=version), self.actuals())

    def actuals(self, before: int | None = None) -> DataFrame:
        """Return MRR per company, month and segment."""
        return self.totals.read(before).select(*SEGMENT_MONTH_KEY, "mrr")

    def _states(
        self, customers: DataFrame, lines: DataFrame
    ) -> tuple[SourceState, SourceState]:
        return (
            SourceState(self.warehouse, self.NAME, "customers", customers.schema),
            SourceState(
                self.warehouse, self.NAME, "subscription_line_items", lines.schema
            ),
        )

    def _first_load(self, customers: DataFrame, lines: DataFrame) -> None:
        customer_state, line_state = self._states(customers, lines)
        lines = repartition_unless_skewed(lines, CUSTOMER_KEY)
        tasks = [
            lambda: materialize(self._contributions(customers, lines)),
            lambda: customer_state.start(customers),
            lambda: line_state.start(lines),
        ]
        additions, *_ = run_concurrently(self.warehouse.spark, tasks)
        self.totals.write(0, merge_actuals_deltas(additions))

    def _later_load(self, customers: DataFrame, lines: DataFrame, version: int) -> None:
        customer_state, line_state = self._states(customers, lines)
        affected_keys = materialize(
            union_by_name(
                [customers.select(*CUSTOMER_KEY), lines.select(*CUSTOMER_KEY)]
            ).distinct()
        )
        lookups = [
            lambda: materialize(customer_state.known(version, affected_keys)),
            lambda: materialize(line_state.known(version, affected_keys)),
        ]
        old_customers, old_lines = run_concurrently(self.warehouse.spark, lookups)
        tasks = [
            lambda: materialize(self._contributions(old_customers, old_lines, sign=-1)),
            lambda: materialize(
                self._contributions(
                    union_by_name([old_customers, customers]),
                    union_by_name([old_lines, lines]),
                )
            ),
            lambda: customer_state.absorb(version, old_customers, customers),
            lambda: line_state.absorb(version, old_lines, lines),
        ]
        retractions, additions, *_ = run_concurrently(self.warehouse.spark, tasks)
        old_totals = self.totals.read(before=version)
        self.totals.write_difference(
            version,
            old_totals,
            merge_actuals_deltas(old_totals, retractions, additions),
        )

    def _contributions(
        self, customers: DataFrame, lines: DataFrame, sign: int = 1
    ) -> DataFrame:
        mrr = revenue.customer_mrr(staging.stage_lines(lines))
        return compute_actuals_deltas(
            revenue.with_segment(mrr, staging.stage_customers(customers)), sign
        )


def compute_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the revenue actuals and label each row with its change type."""
    change_type_expr = f"""CASE
        WHEN mrr_before IS NULL THEN 'inserted'
        WHEN mrr_after IS NULL THEN 'deleted'
        WHEN abs(mrr_after - mrr_before) > {RESTATEMENT_THRESHOLD} THEN 'updated'
        ELSE 'unchanged' END"""
    old_df = before.withColumnRenamed("mrr", "mrr_before")
    new_df = after.withColumnRenamed("mrr", "mrr_after")
    return old_df.join(new_df, SEGMENT_MONTH_KEY, "full").selectExpr(
        "*", f"{change_type_expr} AS change_type"
    )


def compute_restatements_since(
    sources: Sources, warehouse: Warehouse, cutoff: date | None = None
) -> DataFrame:
    """Store the actuals as of `cutoff`, merge all rows loaded since, and return the resulting restatements."""
    customers = sources["customers"]
    lines = sources["subscription_line_items"]
    latest_month_expr = month_of("max(contract_start_date)")
    cutoff = (
        cutoff
        or lines.selectExpr(
            f"add_months({latest_month_expr}, -{REVIEW_MONTHS})"
        ).first()[0]
    )
    is_before_cutoff = loaded_before(cutoff) if cutoff else F.lit(False)
    actuals = IncrementalActuals(warehouse)
    actuals.merge(customers.filter(is_before_cutoff), lines.filter(is_before_cutoff))
    return actuals.merge(
        customers.filter(~is_before_cutoff), lines.filter(~is_before_cutoff)
    )


def merge_usage(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge a delivery of events, including late and duplicate ones, into the monthly usage table and return it.

    All events are kept in state, and each customer, feature and month with new events is re-aggregated.
    The state is partitioned by month first, so a merge reads only the delivery's months regardless of how
    many customers it covers. The usage table is written last, so an interrupted merge is invisible to readers.
    """
    table_name = "usage_rollup"
    incoming_events = telemetry.filter_attributed_events(events).distinct()
    event_state = keyed_table(
        warehouse,
        f"state/{table_name}/events_by_month",
        ["event_id"],
        incoming_events.schema,
        ["month", *CUSTOMER_KEY],
    )
    usage_table = keyed_table(
        warehouse,
        table_name,
        FEATURE_MONTH_KEY,
        telemetry.aggregate_monthly_usage(incoming_events).schema,
    )
    version = usage_table.next_version()
    if event_state.next_version() < version:
        raise MissingTableError(
            f"{event_state.path} lacks events that the usage rests on; merge all into a new warehouse."
        )
    if version == 0:
        event_state.write(version, incoming_events)
        usage_table.write(
            version, telemetry.aggregate_monthly_usage(event_state.read())
        )
        return usage_table.read()

    with (
        materialized(
            event_state.read(
                version, matching=incoming_events.select(*FEATURE_MONTH_KEY).distinct()
            )
        ) as existing_events,
        materialized(
            incoming_events.join(existing_events, "event_id", "anti")
        ) as new_events,
    ):
        if not new_events.isEmpty():
            event_state.write(version, new_events)
            usage_table.write(
                version,
                telemetry.aggregate_monthly_usage(
                    union_by_name([existing_events, new_events])
                ),
            )
    return usage_table.read()
