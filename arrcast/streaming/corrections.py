"""Live tables over sources that receive corrections.

A correction retracts an earlier row's contribution, which a streaming aggregation alone cannot express.
Each stream therefore starts from a changelog (see `revisions`) with the before and after images of the
line items, deals or customers that a batch changed. No stored table is read during processing, and the
result matches the batch job's regardless of how the input is batched or ordered.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from arrcast.functions import formulas, month_of, month_start, named
from arrcast.marts import deals, health, revenue, staging
from arrcast.operators.skew import repartition_by_keys
from arrcast.session import clone_session
from arrcast.sources.deliveries import Sources
from arrcast.sources.keyed_table import keyed_table
from arrcast.sources.schemas import SOURCE_KEYS
from arrcast.sources.scratch import materialized
from arrcast.sources.warehouse import Warehouse, create_empty_df
from arrcast.streaming.live_table import FILES_PER_BATCH, LiveTable, create_batch_writer
from arrcast.streaming.revisions import (
    AFTER,
    BEFORE,
    build_group_changelog,
    build_row_changelog,
)
from arrcast.vocabulary import (
    CUSTOMER_KEY,
    CUSTOMER_MONTH_KEY,
    DEAL_KEY,
    LINE_ITEM_KEY,
    SNAPSHOT_KEY,
)

# An alert compares a customer's latest month with the one two observations before it.
ALERT_MONTHS = 3

# Each state key that a batch touches costs one Python call, plus a read and a write per line item stored under it.
LINES_PER_KEY = 8
MIN_STATE_KEYS = 2**13

# Spark rejects an aggregation after a stateful operator because a watermark could drop rows between the two.
# These streams have no watermark, so the check is safe to disable.
CHAINED_STATEFUL_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def live_customer_mrr(
    sources: Sources,
    warehouse: Warehouse,
    files_per_batch: int = FILES_PER_BATCH,
    expected_lines: int = 0,
) -> LiveTable:
    """Build a live table of monthly MRR and ARR per customer.

    A month's row is deleted if a correction leaves it with no line items.

    Line item state is bucketed by hash, and a streaming sum subtracts old versions and adds new ones, so
    even the largest reseller causes no skew. The sum uses decimals so that retractions leave no rounding
    error. The first run sizes the state for the number of line items already in the source, or for
    `expected_lines` if that is larger.
    """
    name = "live_customer_mrr"
    stream_sources = replace(
        sources, spark=clone_session(sources.spark, CHAINED_STATEFUL_SETTINGS)
    )
    sizing_table = f"state/{name}/sizing"
    if not warehouse.has(sizing_table):
        state_keys_expr = f"greatest(greatest(count(*), {expected_lines}) DIV {LINES_PER_KEY}, {MIN_STATE_KEYS}) AS state_keys"
        warehouse.replace(
            sizing_table, sources["subscription_line_items"].selectExpr(state_keys_expr)
        )
    line_items_df = stream_sources.stream("subscription_line_items", files_per_batch)
    changelog_df = build_row_changelog(
        line_items_df, LINE_ITEM_KEY, warehouse.read(sizing_table).first().state_keys
    )
    totals_df = (
        revenue.filter_earning_lines(staging.standardise_lines(changelog_df, "sign"))
        .withColumns(formulas(change="CAST(sign * mrr AS decimal(38, 14))"))
        .selectExpr(
            *CUSTOMER_KEY,
            "sign",
            "change",
            "explode(sequence(earns_from, earns_to)) AS earned_in",
        )
        .groupBy(*CUSTOMER_KEY, "earned_in")
        .agg(*named(mrr="double(sum(change))", n_lines="sum(sign)"))
    )
    monthly_df = revenue.with_arr(
        totals_df.withColumns(formulas(month=month_start("earned_in")))
    )
    table = keyed_table(
        warehouse,
        name,
        CUSTOMER_MONTH_KEY,
        monthly_df.select(*CUSTOMER_MONTH_KEY, "mrr", "arr").schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_id, batch_df, deleted="n_lines = 0")

    return LiveTable(
        table, create_batch_writer(monthly_df, warehouse, name, write_batch)
    )


def live_deal_state(
    sources: Sources, warehouse: Warehouse, files_per_batch: int = FILES_PER_BATCH
) -> LiveTable:
    """Build a live table of each deal's current stage, history and weighted value.

    Each row reflects the settings in effect when the deal last changed. A deal has at most one snapshot
    per day, which bounds its state size.
    """

    def compute_deal_state(snapshots_df: DataFrame) -> DataFrame:
        settings = sources["stage_probability_config"], sources["scenario_config"]
        return deals.deal_state(staging.stage_deals(snapshots_df), *settings)

    changelog_df = build_group_changelog(
        sources.stream("opportunity_snapshots", files_per_batch), SNAPSHOT_KEY, DEAL_KEY
    )
    return _build_per_entity_table(
        changelog_df, DEAL_KEY, compute_deal_state, warehouse, "live_deal_state"
    )


def live_usage_alerts(
    sources: Sources, warehouse: Warehouse, files_per_batch: int = FILES_PER_BATCH
) -> LiveTable:
    """Build a live table of customers whose latest usage is declining. An alert clears as soon as it no longer applies.

    Months can be corrected but never deleted, so older months cannot become recent again and are evicted from state.
    """

    def compute_alerts(usage_df: DataFrame) -> DataFrame:
        return health.usage_alerts(health.usage_totals(staging.stage_usage(usage_df)))

    usage_df = sources.stream("usage_monthly", files_per_batch)
    key = SOURCE_KEYS["usage_monthly"]
    changelog_df = build_group_changelog(
        usage_df, key, CUSTOMER_KEY, latest=(ALERT_MONTHS, month_of("month"))
    )
    return _build_per_entity_table(
        changelog_df, CUSTOMER_KEY, compute_alerts, warehouse, "live_usage_alerts"
    )


def _build_per_entity_table(
    changelog_df: DataFrame,
    entity_key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    name: str,
) -> LiveTable:
    """Build a live table that incrementally maintains `transform` applied to all raw rows.

    `transform` must return at most one row per entity, computed only from that entity's rows.
    """
    table = keyed_table(
        warehouse,
        name,
        entity_key,
        transform(create_empty_df(warehouse.spark, changelog_df.schema)).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as materialized_df:
            versions = (
                materialized_df.filter(materialized_df.sign == sign)
                for sign in (BEFORE, AFTER)
            )
            before_df, after_df = (
                transform(repartition_by_keys(df, entity_key, None)) for df in versions
            )
            table.write_difference(batch_id, before_df, after_df)

    return LiveTable(
        table, create_batch_writer(changelog_df, warehouse, name, write_batch)
    )
