"""Aggregate a stream of product events into monthly usage."""

from arrcast.functions import as_rows, formulas, named
from arrcast.marts.telemetry import filter_attributed_events
from arrcast.operators.skew import deduplicate_within_batches
from arrcast.sources.deliveries import Sources
from arrcast.sources.keyed_table import keyed_table
from arrcast.sources.warehouse import Warehouse
from arrcast.streaming.live_table import FILES_PER_BATCH, LiveTable, create_batch_writer
from arrcast.vocabulary import FEATURE_MONTH_KEY


def live_usage_rollup(
    sources: Sources, warehouse: Warehouse, files_per_batch: int = FILES_PER_BATCH
) -> LiveTable:
    """Build a live table of event, action and distinct user counts per customer, month and feature.

    Each event and each user is deduplicated under its own state store key, so the totals count only
    first occurrences. The cost of a batch is therefore proportional to its size, and a customer's users
    are never collected under a single key.
    """
    events_df = filter_attributed_events(
        sources.stream("usage_events", files_per_batch)
    )
    unpivot_expr = as_rows(
        [("event_id", "actions", "NULL"), ("NULL", "0", "user_id")],
        "event_id",
        "actions",
        "user_id",
    )
    unpivoted_df = events_df.selectExpr(*FEATURE_MONTH_KEY, unpivot_expr).filter(
        "event_id IS NOT NULL OR user_id IS NOT NULL"
    )
    active_user_expr = (
        f"if(user_id IS NULL, NULL, struct({', '.join(FEATURE_MONTH_KEY)}, user_id))"
    )
    totals_df = (
        deduplicate_within_batches(unpivoted_df)
        .withColumns(formulas(active_user=active_user_expr))
        .dropDuplicates(["event_id", "active_user"])
        .groupBy(*FEATURE_MONTH_KEY)
        .agg(
            *named(
                n_events="count(event_id)",
                usage_count="double(sum(actions))",
                active_users="int(count(user_id))",
            )
        )
    )
    name = "live_usage_rollup"
    table = keyed_table(warehouse, name, FEATURE_MONTH_KEY, totals_df.schema)
    writer = create_batch_writer(
        totals_df,
        warehouse,
        name,
        lambda batch_df, batch_id: table.write(batch_id, batch_df),
    )
    return LiveTable(table, writer)
