"""Per-company date bounds and the month spine shared by all companies' reports."""

from pyspark.sql import DataFrame

from arrcast.functions import month_of, month_start, named
from arrcast.marts.revenue import IS_EARNING, LAST_EARNING_MONTH
from arrcast.operators.reshape import cross_join_axis, union_by_name
from arrcast.vocabulary import COMPANY_KEY, SEGMENT_MONTH_KEY

MONTHS_AHEAD = 6
HORIZON_MONTHS = 120


def line_bounds(lines: DataFrame) -> DataFrame:
    """Return each company's earliest `start_month`, latest `end_month` and last revenue month (`closing_month`)."""
    return lines.groupBy(*COMPANY_KEY).agg(
        *named(
            start_month="min(start_month)",
            end_month="max(end_month)",
            closing_month=month_start(
                f"max({LAST_EARNING_MONTH}) FILTER (WHERE {IS_EARNING})"
            ),
        )
    )


def closing_months(bounds: DataFrame) -> DataFrame:
    """Select the `closing_month` from `line_bounds` for each company that has revenue."""
    return bounds.select(*COMPANY_KEY, "closing_month").filter(
        "closing_month IS NOT NULL"
    )


def month_spine(contract_bounds: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Generate every month from the first contract or deal to `MONTHS_AHEAD` after the last, capped at `HORIZON_MONTHS`.

    `contract_bounds` is the output of `line_bounds`. Raw snapshots are sufficient because corrections
    never change a snapshot's date.
    """
    snapshot_month = month_of("snapshot_date")
    periods = union_by_name(
        [
            contract_bounds,
            snapshots.select(
                *named(start_month=snapshot_month, end_month=snapshot_month)
            ),
        ]
    )
    bounds = periods.agg(
        *named(
            opening="min(start_month)",
            closing=f"add_months(max(end_month), {MONTHS_AHEAD})",
        )
    )
    months_expr = f"sequence(opening, least(closing, add_months(opening, {HORIZON_MONTHS - 1})), INTERVAL 1 MONTH)"
    return bounds.filter("opening <= closing").selectExpr(
        f"explode({months_expr}) AS month"
    )


def segment_months(customers: DataFrame, spine: DataFrame) -> DataFrame:
    """Cross join each company's segments with the month spine, so months without activity are reported as zeros."""
    return cross_join_axis(
        customers.select("company_id", "segment").distinct(), spine
    ).select(*SEGMENT_MONTH_KEY)
