"""Labelled training datasets. Features come from before the event and labels from after it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.functions import NOISE, formulas, is_in, months_apart, named, over
from arrcast.marts.deals import DEAL_HISTORY_WINDOW
from arrcast.marts.revenue import filter_earning_lines, sum_by_month
from arrcast.operators.reshape import union_by_name
from arrcast.operators.skew import force_sort_merge_join, repartition_for_sort
from arrcast.vocabulary import CUSTOMER_KEY, DEAL_KEY, RENEWAL_KEY

# Per-tenant models label a customer as renewed if lines with these statuses have MRR in the
# renewal month or within `GRACE_MONTHS` after it.
LIVE_STATUSES = ("active", "non_renewing")
GRACE_MONTHS = 2


def _join_monthly_columns(
    events: DataFrame, month_col: str, monthly: DataFrame, *columns: str
) -> DataFrame:
    """Left join `columns` from a customer-month table onto `events` by customer and `month_col`."""
    join_keys = [*CUSTOMER_KEY, month_col]
    events, lookup_df = repartition_for_sort(
        join_keys,
        events,
        monthly.selectExpr(*CUSTOMER_KEY, f"month AS {month_col}", *columns),
    )
    return events.join(force_sort_merge_join(lookup_df), join_keys, "left")


def renewal_features(
    lines: DataFrame,
    customers: DataFrame,
    mrr: DataFrame,
    health: DataFrame,
    closing_months: DataFrame,
) -> DataFrame:
    """Build features for contract ends with a known outcome, labelled by whether the customer had MRR a month later."""
    last_month = closing_months.agg(F.max("closing_month")).scalar()
    events = (
        lines.groupBy(*CUSTOMER_KEY, *named(renewal_month="end_month"))
        .agg(*named(started="min(start_month)"))
        .withColumns(
            formulas(
                started=f"min(started) {over(CUSTOMER_KEY)}",
                month_before="add_months(renewal_month, -1)",
                month_after="add_months(renewal_month, 1)",
            )
        )
        .filter(F.col("renewal_month") < last_month)
        .join(
            customers.select(*CUSTOMER_KEY, "segment", "segment_group"),
            CUSTOMER_KEY,
            "left",
        )
    )
    events = _join_monthly_columns(events, "month_after", mrr, "mrr AS mrr_after")
    events = _join_monthly_columns(events, "month_before", mrr, "mrr AS mrr_before")
    events = _join_monthly_columns(
        events,
        "month_before",
        health,
        "health_score",
        "slope_bucket",
        "trailing_usage_per_user",
    )
    return events.selectExpr(
        *RENEWAL_KEY,
        "segment",
        "segment_group",
        "coalesce(mrr_before, 0D) AS mrr_pre_renewal",
        "0 AS months_to_renewal",
        "health_score",
        "slope_bucket",
        "trailing_usage_per_user",
        f"{months_apart('started', 'renewal_month')} AS tenure_months",
        "if(mrr_after > 0, 1, 0) AS renewed_flag",
    )


def deal_features(deals: DataFrame) -> DataFrame:
    """Build features from each deal's latest snapshot per month, labelled by whether a later month shows it as won."""
    deal_window = over(
        DEAL_KEY, "snapshot_date", "BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    snapshots = deals.withColumns(
        formulas(
            next_month=f"lead(snapshot_month) {DEAL_HISTORY_WINDOW}",
            first_month=f"min(snapshot_month) {deal_window}",
            last_won=f"max(if(stage = 'closed won', snapshot_month, NULL)) {deal_window}",
        )
    )
    return snapshots.filter("next_month IS DISTINCT FROM snapshot_month").selectExpr(
        *DEAL_KEY,
        "snapshot_month",
        "segment",
        "stage",
        "amount",
        "expected_close_month",
        "opportunity_type",
        f"{months_apart('first_month', 'snapshot_month')} AS deal_age_months",
        "if(last_won > snapshot_month, 1, 0) AS closed_won_flag",
    )


def tenant_training_sets(
    lines: DataFrame, mrr: DataFrame, health: DataFrame
) -> DataFrame:
    """Build per-tenant training examples for every past or future contract end, as of the previous month."""
    live_months = sum_by_month(
        filter_earning_lines(lines).filter(is_in("status", LIVE_STATUSES)), ["mrr"]
    ).filter(f"mrr > {NOISE}")
    contract_ends = (
        lines.filter("end_month IS NOT NULL")
        .selectExpr(*CUSTOMER_KEY, "end_month AS month")
        .distinct()
    )
    # A running minimum in descending month order finds the first live month at or after each contract end.
    events = (
        union_by_name(
            [
                contract_ends,
                live_months.selectExpr(*CUSTOMER_KEY, "month", "month AS live_month"),
            ]
        )
        .withColumns(
            formulas(next_live=f"min(live_month) {over(CUSTOMER_KEY, 'month DESC')}")
        )
        .filter("live_month IS NULL")
        .selectExpr(
            *CUSTOMER_KEY,
            "month AS renewal_month",
            "add_months(month, -1) AS as_of_month",
            "next_live",
        )
    )
    categorical_cols = ["segment", "segment_group", "slope_bucket"]
    numeric_cols = ["health_score", "usage_per_user", "trailing_usage_per_user"]
    events = _join_monthly_columns(
        _join_monthly_columns(events, "as_of_month", mrr, "mrr"),
        "as_of_month",
        health,
        *categorical_cols,
        *numeric_cols,
    )
    return events.selectExpr(
        *RENEWAL_KEY,
        "as_of_month",
        *categorical_cols,
        "coalesce(mrr, 0D) AS mrr_pre_renewal",
        *numeric_cols,
        "1 AS months_to_renewal",
        f"if(next_live <= add_months(renewal_month, {GRACE_MONTHS}), 1, 0) AS label_renewed",
    )
