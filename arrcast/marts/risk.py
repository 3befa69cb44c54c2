"""Churn watchlist: at-risk customers, prioritised for account teams."""

from pyspark.sql import DataFrame

from arrcast.functions import formulas, over
from arrcast.marts.health import LOW_HEALTH_THRESHOLD
from arrcast.marts.revenue import RENEWAL_NOTICE_MONTHS
from arrcast.operators.ranking import top_n_per_key
from arrcast.operators.reshape import explode_constants, union_by_name
from arrcast.operators.running import with_rank
from arrcast.operators.skew import force_sort_merge_join, repartition_for_sort
from arrcast.vocabulary import CUSTOMER_MONTH_KEY, SEGMENT_MONTH_KEY

# Most urgent first: declining usage, then lowest health score, then nearest renewal.
URGENCY_ORDER = [
    "slope_bucket != 'declining'",
    "health_score",
    "months_to_renewal IS NULL",
    "months_to_renewal",
    "customer_id",
]

RISK_REASON = f"""concat_ws(' ',
    concat('Renewal in ', months_to_renewal, ' months;'),
    if(health_score <= {LOW_HEALTH_THRESHOLD}, concat('Low health (', health_score, ');'), NULL),
    if(slope_bucket = 'declining', 'Declining usage', NULL))"""


def customers_at_risk(
    renewals: DataFrame, health: DataFrame, accounts: DataFrame, spine: DataFrame
) -> DataFrame:
    """Return customer months with an upcoming renewal, low health or declining usage, with a readable reason.

    Rows for an upcoming renewal show the health values that the renewal forecast used.
    """
    signal_columns = [*CUSTOMER_MONTH_KEY, "segment", "health_score", "slope_bucket"]
    upcoming_renewals = (
        explode_constants(
            renewals.filter("scenario = 'base'"),
            "months_to_renewal",
            RENEWAL_NOTICE_MONTHS,
        )
        .withColumns(formulas(month="add_months(month, -months_to_renewal)"))
        .join(spine, "month", "semi")
        .select(*signal_columns, "months_to_renewal", "p_renew", "mrr_pre_renewal")
    )
    health_risks = health.filter(
        f"health_score <= {LOW_HEALTH_THRESHOLD} OR slope_bucket = 'declining'"
    ).select(*signal_columns)
    candidates = union_by_name([upcoming_renewals, health_risks])
    customer_arr = accounts.select(*CUSTOMER_MONTH_KEY, "arr")
    candidates, customer_arr = repartition_for_sort(
        CUSTOMER_MONTH_KEY, candidates, customer_arr
    )
    # The window shares the sort that the join requires. An anti join would add another sort or broadcast all renewals.
    with_renewal_flag = candidates.withColumns(
        formulas(renews=f"count(months_to_renewal) {over(CUSTOMER_MONTH_KEY)} > 0")
    )
    at_risk = with_renewal_flag.filter("months_to_renewal IS NOT NULL OR NOT renews")
    return at_risk.join(
        force_sort_merge_join(customer_arr), CUSTOMER_MONTH_KEY, "left"
    ).selectExpr(
        "company_id",
        "month",
        "customer_id",
        "segment",
        "months_to_renewal",
        "coalesce(arr, 12 * mrr_pre_renewal, 0D) AS current_arr",
        "p_renew",
        "health_score",
        "slope_bucket",
        f"{RISK_REASON} AS risk_reason",
    )


def churn_watchlist(at_risk: DataFrame) -> DataFrame:
    """Rank all at-risk customers by urgency within their company, month and segment."""
    return with_rank(at_risk, SEGMENT_MONTH_KEY, URGENCY_ORDER, "risk_rank")


def get_watchlist_top_n(at_risk: DataFrame, n: int) -> DataFrame:
    """Return the top `n` watchlist rows per company, month and segment without ranking the rest."""
    return top_n_per_key(
        at_risk, SEGMENT_MONTH_KEY, ", ".join(URGENCY_ORDER), n, "risk_rank"
    )
