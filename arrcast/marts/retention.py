"""Customer retention: cohort survival curves and monthly churn rates."""

from pyspark.sql import DataFrame

from arrcast.functions import formulas, months_apart, named, over, snap
from arrcast.marts.revenue import with_segment
from arrcast.operators.reshape import explode_constants
from arrcast.vocabulary import COMPANY_KEY, CUSTOMER_KEY, SEGMENT_MONTH_KEY

TENURE_MONTHS = 60
COHORT_KEYS = ["company_id", "cohort_month", "segment"]


def customer_cohorts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known customer's segment and `cohort_month`, the start month of its first contract."""
    cohort_months = (
        lines.filter("start_month IS NOT NULL")
        .groupBy(*CUSTOMER_KEY)
        .agg(*named(cohort_month="min(start_month)"))
    )
    return with_segment(cohort_months, customers)


def cohort_survival(cohorts: DataFrame, mrr: DataFrame) -> DataFrame:
    """Compute the share of each cohort's customers and revenue retained after 0 to 59 months.

    Curves are not censored: past the end of the data they fall to zero.
    """
    activity = (
        mrr.join(cohorts, CUSTOMER_KEY)
        .withColumns(formulas(tenure_month=months_apart("cohort_month", "month")))
        .groupBy(*COHORT_KEYS, "tenure_month")
        .agg(*named(active="count(*)", revenue=snap("sum(mrr)")))
    )
    cohort_sizes = cohorts.groupBy(*COHORT_KEYS).agg(*named(cohort_size="count(*)"))
    curves = explode_constants(cohort_sizes, "tenure_month", range(TENURE_MONTHS)).join(
        activity, [*COHORT_KEYS, "tenure_month"], "left"
    )
    return curves.withColumns(
        formulas(opening=f"first(revenue) {over(COHORT_KEYS, 'tenure_month')}")
    ).selectExpr(
        *COHORT_KEYS,
        "tenure_month",
        "cohort_size",
        "coalesce(active, 0) AS active_customers",
        "coalesce(active, 0) / cohort_size AS survival_rate_logo",
        "if(opening > 0, coalesce(revenue, 0D) / opening, NULL) AS survival_rate_revenue",
    )


def churn_rates(
    mrr: DataFrame, customers: DataFrame, closing_months: DataFrame
) -> DataFrame:
    """Compute gross, net and logo churn for customers with positive MRR in the previous month."""
    customer_window = over(CUSTOMER_KEY, "month")
    next_month_mrr = f"if(datediff(lead(month) {customer_window}, month) <= 31, greatest(lead(mrr) {customer_window}, 0D), 0D)"
    transitions = mrr.selectExpr(
        *CUSTOMER_KEY,
        "add_months(month, 1) AS month",
        "mrr AS opening",
        f"{next_month_mrr} AS kept",
    )
    totals = (
        with_segment(transitions.filter("opening > 0"), customers)
        .groupBy(*SEGMENT_MONTH_KEY)
        .agg(
            *named(
                starting_customers="count(*)",
                lost_customers="count_if(kept = 0)",
                base="sum(opening)",
                lost="sum(greatest(opening - kept, 0D))",
                gained="sum(greatest(kept - opening, 0D))",
            )
        )
    )
    return (
        totals.join(closing_months, COMPANY_KEY)
        .filter("month <= closing_month")
        .select(
            *SEGMENT_MONTH_KEY,
            "starting_customers",
            "lost_customers",
            *named(
                starting_mrr=snap("base"),
                lost_mrr=snap("lost"),
                expansion_mrr=snap("gained"),
                gross_churn_rate=snap("lost / base"),
                net_churn_rate=snap("(lost - gained) / base"),
                logo_churn_rate=snap("lost_customers / starting_customers"),
            ),
        )
    )
