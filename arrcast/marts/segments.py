"""Point-in-time customer segments (SCD Type 2). The other marts report all history under the current segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.functions import formulas, named, over, snap, utc_month
from arrcast.operators.skew import force_sort_merge_join
from arrcast.vocabulary import CUSTOMER_KEY, CUSTOMER_MONTH_KEY

VERSION_KEYS = [*CUSTOMER_KEY, "loaded_at"]
PERIOD_KEYS = [*CUSTOMER_KEY, "period_number"]


def segment_versions(customers: DataFrame) -> DataFrame:
    """Return the standardised segment per customer and export, deduplicated."""
    return customers.selectExpr(*VERSION_KEYS, "lower(segment) AS segment").distinct()


def segment_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive `segment_versions` rows with the same segment into periods. The last has a null `valid_to`.

    A customer has one version per export, so the number of exports bounds the window size.
    """
    customer_window = over(CUSTOMER_KEY, "loaded_at")
    is_period_start = f"lag(loaded_at) {customer_window} IS NULL OR segment IS DISTINCT FROM lag(segment) {customer_window}"
    period_columns = named(
        period_number=f"row_number() {customer_window}",
        segment="segment",
        valid_from="loaded_at",
        valid_to=f"lead(loaded_at) {customer_window}",
    )
    return (
        versions.withColumns(formulas(opens=is_period_start))
        .filter("opens")
        .select(*CUSTOMER_KEY, *period_columns)
    )


def revenue_by_period(periods: DataFrame, mrr: DataFrame) -> DataFrame:
    """Join each month of customer MRR to the segment period in effect at the start of that month (UTC).

    The first period also covers all earlier months. A period with no matching MRR gets one row with a null month.
    """

    def ceil_to_month(timestamp: str) -> str:
        return f"add_months({utc_month(f'{timestamp} - INTERVAL 1 MICROSECOND')}, 1)"

    first_month = f"if(period_number > 1, {ceil_to_month('valid_from')}, NULL)"
    month_ranges = periods.withColumns(
        formulas(first_month=first_month, next_month=ceil_to_month("valid_to"))
    )
    revenue = mrr.select(*CUSTOMER_MONTH_KEY, "mrr", "arr").withColumnsRenamed(
        {key: f"_{key}" for key in CUSTOMER_KEY}
    )
    conditions = [
        *(f"{key} = _{key}" for key in CUSTOMER_KEY),
        "(month < first_month OR month >= next_month) IS NOT TRUE",
    ]
    join_condition = F.expr(" AND ".join(conditions))
    return month_ranges.join(
        force_sort_merge_join(revenue), join_condition, "left"
    ).select(*periods.columns, "month", "mrr", "arr")


def segment_history(period_revenue: DataFrame) -> DataFrame:
    """Aggregate the `revenue_by_period` output into a month count and total MRR per period."""
    aggregations = named(
        n_months="count(month)", total_mrr=snap("coalesce(sum(mrr), 0D)")
    )
    return period_revenue.groupBy(
        *PERIOD_KEYS, "segment", "valid_from", "valid_to"
    ).agg(*aggregations)
