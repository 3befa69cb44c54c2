"""Recurring revenue and bookings from contract lines.

MRR is monthly recurring revenue and ARR is 12 * MRR. A line earns its full MRR in every calendar
month it overlaps, regardless of status.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arrcast.functions import (
    formulas,
    month_number,
    month_start,
    named,
    over,
    rounded,
    snap,
)
from arrcast.operators.reshape import explode_constants, union_by_name
from arrcast.operators.skew import (
    avoid_broadcast_if_large,
    repartition_by_keys,
    estimate_task_count,
)
from arrcast.vocabulary import (
    COMPANY_KEY,
    COMPANY_MONTH_KEY,
    CUSTOMER_KEY,
    CUSTOMER_MONTH_KEY,
    LINE_ITEM_KEY,
    SEGMENT_MONTH_KEY,
)

# Open-ended contracts are recognised for five years.
MAX_EARNING_MONTHS = 60

# 1 MiB of Parquet holds up to 100,000 lines, and the task explodes each into one row per month.
LINE_BYTES_PER_TASK = 2**20

# Months before its end date in which a contract counts as up for renewal.
RENEWAL_NOTICE_MONTHS = (1, 2, 3)

BILLED_AMOUNT = "quantity * unit_price * (1 - discount_pct)"
LINE_MRR = f"{BILLED_AMOUNT} / if(billing_frequency = 'annual', 12, 1)"
IS_EARNING = (
    "start_month <= end_month AND quantity IS NOT NULL AND unit_price IS NOT NULL"
)
FIRST_EARNING_MONTH = month_number("start_month")
LAST_EARNING_MONTH = f"least({month_number('end_month')}, {FIRST_EARNING_MONTH} + {MAX_EARNING_MONTHS - 1})"


def with_segment(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each customer's current segment, dropping rows for unknown customers."""
    return rows.join(
        avoid_broadcast_if_large(customers.select(*CUSTOMER_KEY, "segment")),
        CUSTOMER_KEY,
    )


def filter_earning_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that earn revenue, with their `mrr` and first and last earning month numbers."""
    earning_columns = formulas(
        mrr=LINE_MRR, earns_from=FIRST_EARNING_MONTH, earns_to=LAST_EARNING_MONTH
    )
    return lines.filter(IS_EARNING).withColumns(earning_columns)


def sum_by_month(
    earning_lines: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum measures of the `filter_earning_lines` output per customer, `by` columns and earning month.

    Lines with the same month range are pre-aggregated, which limits even the largest reseller to
    one row per distinct range. These rows are shuffled before being exploded into months, and the
    result stays partitioned by customer for downstream windows and joins.
    The task count scales with the input size, so the exploded rows per task stay bounded.
    """
    sums = {measure: f"sum({measure})" for measure in measures}
    period_totals = earning_lines.groupBy(
        *CUSTOMER_KEY, *by, "earns_from", "earns_to"
    ).agg(*named(**sums))
    return (
        repartition_by_keys(
            period_totals,
            CUSTOMER_KEY,
            estimate_task_count(earning_lines, LINE_BYTES_PER_TASK),
        )
        .selectExpr("*", "explode(sequence(earns_from, earns_to)) AS earned_in")
        .groupBy(*CUSTOMER_KEY, *by, "earned_in")
        .agg(*named(**sums))
        .selectExpr(
            *CUSTOMER_KEY, *by, f"{month_start('earned_in')} AS month", *measures
        )
    )


def line_months(lines: DataFrame) -> DataFrame:
    """Explode contract lines into one row per line and earning month."""
    exploded = filter_earning_lines(lines).selectExpr(
        "*", "explode(sequence(earns_from, earns_to)) AS earned_in"
    )
    return exploded.selectExpr(
        *LINE_ITEM_KEY,
        f"{month_start('earned_in')} AS month",
        "quantity",
        "unit_price",
        "discount_pct",
        "billing_frequency",
        "status",
        "mrr",
    )


def customer_mrr(lines: DataFrame) -> DataFrame:
    """Compute MRR and ARR per customer and month."""
    return with_arr(sum_by_month(filter_earning_lines(lines), ["mrr"]))


def with_arr(monthly_mrr: DataFrame) -> DataFrame:
    """Add `arr` and recompute `mrr` from it. ARR is rounded to six decimals so that equal amounts compare equal."""
    arr = rounded("12 * mrr", 6)
    return monthly_mrr.withColumns(formulas(mrr=f"{arr} / 12", arr=arr))


def revenue_actuals(segmented_mrr: DataFrame) -> DataFrame:
    """Aggregate segmented customer MRR into actual MRR per company, month and segment."""
    return segmented_mrr.groupBy(*SEGMENT_MONTH_KEY).agg(*named(mrr=snap("sum(mrr)")))


def customer_bookings(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum contracted value per known customer and start month. Renewals count as bookings."""
    valid_lines = lines.filter(
        "start_month IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL"
    )
    bookings = valid_lines.groupBy(*CUSTOMER_KEY, "start_month").agg(
        *named(mrr=f"sum({LINE_MRR})")
    )
    return with_segment(bookings, customers).selectExpr(
        *CUSTOMER_KEY,
        "start_month AS month",
        "segment",
        f"{snap('mrr')} AS bookings_mrr",
        f"12 * {snap('mrr')} AS bookings_arr",
    )


def bookings_vs_revenue(
    segment_months: DataFrame, bookings: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Compare booked with recognised ARR, adding rolling three-month sums to smooth out uneven bookings."""
    segment_bookings = bookings.groupBy(*SEGMENT_MONTH_KEY).agg(
        *named(booked="sum(bookings_arr)")
    )
    joined = segment_months.join(segment_bookings, SEGMENT_MONTH_KEY, "left").join(
        actuals, SEGMENT_MONTH_KEY, "left"
    )
    monthly_arr = joined.select(
        *SEGMENT_MONTH_KEY,
        *named(
            bookings_arr=snap("coalesce(booked, 0D)"),
            recognized_arr="12 * coalesce(mrr, 0D)",
        ),
    )
    rolling_window = over(["company_id", "segment"], "month", "2 PRECEDING")
    return monthly_arr.withColumns(
        formulas(
            bookings_to_revenue_ratio="try_divide(bookings_arr, recognized_arr)",
            rolling_3m_bookings_arr=snap(f"sum(bookings_arr) {rolling_window}"),
            rolling_3m_recognized_arr=snap(f"sum(recognized_arr) {rolling_window}"),
        )
    )


def arr_up_for_renewal(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the ARR and customer count of lines that end within the next three months."""
    expiring_mrr = (
        explode_constants(filter_earning_lines(lines), "notice", RENEWAL_NOTICE_MONTHS)
        .withColumns(formulas(month="add_months(end_month, -notice)"))
        .filter(f"{month_number('month')} BETWEEN earns_from AND earns_to")
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(*named(mrr="sum(mrr)"))
    )
    return (
        with_segment(expiring_mrr, customers)
        .groupBy(*SEGMENT_MONTH_KEY)
        .agg(*named(renewing_arr=snap("12 * sum(mrr)"), renewing_customers="count(*)"))
    )


def invoice_reconciliation(mrr: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile contracted MRR with invoiced and collected amounts for every month in which a company billed.

    Annual contracts are invoiced in advance, so monthly gaps are expected and the cumulative gap is
    the metric to monitor.
    """
    customer_totals = (
        union_by_name([mrr.select(*CUSTOMER_MONTH_KEY, "mrr"), payments])
        .groupBy(*CUSTOMER_MONTH_KEY)
        .agg(*named(mrr="sum(mrr)", billed="sum(invoiced)", paid="sum(collected)"))
    )
    company_totals = customer_totals.groupBy(*COMPANY_MONTH_KEY).agg(
        *named(
            contracted_mrr=snap("coalesce(sum(mrr), 0D)"),
            invoiced=snap("sum(billed)"),
            collected=snap("sum(paid)"),
            unbilled_customers="count_if(mrr > 0 AND billed IS NULL)",
            uncontracted_customers="count_if(mrr IS NULL)",
        )
    )
    gap = "invoiced - contracted_mrr"
    cumulative_gap = f"sum({gap}) {over(COMPANY_KEY, 'month')}"
    return company_totals.filter("invoiced IS NOT NULL").selectExpr(
        *COMPANY_MONTH_KEY,
        "contracted_mrr",
        "invoiced",
        "collected",
        f"{snap(gap)} AS gap",
        f"{snap(cumulative_gap)} AS cumulative_gap",
        "unbilled_customers",
        "uncontracted_customers",
    )
