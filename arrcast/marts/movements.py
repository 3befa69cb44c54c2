"""Month-over-month ARR movements by customer and product family, and the ARR waterfall."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arrcast.functions import formulas, named, over, rounded, snap
from arrcast.marts.revenue import filter_earning_lines, sum_by_month, with_segment
from arrcast.operators.ranking import top_n_per_key
from arrcast.operators.reshape import explode_constants, union_by_name
from arrcast.operators.skew import repartition_for_ranking
from arrcast.vocabulary import (
    FORECAST_KEY,
    CUSTOMER_KEY,
    CUSTOMER_MONTH_KEY,
    PRODUCT_KEY,
    SCENARIOS,
    SEGMENT_MONTH_KEY,
    SERIES_KEY,
)

TOP_MOVERS = 10

# Amounts reconcile if they differ by at most one cent.
BALANCE_TOLERANCE = 0.01

WATERFALL_AMOUNTS = (
    "starting_arr",
    "new_arr",
    "expansion_arr",
    "contraction_arr",
    "churn_arr",
    "ending_arr",
)


def previous_month_value(column: str, partition_keys: Sequence[str]) -> str:
    """Build SQL for the partition's `column` value in the previous calendar month, or null if that month has no row."""
    window = over(partition_keys, "month")
    return (
        f"if(datediff(month, lag(month) {window}) <= 31, lag({column}) {window}, NULL)"
    )


def account_months(mrr: DataFrame, customers: DataFrame) -> DataFrame:
    """Return known customers' monthly revenue with their segment and `arr_before` (null if the prior month has no lines)."""
    return with_segment(
        mrr.withColumns(formulas(arr_before=previous_month_value("arr", CUSTOMER_KEY))),
        customers,
    )


def arr_changes(accounts: DataFrame) -> DataFrame:
    """Compute the ARR delta and bridge category for each `account_months` row.

    Only months with a contract line have a row, so churn is detected here only for zero-value lines.
    `retention.churn_rates` also counts customers whose contracts expire.
    """
    deltas = accounts.selectExpr(
        *CUSTOMER_MONTH_KEY,
        "segment",
        "coalesce(arr_before, 0D) AS arr_prior",
        "arr AS arr_current",
        f"{rounded('arr - coalesce(arr_before, 0D)', 6)} AS arr_delta",
    )
    category_expr = """CASE
        WHEN arr_prior = 0 AND arr_current > 0 THEN 'NEW'
        WHEN arr_prior > 0 AND arr_current = 0 THEN 'CHURN'
        WHEN arr_prior <= 0 OR arr_current <= 0 OR arr_delta = 0 THEN 'FLAT'
        ELSE if(arr_delta > 0, 'EXPANSION', 'CONTRACTION') END"""
    return deltas.withColumns(formulas(bridge_category=category_expr))


def arr_bridge(changes: DataFrame) -> DataFrame:
    """Replicate customer-level ARR changes per scenario. They are actuals, so all three scenarios are identical."""
    return explode_constants(changes, "scenario", SCENARIOS).selectExpr(
        *CUSTOMER_MONTH_KEY,
        "scenario",
        "segment",
        "arr_prior",
        "arr_current",
        "arr_delta",
        "bridge_category",
        "bridge_category = 'CHURN' AS churn_flag",
        "bridge_category = 'NEW' AS new_flag",
    )


def with_retention(waterfall: DataFrame) -> DataFrame:
    """Add net (`nrr`) and gross (`grr`) revenue retention; both are null without starting ARR."""
    return waterfall.withColumns(
        formulas(
            nrr=snap(
                "try_divide(starting_arr + expansion_arr - contraction_arr - churn_arr, starting_arr)"
            ),
            grr=snap(
                "try_divide(starting_arr - contraction_arr - churn_arr, starting_arr)"
            ),
        )
    )


def actual_waterfall(changes: DataFrame) -> DataFrame:
    """Sum customer ARR changes by bridge category per company, month and segment."""
    movement_exprs = {
        f"{category}_arr": snap(
            f"sum(if(bridge_category = '{category.upper()}', abs(arr_delta), 0D))"
        )
        for category in ("new", "expansion", "contraction", "churn")
    }
    return changes.groupBy(*SEGMENT_MONTH_KEY).agg(
        *named(
            starting_arr=snap("sum(arr_prior)"),
            **movement_exprs,
            ending_arr=snap("sum(arr_current)"),
        )
    )


def arr_waterfall(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Build the waterfall from starting to ending ARR for each forecast key.

    The base scenario uses `actual_waterfall`. The other scenarios use their forecast, which has no
    customer-level detail, so increases are reported as new ARR and decreases as churn.
    """
    base = (
        forecast.filter("scenario = 'base'")
        .select(*FORECAST_KEY)
        .join(actuals, SEGMENT_MONTH_KEY, "left")
    )
    projected = (
        forecast.filter("scenario != 'base'")
        .selectExpr(
            *FORECAST_KEY,
            f"12 * lag(forecast_mrr_total, 1, 0D) {over(SERIES_KEY, 'month')} AS starting_arr",
            "12 * forecast_mrr_total AS ending_arr",
        )
        .withColumns(
            formulas(
                new_arr=snap("greatest(ending_arr - starting_arr, 0D)"),
                churn_arr=snap("greatest(starting_arr - ending_arr, 0D)"),
            )
        )
    )
    waterfall = (
        union_by_name([base, projected])
        .select(*FORECAST_KEY, *WATERFALL_AMOUNTS)
        .fillna(0.0)
    )
    net_new_expr = snap("new_arr + expansion_arr - contraction_arr - churn_arr")
    return with_retention(waterfall.withColumns(formulas(net_new_arr=net_new_expr)))


def reconciliation_checks(waterfall: DataFrame, forecast: DataFrame) -> DataFrame:
    """Check that each waterfall row balances and each forecast total equals the sum of its components."""
    recomputed = waterfall.join(forecast, FORECAST_KEY).withColumns(
        formulas(
            ending_arr_recomputed=snap(
                "starting_arr + new_arr + expansion_arr - contraction_arr - churn_arr"
            ),
            component_sum_mrr=snap(
                "forecast_mrr_renewal + forecast_mrr_new_biz + forecast_mrr_expansion"
            ),
        )
    )
    is_balanced = f"abs(ending_arr - ending_arr_recomputed) <= {BALANCE_TOLERANCE}"
    return recomputed.selectExpr(
        *FORECAST_KEY,
        "ending_arr",
        "ending_arr_recomputed",
        f"if({is_balanced}, 0D, ending_arr - ending_arr_recomputed) AS arr_diff",
        f"{is_balanced} AS arr_ok",
        "forecast_mrr_total",
        "component_sum_mrr",
        f"abs(forecast_mrr_total - component_sum_mrr) <= {BALANCE_TOLERANCE} AS forecast_ok",
    )


def arr_price_quantity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each customer's monthly MRR change per product family into quantity and price effects.

    The quantity effect uses the prior month's price, and the price effect uses the current month's quantity.
    """
    customer_family_key = [*CUSTOMER_KEY, "product_family"]
    revenue_lines = filter_earning_lines(lines).join(
        products.select(*PRODUCT_KEY, "product_family"), PRODUCT_KEY
    )
    effects = (
        sum_by_month(revenue_lines, ["quantity", "mrr"], by=["product_family"])
        .withColumns(
            formulas(
                **{
                    f"prior_{name}": previous_month_value(name, customer_family_key)
                    for name in ("quantity", "mrr")
                }
            )
        )
        .withColumns(
            formulas(
                avg_price="try_divide(mrr, quantity)",
                prior_avg_price="try_divide(prior_mrr, prior_quantity)",
                qty_delta="quantity - coalesce(prior_quantity, 0)",
                mrr_delta="mrr - coalesce(prior_mrr, 0D)",
            )
        )
        .withColumns(formulas(price_delta="avg_price - coalesce(prior_avg_price, 0D)"))
        .withColumns(formulas(qty_effect="qty_delta * coalesce(prior_avg_price, 0D)"))
        .withColumns(formulas(price_effect="price_delta * quantity"))
    )
    return effects.select(
        *customer_family_key,
        "month",
        *named(
            qty_total="quantity",
            avg_price=snap("avg_price"),
            mrr=snap("mrr"),
            prior_qty_total="prior_quantity",
            prior_avg_price=snap("prior_avg_price"),
            qty_delta="qty_delta",
            price_delta=snap("price_delta"),
            mrr_delta=snap("mrr_delta"),
            qty_effect=snap("qty_effect"),
            price_effect=snap("price_effect"),
            residual=snap("mrr_delta - qty_effect - price_effect"),
        ),
    )


def largest_changes(changes: DataFrame) -> DataFrame:
    """Return the `TOP_MOVERS` largest absolute ARR changes per company, month and segment."""
    changes = repartition_for_ranking(changes, SEGMENT_MONTH_KEY, CUSTOMER_KEY)
    return top_n_per_key(
        changes,
        SEGMENT_MONTH_KEY,
        "abs(arr_delta) DESC, customer_id",
        TOP_MOVERS,
        "mover_rank",
    )


def top_arr_movers(
    movers: DataFrame, customers: DataFrame, health: DataFrame
) -> DataFrame:
    """Enrich the materialized `largest_changes` with customer names and health scores.

    `health` is first filtered with a semi join, which avoids shuffling it as long as `movers` is small enough to broadcast.
    """
    mover_health = health.select(
        *CUSTOMER_MONTH_KEY, "health_score", "slope_bucket"
    ).join(movers, CUSTOMER_MONTH_KEY, "semi")
    return (
        movers.join(customers.select(*CUSTOMER_KEY, "customer_name"), CUSTOMER_KEY)
        .join(mover_health, CUSTOMER_MONTH_KEY, "left")
        .select(
            *SEGMENT_MONTH_KEY,
            "mover_rank",
            "customer_id",
            "customer_name",
            "arr_delta",
            "bridge_category",
            "health_score",
            "slope_bucket",
        )
    )
