"""Point-in-time backtest of the new business forecast, using only the data loaded before each run date."""

from pyspark.sql import DataFrame

from arrcast.functions import formulas, is_in, month_of, named, over, snap, utc_month
from arrcast.marts.deals import with_weighted_value
from arrcast.marts.staging import stage_deals, standardise_deals
from arrcast.operators.ranking import first_per_key
from arrcast.operators.reshape import cross_join_axis
from arrcast.vocabulary import CLOSED_STAGES, COMPANY_KEY, DEAL_KEY


def point_in_time_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each deal's latest snapshots as of month starts, valid from `known_from` until `replaced_on`.

    Rows are first deduplicated to one per deal and load month, so the number of months bounds the window size.
    """
    with_known_from = snapshots.withColumns(
        formulas(known_from=f"add_months({utc_month('loaded_at')}, 1)")
    )
    latest_per_month = first_per_key(
        with_known_from, [*DEAL_KEY, "known_from"], "snapshot_date DESC, loaded_at DESC"
    )
    running_window = over(DEAL_KEY, "known_from", "UNBOUNDED PRECEDING")
    latest_known = latest_per_month.withColumns(
        formulas(newest=f"max(snapshot_date) {running_window}")
    ).filter("snapshot_date = newest")
    intervals = latest_known.withColumns(
        formulas(replaced_on=f"lead(known_from) {over(DEAL_KEY, 'known_from')}")
    )
    return standardise_deals(intervals, "known_from", "replaced_on")


def backtest_new_business(
    snapshots: DataFrame, stage_config: DataFrame, scenario_config: DataFrame
) -> DataFrame:
    """Compare new business open at the start of each snapshot month with its outcome, per company and scenario.

    A deal's outcome comes from its latest snapshot with a non-null stage, as known today. The ratio
    divides won MRR by the forecast for closed deals only, so deals that are still open do not lower it.

    To avoid scanning the raw rows once per run date, each row is assigned a validity interval. Rows with
    the same interval are pre-aggregated, and only the aggregates are cross joined with the run dates.
    """
    outcomes = first_per_key(
        stage_deals(snapshots).filter("stage IS NOT NULL"),
        DEAL_KEY,
        "snapshot_date DESC",
    )
    is_open_new_business = f"opportunity_type = 'new_biz' AND (stage IS NULL OR NOT {is_in('stage', CLOSED_STAGES)})"
    interval_totals = (
        point_in_time_snapshots(snapshots)
        .filter(is_open_new_business)
        .join(
            outcomes.selectExpr(
                *DEAL_KEY, "stage AS outcome", "amount AS final_amount"
            ),
            DEAL_KEY,
            "left",
        )
        .groupBy(
            *COMPANY_KEY, "segment", "stage", "outcome", "known_from", "replaced_on"
        )
        .agg(
            *named(n="count(*)", amount="sum(amount)", final_amount="sum(final_amount)")
        )
    )
    run_dates = snapshots.select(*named(run_date=month_of("snapshot_date"))).distinct()
    runs = cross_join_axis(
        with_weighted_value(interval_totals, stage_config, scenario_config), run_dates
    )

    def sum_mrr_expr(annual_amount: str, condition: str = "true") -> str:
        return snap(
            f"coalesce(sum({annual_amount} / 12) FILTER (WHERE {condition}), 0D)"
        )

    aggregations = named(
        n_deals="sum(n)",
        n_won="sum(if(outcome = 'closed won', n, 0))",
        n_lost="sum(if(outcome = 'closed lost', n, 0))",
        forecast_mrr=sum_mrr_expr("expected_value"),
        decided_forecast_mrr=sum_mrr_expr(
            "expected_value", is_in("outcome", CLOSED_STAGES)
        ),
        won_mrr=sum_mrr_expr("final_amount", "outcome = 'closed won'"),
    )
    ratio = "if(decided_forecast_mrr > 0, won_mrr / decided_forecast_mrr, NULL)"
    return (
        runs.filter(
            "known_from <= run_date AND (replaced_on IS NULL OR run_date < replaced_on)"
        )
        .groupBy("run_date", *COMPANY_KEY, "scenario")
        .agg(*aggregations)
        .withColumns(formulas(won_to_forecast_ratio=ratio))
    )
