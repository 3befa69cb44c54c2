"""Sales pipeline metrics: expected start months, probability-weighted values and stage transitions."""

from pyspark.sql import DataFrame

from arrcast.functions import (
    as_rows,
    clamp,
    formulas,
    is_in,
    literal,
    named,
    over,
    ratio_or_zero,
    snap,
)
from arrcast.marts.predictions import with_prediction
from arrcast.marts.staging import segment_group
from arrcast.operators.ranking import first_per_key
from arrcast.operators.reshape import cross_join_axis, union_by_name
from arrcast.vocabulary import (
    ALL,
    CLOSED_STAGES,
    COMPANY_KEY,
    COMPANY_MONTH_KEY,
    DEAL_KEY,
    OPEN_STAGES,
    SNAPSHOT_KEY,
    STAGES,
)

SLIPPAGE_COLUMNS = [
    *SNAPSHOT_KEY,
    "segment_group",
    "stage",
    "expected_close_month",
    "slippage_months",
    "expected_start_month",
]
WEIGHTED_VALUE_COLUMNS = [
    *SNAPSHOT_KEY,
    "scenario",
    "segment",
    "stage",
    "opportunity_type",
    "amount",
    "p_close",
    "expected_value",
]
NEW_BUSINESS_COLUMNS = [
    *DEAL_KEY,
    "scenario",
    "month",
    "customer_id",
    "segment",
    "p_close",
    "forecast_mrr",
]

# A staged deal has at most one snapshot per day, which bounds the size of each window partition.
DEAL_HISTORY_WINDOW = over(DEAL_KEY, "snapshot_date")


def with_slippage(deals: DataFrame, slippage_config: DataFrame) -> DataFrame:
    """Add the configured delay from expected close to first revenue, and the resulting `expected_start_month`."""
    return (
        deals.withColumns(formulas(segment_group=segment_group("segment")))
        .join(slippage_config, ["company_id", "segment_group", "stage"], "left")
        .withColumns(formulas(slippage_months="coalesce(slippage_months, 0)"))
        .withColumns(
            formulas(
                expected_start_month="add_months(expected_close_month, slippage_months)"
            )
        )
    )


def _with_stage_probability(deals: DataFrame, stage_config: DataFrame) -> DataFrame:
    join_keys = ["company_id", "segment", "stage"]
    return deals.join(stage_config.select(*join_keys, "p_base"), join_keys, "left")


def _close_probability_expr(base_probability: str) -> str:
    """Build SQL that applies the same scenario adjustment to every stage. A null probability yields zero."""
    return clamp(f"{base_probability} + shift", 0.0, 1.0)


def _scenario_adjustments(scenario_config: DataFrame) -> DataFrame:
    return scenario_config.selectExpr(
        "scenario", "coalesce(stage_probability_adjustment, 0D) AS shift"
    )


def _with_base_value(
    deals: DataFrame, stage_config: DataFrame, scenario_config: DataFrame
) -> DataFrame:
    """Add the rule-based `expected_value` for the base scenario, or null if that scenario is not configured."""
    base_adjustment = (
        _scenario_adjustments(scenario_config)
        .filter("scenario = 'base'")
        .select("shift")
        .scalar()
    )
    value_expr = (
        f"if(shift IS NULL, NULL, amount * {_close_probability_expr('p_base')})"
    )
    with_probabilities = _with_stage_probability(deals, stage_config).withColumn(
        "shift", base_adjustment
    )
    return with_probabilities.withColumns(formulas(expected_value=value_expr))


def with_weighted_value(
    deals: DataFrame,
    stage_config: DataFrame,
    scenario_config: DataFrame,
    predictions: DataFrame | None = None,
) -> DataFrame:
    """Cross join snapshots with scenarios and add the close probability and probability-weighted amount."""
    with_probabilities = with_prediction(
        _with_stage_probability(deals, stage_config),
        predictions,
        "deals",
        "opportunity_id",
        "snapshot_month",
    )
    p_close = _close_probability_expr("coalesce(p_ml, p_base)")
    return cross_join_axis(
        with_probabilities, _scenario_adjustments(scenario_config)
    ).withColumns(formulas(p_close=p_close, expected_value=f"amount * {p_close}"))


def new_business_outlook(
    deals: DataFrame,
    stage_config: DataFrame,
    slippage_config: DataFrame,
    scenario_config: DataFrame,
    predictions: DataFrame | None = None,
) -> DataFrame:
    """Forecast each new-business deal's MRR from its latest snapshot, assigned to its expected start month."""
    configs = stage_config, slippage_config, scenario_config
    return with_expected_mrr(latest_new_business(deals), *configs, predictions).select(
        *NEW_BUSINESS_COLUMNS, "source"
    )


def latest_new_business(deals: DataFrame) -> DataFrame:
    """Take the latest snapshot of each deal, then filter to new business."""
    return first_per_key(deals, DEAL_KEY, "snapshot_date DESC").filter(
        "opportunity_type = 'new_biz'"
    )


def with_expected_mrr(
    deals: DataFrame,
    stage_config: DataFrame,
    slippage_config: DataFrame,
    scenario_config: DataFrame,
    predictions: DataFrame | None = None,
) -> DataFrame:
    """Cross join snapshots with scenarios and add `forecast_mrr` and its expected start `month`."""
    weighted_deals = with_weighted_value(
        with_slippage(deals, slippage_config),
        stage_config,
        scenario_config,
        predictions,
    )
    return weighted_deals.withColumns(
        formulas(month="expected_start_month", forecast_mrr="expected_value / 12")
    )


def deal_state(
    deals: DataFrame, stage_config: DataFrame, scenario_config: DataFrame
) -> DataFrame:
    """Return one row per deal with its snapshot date range, stage change count and current value."""
    cumulative_window = over(DEAL_KEY, "snapshot_date", "UNBOUNDED PRECEDING")
    is_stage_change = "n_snapshots > 1 AND stage IS DISTINCT FROM prior_stage"
    latest_snapshots = (
        deals.withColumns(
            formulas(
                first_snapshot_date=f"min(snapshot_date) {cumulative_window}",
                n_snapshots=f"count(*) {cumulative_window}",
                prior_stage=f"lag(stage) {DEAL_HISTORY_WINDOW}",
                next_date=f"lead(snapshot_date) {DEAL_HISTORY_WINDOW}",
            )
        )
        .withColumns(
            formulas(stage_changes=f"count_if({is_stage_change}) {cumulative_window}")
        )
        .filter("next_date IS NULL")
    )
    return _with_base_value(latest_snapshots, stage_config, scenario_config).selectExpr(
        *DEAL_KEY,
        "first_snapshot_date",
        "snapshot_date AS last_snapshot_date",
        "n_snapshots",
        "stage_changes",
        "stage",
        "amount",
        "expected_value",
    )


def open_deal_coverage(
    deals: DataFrame,
    stage_config: DataFrame,
    scenario_config: DataFrame,
    actuals: DataFrame,
) -> DataFrame:
    """Compute unweighted and stage-weighted pipeline coverage of company ARR at each month's last snapshot.

    Returns one row per opportunity type with open deals, plus an all-types total that is always present.
    A deal is open if its stage is non-null and not a closed stage. `deals` is scanned twice.
    """
    last_snapshot_dates = deals.groupBy(
        *COMPANY_KEY, *named(month="snapshot_month")
    ).agg(*named(snapshot_date="max(snapshot_date)"))
    open_deals = deals.filter(f"NOT {is_in('stage', CLOSED_STAGES)}").join(
        last_snapshot_dates, [*COMPANY_KEY, "snapshot_date"]
    )
    deals_by_type = _with_base_value(
        open_deals, stage_config, scenario_config
    ).withColumns(
        formulas(
            opportunity_type=f"explode(array(coalesce(opportunity_type, 'unknown'), {literal(ALL)}))"
        )
    )
    company_arr = actuals.groupBy(*COMPANY_MONTH_KEY).agg(
        *named(arr=snap("12 * sum(mrr)"))
    )
    return (
        union_by_name(
            [
                deals_by_type,
                last_snapshot_dates.withColumns(
                    formulas(opportunity_type=literal(ALL))
                ),
            ]
        )
        .groupBy(*COMPANY_MONTH_KEY, "opportunity_type", "snapshot_date")
        .agg(
            *named(
                open_deals="count(opportunity_id)",
                open_amount=snap("coalesce(sum(amount), 0D)"),
                weighted_amount=snap("coalesce(sum(expected_value), 0D)"),
            )
        )
        .join(company_arr, COMPANY_MONTH_KEY, "left")
        .fillna(0.0, "arr")
        .withColumns(
            formulas(
                coverage_ratio="if(arr > 0, open_amount / arr, NULL)",
                weighted_coverage_ratio="if(arr > 0, weighted_amount / arr, NULL)",
            )
        )
    )


def stage_win_probabilities(deals: DataFrame) -> DataFrame:
    """Estimate each open stage's eventual win probability from a company's observed stage transitions.

    The transitions form an absorbing Markov chain, stored as one row per company with a column per
    pair of stages. It is solved exactly by state elimination: each open stage is removed in turn and
    its inflow is redistributed to its successors. A stage with no path to a closed stage has a win
    probability of zero.
    """
    open_indices = range(len(OPEN_STAGES))
    stage_indices = range(len(STAGES))
    won_index = STAGES.index("closed won")
    lost_index = STAGES.index("closed lost")

    def flow_col(source: int, target: int) -> str:
        return f"flow_{source}_{target}"

    transitions = deals.filter(is_in("stage", STAGES)).selectExpr(
        *COMPANY_KEY, "stage", f"lead(stage) {DEAL_HISTORY_WINDOW} AS target"
    )
    count_exprs = {
        f"moves_{i}": f"count_if(stage = {literal(STAGES[i])} AND target IS NOT NULL)"
        for i in open_indices
    }
    flow_exprs = {
        flow_col(
            i, j
        ): f"double(count_if(stage = {literal(STAGES[i])} AND target = {literal(STAGES[j])}))"
        for i in open_indices
        for j in stage_indices
    }
    transition_matrix = transitions.groupBy(*COMPANY_KEY).agg(
        *named(**count_exprs, **flow_exprs)
    )

    for eliminated in open_indices:
        remaining = stage_indices[eliminated + 1 :]
        outflow = f"({' + '.join(flow_col(eliminated, j) for j in remaining)})"
        # Treat flow into a stage with no outgoing transitions as closed lost.
        share_exprs = {
            f"share_{j}": f"if({outflow} > 0, {flow_col(eliminated, j)} / {outflow}, {int(j == lost_index)})"
            for j in remaining
        }
        updated_flow_exprs = {
            flow_col(i, j): f"{flow_col(i, j)} + {flow_col(i, eliminated)} * share_{j}"
            for i in open_indices
            if i != eliminated
            for j in remaining
        }
        transition_matrix = transition_matrix.withColumns(
            formulas(**share_exprs)
        ).withColumns(formulas(**updated_flow_exprs))

    stage_rows = [
        (
            literal(STAGES[i]),
            f"moves_{i}",
            ratio_or_zero(
                flow_col(i, won_index),
                f"{flow_col(i, won_index)} + {flow_col(i, lost_index)}",
            ),
        )
        for i in open_indices
    ]
    return transition_matrix.selectExpr(
        *COMPANY_KEY, as_rows(stage_rows, "stage", "n_moves", "p_win")
    ).filter("n_moves > 0")
