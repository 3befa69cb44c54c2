"""Apply model predictions to the forecast, falling back to rule-based probabilities where none exist."""

from pyspark.sql import DataFrame

from arrcast.functions import formulas, literal, named, over, snap
from arrcast.operators.reshape import union_with_label, union_by_name
from arrcast.vocabulary import FORECAST_KEY, CUSTOMER_KEY, DEAL_KEY


def with_prediction(
    df: DataFrame,
    predictions: DataFrame | None,
    dataset: str,
    entity_col: str,
    month_col: str,
) -> DataFrame:
    """Add the preferred model's probability `p_ml` and its `source`. Rows without a prediction get null and 'rules'."""
    if predictions is None:
        return df.withColumns(formulas(p_ml="double(NULL)", source="'rules'"))
    dataset_predictions = predictions.filter(
        f"dataset = {literal(dataset)}"
    ).selectExpr("company_id", "entity_id", f"month AS {month_col}", "p_ml", "source")
    return (
        df.withColumns(formulas(entity_id=f"string({entity_col})"))
        .join(dataset_predictions, ["company_id", "entity_id", month_col], "left")
        .withColumns(formulas(source="if(p_ml IS NULL, 'rules', source)"))
        .drop("entity_id")
    )


def applied_probabilities(
    renewal_outlook: DataFrame, new_business_outlook: DataFrame
) -> DataFrame:
    """Return the probability applied to each renewal and new-business deal in the forecast, with its source."""

    def select_component(
        name: str, outlook: DataFrame, entity_col: str, probability_col: str
    ) -> DataFrame:
        return outlook.selectExpr(
            f"{literal(name)} AS component",
            "company_id",
            f"string({entity_col}) AS entity_id",
            "scenario",
            "month",
            f"{probability_col} AS probability",
            "source",
            "forecast_mrr",
        )

    return union_by_name(
        [
            select_component("renewal", renewal_outlook, "customer_id", "p_renew"),
            select_component(
                "new_biz", new_business_outlook, "opportunity_id", "p_close"
            ),
        ]
    )


def forecast_sources(
    forecast_grid: DataFrame,
    renewals: tuple[DataFrame, DataFrame],
    new_business: tuple[DataFrame, DataFrame],
    expansion_totals: DataFrame,
) -> DataFrame:
    """Break down each company's forecast MRR by source (model or rules), scenario and component.

    `renewals` and `new_business` are (applied outlook, rule-based outlook) pairs. Rows whose forecast
    key is not in `forecast_grid` are excluded. Expansion is always rule-based.
    """

    def with_rules_mrr(
        applied_outlook: DataFrame, rule_based_outlook: DataFrame, entity_key: list[str]
    ) -> DataFrame:
        join_keys = [*entity_key, "scenario"]
        return applied_outlook.join(
            rule_based_outlook.selectExpr(
                *join_keys, "forecast_mrr AS rules_mrr", "1L AS n_rows"
            ),
            join_keys,
        )

    components = {
        "renewal": with_rules_mrr(*renewals, CUSTOMER_KEY),
        "new_biz": with_rules_mrr(*new_business, DEAL_KEY),
        "expansion": expansion_totals.withColumns(
            formulas(source="'rules'", rules_mrr="forecast_mrr")
        ),
    }
    mrr_exprs = {
        name: snap(f"coalesce(sum({name}), 0D)")
        for name in ("rules_mrr", "forecast_mrr")
    }
    scenario_total = snap(f"sum(forecast_mrr) {over(['company_id', 'scenario'])}")
    return (
        union_with_label("component", components)
        .join(forecast_grid, FORECAST_KEY, "semi")
        .groupBy(
            "company_id",
            "scenario",
            "component",
            *named(from_model="source != 'rules'"),
            "source",
        )
        .agg(*named(n_rows="sum(n_rows)", **mrr_exprs))
        .withColumns(formulas(mrr_share=f"try_divide(forecast_mrr, {scenario_total})"))
    )
