"""Recurring-revenue jobs. Exit status: 0 on success, 1 when a check fails, 2 when a job cannot run."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from arrcast import graph
from arrcast.errors import ArrcastError, FailedCheckError
from arrcast.jobs import (
    build,
    catalog,
    checks,
    history,
    incremental,
    load,
    modelling,
    publishing,
    refresh,
    runs,
    segment_history,
    settings_change,
    tenant_models,
)
from arrcast.models import selection
from arrcast.models.datasets import (
    BACKTEST_CUTOFFS,
    DATASETS,
    DEFAULT_MODEL,
    MODEL_NAMES,
    VALIDATION_MONTHS,
    BoostingParams,
    Dataset,
)
from arrcast.models.tenants import TenantSettings
from arrcast.quality.plausibility import Targets
from arrcast.serving.report import REPORTED_MONTHS
from arrcast.session import get_job_session
from arrcast.sources.deliveries import FILE_FORMATS, Sources
from arrcast.sources.settings_file import read_settings
from arrcast.sources.warehouse import Warehouse
from arrcast.streaming import corrections, telemetry
from arrcast.streaming.live_table import FILES_PER_BATCH
from arrcast.vocabulary import ALL, SCENARIOS

log = logging.getLogger("arrcast")

MAX_DISPLAY_ROWS = 100

STREAMS = {
    "usage-rollup": telemetry.live_usage_rollup,
    "customer-mrr": corrections.live_customer_mrr,
    "deal-state": corrections.live_deal_state,
    "usage-alerts": corrections.live_usage_alerts,
}


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


INPUT_OPTIONS = {
    "--sources": {
        "required": True,
        "help": "folder holding <table>.parquet or <table>.csv",
    },
    "--text-ids": {
        "action": "store_true",
        "help": "customer ids are text, not numbers",
    },
    "--undated": {
        "action": "store_true",
        "help": "the files have no loaded_at column; use their modification times",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no CSV value holds a line break, so large files can be split",
    },
}
SOURCE_OPTIONS = INPUT_OPTIONS | {
    "--format": {"choices": FILE_FORMATS, "default": "parquet"}
}
MODEL_OPTIONS = {
    "dataset": {"choices": DATASETS},
    "--model": {"choices": (*MODEL_NAMES, "both"), "default": "both"},
    "--trees": {
        "type": _positive_int,
        "default": BoostingParams.trees,
        "help": "most boosted trees (default: %(default)s)",
    },
    "--depth": {
        "type": _positive_int,
        "default": BoostingParams.depth,
        "help": "levels of each tree (default: %(default)s)",
    },
    "--stopping-months": {
        "type": int,
        "default": BoostingParams.stopping_months,
        "help": "last training months that decide when to stop adding trees; 0 grows all (default: %(default)s)",
    },
}
THRESHOLD_OPTIONS = {
    f"--{dataset}-{metric}": {
        "type": float,
        "default": limit,
        "help": "ceiling (default: %(default)s)",
    }
    for dataset, limits in selection.DEFAULT_QUALITY_THRESHOLDS.items()
    for metric, limit in limits._asdict().items()
}
REPORT_OPTIONS = {
    "--scenario": {"choices": SCENARIOS, "default": "base"},
    "--segment": {"default": ALL},
    "--months": {
        "type": _positive_int,
        "default": REPORTED_MONTHS,
        "help": "months of forecast against actuals",
    },
    "--month": {
        "type": date.fromisoformat,
        "help": "a day of the month to report on (default: the latest)",
    },
}
OUTPUT_OPTIONS = {"--output": {"required": True}}
COMPANY_OPTIONS = {"--company": {"help": "only this company (default: all)"}}
TARGET_OPTIONS = {
    "--targets": {
        "metavar": "FILE",
        "help": "TOML file with the expected segment mix and churn",
    }
}
WARN_ONLY_OPTIONS = {
    "--warn-only": {
        "action": "store_true",
        "help": "report failed data checks but succeed",
    }
}

COMMANDS: dict[str, tuple[Callable, dict]] = {}


def command(name: str, options: dict | None = None) -> Callable:
    """Register a handler taking (args, warehouse) as a subcommand. A handler returns False to signal a failed check."""

    def register(handler: Callable) -> Callable:
        COMMANDS[name] = handler, options or {}
        return handler

    return register


def _sources_from_args(
    args: argparse.Namespace, warehouse: Warehouse, source_dir: str | None = None
) -> Sources:
    file_format = getattr(args, "format", "csv")
    return Sources(
        warehouse.spark,
        source_dir or args.sources,
        file_format,
        args.text_ids,
        args.undated,
        args.single_line,
    )


def _dataset_from_args(args: argparse.Namespace) -> Dataset:
    boosting = BoostingParams(
        args.trees, args.depth, stopping_months=args.stopping_months
    )
    return replace(DATASETS[args.dataset], boosting=boosting)


def _models_from_args(args: argparse.Namespace) -> Sequence[str]:
    return MODEL_NAMES if args.model == "both" else [args.model]


def _thresholds_from_args(
    args: argparse.Namespace,
) -> dict[str, selection.QualityThresholds]:
    return {
        name: selection.QualityThresholds(
            vars(args)[f"{name}_brier"], vars(args)[f"{name}_logloss"]
        )
        for name in DATASETS
    }


def _report_options_from_args(args: argparse.Namespace) -> publishing.ReportOptions:
    return publishing.ReportOptions(
        args.scenario,
        args.segment,
        args.months,
        args.month and args.month.replace(day=1),
    )


def _report_check_results(results_df: DataFrame, passed_col: str = "passed") -> bool:
    """Print check results, failures first, and return whether all checks passed."""
    results_df.orderBy(passed_col, *results_df.columns[:2]).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return results_df.filter(f"NOT {passed_col}").isEmpty()


def _report_gate_results(gates_df: DataFrame) -> bool:
    if gates_df.isEmpty():
        raise ArrcastError("There are no backtest metrics to hold against the gates.")
    return _report_check_results(gates_df, "dataset_passed")


@command("load-csv", INPUT_OPTIONS)
def _load_csv(args, warehouse):
    """Load CSV deliveries into typed tables under <warehouse>/raw."""
    loaded = load.load_csv_sources(_sources_from_args(args, warehouse), warehouse)
    load.load_profile(loaded).show(MAX_DISPLAY_ROWS, truncate=False)


@command("validate", SOURCE_OPTIONS | TARGET_OPTIONS | WARN_ONLY_OPTIONS)
def _validate(args, warehouse):
    """Check that each company's source data is plausible."""
    targets = read_settings(warehouse.spark, args.targets, Targets)
    return (
        _report_check_results(
            checks.validate_sources(
                _sources_from_args(args, warehouse), warehouse, targets
            )
        )
        or args.warn_only
    )


@command("test-settings", SOURCE_OPTIONS)
def _test_settings(args, warehouse):
    """Test the settings tables for missing values, duplicate keys, unknown labels and out-of-range values."""
    return _report_check_results(
        warehouse.replace(
            "settings_tests", checks.audit_settings(_sources_from_args(args, warehouse))
        )
    )


@command("inspect", SOURCE_OPTIONS | WARN_ONLY_OPTIONS)
def _inspect(args, warehouse):
    """Check the sources for duplicate keys, invalid values, unknown IDs and missing or invalid settings; save the results."""
    return (
        _report_check_results(
            checks.inspect_sources(_sources_from_args(args, warehouse), warehouse)
        )
        or args.warn_only
    )


@command(
    "build",
    SOURCE_OPTIONS
    | {"--rules-only": {"action": "store_true", "help": "ignore stored predictions"}},
)
def _build(args, warehouse):
    """Build all staging tables, facts, marts and feature tables."""
    marts = build.build_warehouse(
        _sources_from_args(args, warehouse), warehouse, args.rules_only
    )
    build.compute_table_sizes(marts).orderBy("table_name").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    # Safe to collect: at most one row per table and rule.
    for violation in (
        checks.read_column_audit_counts(warehouse).filter("NOT passed").collect()
    ):
        log.warning("%s.%s breaks the rule '%s' in %d rows.", *violation[:4])


@command(
    "apply-settings",
    SOURCE_OPTIONS
    | {"--sources": {"required": True, "help": "folder holding the new settings"}},
)
def _apply_settings(args, warehouse):
    """Apply updated settings to an existing warehouse and show the impact on forecast and risk."""
    impact_df = settings_change.apply_settings(
        _sources_from_args(args, warehouse), warehouse
    ).filter("scenario = 'base'")
    totals_df = impact_df.groupBy("company_id").sum(
        "forecast_before", "forecast_after", "at_risk_before", "at_risk_after"
    )
    totals_df.orderBy("company_id").show(MAX_DISPLAY_ROWS, truncate=False)


@command(
    "refresh",
    SOURCE_OPTIONS
    | {
        "--sources": {
            "required": True,
            "nargs": "+",
            "help": "delivery folders, in order",
        },
        "--forecast-only": {
            "action": "store_true",
            "help": "leave the other marts to a later refresh",
        },
    },
)
def _refresh(args, warehouse):
    """Merge pending deliveries into the warehouse, record the forecast and drift for each, and update the marts."""
    deliveries = [
        _sources_from_args(args, warehouse, source_dir) for source_dir in args.sources
    ]
    summaries_df = refresh.refresh_warehouse(deliveries, warehouse, args.forecast_only)
    summaries_df.orderBy(summaries_df.run_number.desc(), "company_id").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


@command("test")
def _test(args, warehouse):
    """Test the built tables' business rules, keys and column values."""
    passed_flags = [
        _report_check_results(results_df)
        for results_df in checks.audit_warehouse(warehouse)
    ]
    return all(passed_flags)


@command("check-dashboards")
def _check_dashboards(args, warehouse):
    """Check that the dashboard marts are neither empty nor all zero."""
    return _report_check_results(
        checks.check_dashboard_data(warehouse.spark, warehouse.read)
    )


@command(
    "train",
    MODEL_OPTIONS
    | {"--validation-months": {"type": _positive_int, "default": VALIDATION_MONTHS}},
)
def _train(args, warehouse):
    """Validate and refit the classifiers, save them, and store their predictions."""
    modelling.train_models(
        warehouse,
        _dataset_from_args(args),
        _models_from_args(args),
        args.validation_months,
    )
    warehouse.read("validation_metrics").show(truncate=False)


@command(
    "score",
    SOURCE_OPTIONS
    | {
        "--dataset": {"choices": DATASETS, "help": "default: both"},
        "--model": MODEL_OPTIONS["--model"],
    },
)
def _score(args, warehouse):
    """Score the current sources with the saved models and overwrite the predictions, without retraining."""
    datasets = [DATASETS[args.dataset]] if args.dataset else list(DATASETS.values())
    sources = load.typed_sources(_sources_from_args(args, warehouse), warehouse)
    predictions_df = runs.score_delivery(
        sources, warehouse, datasets, _models_from_args(args)
    )
    predictions_df.groupBy("dataset", "model_name", "as_of_month").count().orderBy(
        "dataset", "model_name"
    ).show()


@command("backtest-new-business", SOURCE_OPTIONS)
def _backtest_new_business(args, warehouse):
    """Backtest each past month's new-business forecast against actual wins."""
    backtest_df = warehouse.replace(
        "new_business_backtest",
        graph.Facts(_sources_from_args(args, warehouse)).new_business_backtest,
    )
    totals_df = (
        backtest_df.filter("scenario = 'base'")
        .groupBy("run_date")
        .sum("n_deals", "n_won", "n_lost")
    )
    totals_df.orderBy("run_date").show(MAX_DISPLAY_ROWS, truncate=False)


@command(
    "backtest",
    MODEL_OPTIONS | {"--cutoffs": {"type": _positive_int, "default": BACKTEST_CUTOFFS}},
)
def _backtest_classifiers(args, warehouse):
    """Backtest the classifiers month by month."""
    modelling.backtest_models(
        warehouse, _dataset_from_args(args), _models_from_args(args), args.cutoffs
    )
    overall_metrics_df = warehouse.read("backtest_metrics").filter("segment = 'all'")
    overall_metrics_df.orderBy("dataset", "model_name", "cutoff_month").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


@command("calibration-reports")
def _calibration_reports(args, warehouse):
    """Write calibration bins, threshold metrics and cost curves for the stored backtests."""
    modelling.write_calibration_bins(warehouse)
    modelling.write_threshold_costs(warehouse)


@command("select-champions")
def _select_champions(args, warehouse):
    """Select each dataset's champion model based on the stored backtests."""
    modelling.select_champions(warehouse).show(truncate=False)


@command(
    "set-models",
    {
        f"--{name}": {"choices": MODEL_NAMES, "default": DEFAULT_MODEL}
        for name in DATASETS
    },
)
def _set_models(args, warehouse):
    """Manually select each dataset's model; the next build uses its predictions."""
    selected_models = selection.build_manual_selection(
        warehouse.spark, {name: vars(args)[name] for name in DATASETS}
    )
    modelling.publish_selection(warehouse, selected_models).show(truncate=False)


@command("gates", THRESHOLD_OPTIONS)
def _check_gates(args, warehouse):
    """Check the stored backtest metrics against the quality thresholds."""
    return _report_gate_results(
        modelling.check_quality_gates(warehouse, _thresholds_from_args(args))
    )


@command("release-check", SOURCE_OPTIONS | THRESHOLD_OPTIONS)
def _release_check(args, warehouse):
    """Build features, backtest both models and check them against the quality thresholds."""
    return _report_gate_results(
        runs.model_release_check(
            _sources_from_args(args, warehouse), warehouse, _thresholds_from_args(args)
        )
    )


@command("forecast", SOURCE_OPTIONS)
def _forecast(args, warehouse):
    """Build, train, backtest, select champion models and rebuild the forecast with their predictions."""
    forecast_sources_df = runs.run_full_forecast(
        _sources_from_args(args, warehouse), warehouse
    ).marts.forecast_sources
    forecast_sources_df.filter("scenario = 'base'").orderBy(
        "company_id", "component", "source"
    ).show(MAX_DISPLAY_ROWS, truncate=False)


@command(
    "snapshot",
    SOURCE_OPTIONS | {"--run-date": {"type": date.fromisoformat, "required": True}},
)
def _snapshot(args, warehouse):
    """Add a snapshot of the forecast, as of the start of the run date, to the history."""
    history.record_forecast(
        _sources_from_args(args, warehouse), warehouse, args.run_date
    )


@command("drift")
def _drift(args, warehouse):
    """Compare the current forecast with the latest snapshot."""
    history.write_drift(warehouse).groupBy("scenario", "drift_flag").count().orderBy(
        "scenario", "drift_flag"
    ).show()


@command("export", OUTPUT_OPTIONS)
def _export(args, warehouse):
    """Export the key marts and model results as CSV."""
    publishing.export_artifacts(warehouse, args.output).show(truncate=False)


@command("report", OUTPUT_OPTIONS | REPORT_OPTIONS)
def _report(args, warehouse):
    """Write the management report as Markdown."""
    publishing.write_report(warehouse, args.output, _report_options_from_args(args))


@command("months")
def _list_months(args, warehouse):
    """List the months that have data in each dashboard mart, newest first."""
    for row in (
        publishing.dashboard_months(warehouse)
        .orderBy("mart", "position")
        .toLocalIterator()
    ):
        print(row.mart, row.month, row.row_count, sep="\t")


@command(
    "pack",
    SOURCE_OPTIONS
    | OUTPUT_OPTIONS
    | REPORT_OPTIONS
    | TARGET_OPTIONS
    | WARN_ONLY_OPTIONS
    | {
        "--run-date": {
            "type": date.fromisoformat,
            "help": "day to record the forecast under (default: today)",
        }
    },
)
def _run_report_pack(args, warehouse):
    """Run the full pipeline, from validating the sources to writing the extracts and the report."""
    sources = _sources_from_args(args, warehouse)
    report_options = _report_options_from_args(args)
    targets = read_settings(warehouse.spark, args.targets, Targets)
    steps_df = runs.publish_report_pack(
        sources,
        warehouse,
        args.output,
        report_options,
        args.warn_only,
        targets,
        args.run_date,
    )
    warehouse.replace("pack_steps", steps_df).orderBy("step_number").show(
        truncate=False
    )


@command("tenant-export", SOURCE_OPTIONS | COMPANY_OPTIONS)
def _tenant_export(args, warehouse):
    """Export a renewal training set for each company."""
    facts = graph.Facts(
        _sources_from_args(args, warehouse).of_company(args.company)
    ).store(*graph.TENANT_SET_INPUTS)
    tenant_models.export_training_sets(facts.tenant_training_sets, warehouse)


@command(
    "tenant-train",
    COMPANY_OPTIONS
    | {"--settings": {"metavar": "FILE", "help": "TOML: features, training_share"}},
)
def _tenant_train(args, warehouse):
    """Train and validate a renewal model for each company."""
    settings = read_settings(warehouse.spark, args.settings, TenantSettings)
    results_df = tenant_models.train_tenant_models(warehouse, args.company, settings)
    results_df.drop("calibration").orderBy("company_id").show(MAX_DISPLAY_ROWS)


@command("tenant-calibrate", COMPANY_OPTIONS)
def _tenant_calibrate(args, warehouse):
    """Calibrate each company's saved model on its validation months."""
    tenant_models.calibrate_tenant_models(warehouse, args.company)


@command("tenant-score", COMPANY_OPTIONS)
def _tenant_score(args, warehouse):
    """Publish renewal predictions from the companies' calibrated models."""
    tenant_models.score_tenant_renewals(warehouse, args.company)


@command("merge-actuals", SOURCE_OPTIONS)
def _merge_actuals(args, warehouse):
    """Merge a delivery of customers and contract lines into the stored actuals."""
    delivery = _sources_from_args(args, warehouse)
    actuals = incremental.IncrementalActuals(warehouse)
    changes_df = actuals.merge(
        delivery["customers"], delivery["subscription_line_items"]
    )
    warehouse.replace("restatements", changes_df).groupBy("change_type").count().show()


@command("merge-segments", SOURCE_OPTIONS)
def _merge_segments(args, warehouse):
    """Merge a delivery into the customer segment history and the actuals by point-in-time segment."""
    delivery = _sources_from_args(args, warehouse)
    segment_history.merge_segment_history(
        delivery["customers"], delivery["subscription_line_items"], warehouse
    )


@command("merge-usage", SOURCE_OPTIONS)
def _merge_usage(args, warehouse):
    """Merge a delivery of product events, including late-arriving ones, into the monthly usage table."""
    incremental.merge_usage(
        _sources_from_args(args, warehouse)["usage_events"], warehouse
    )


@command(
    "stream",
    {"table": {"choices": STREAMS}}
    | SOURCE_OPTIONS
    | {
        "--follow": {
            "metavar": "INTERVAL",
            "help": "keep running and look again after, say, '5 minutes'",
        },
        "--files-per-batch": {"type": _positive_int, "default": FILES_PER_BATCH},
        "--expected-lines": {
            "type": int,
            "default": 0,
            "help": "customer-mrr: lines to size a new stream's state for",
        },
    },
)
def _stream(args, warehouse):
    """Stream newly arrived files into a live table."""
    sizing_kwargs = (
        {"expected_lines": args.expected_lines} if args.table == "customer-mrr" else {}
    )
    live_table = STREAMS[args.table](
        _sources_from_args(args, warehouse),
        warehouse,
        args.files_per_batch,
        **sizing_kwargs,
    )
    if args.follow:
        live_table.follow(args.follow).awaitTermination()
    else:
        live_table.catch_up()


@command(
    "sql",
    {
        "statement": {},
        "--rows": {
            "type": _positive_int,
            "default": MAX_DISPLAY_ROWS,
            "help": "rows to print",
        },
    },
)
def _sql(args, warehouse):
    """Run a Spark SQL query against the warehouse tables."""
    catalog.register_views(warehouse, mentioned_in=args.statement)
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arrcast", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the warehouse's tables"
        )
        for flag, argument_kwargs in options.items():
            subparser.add_argument(flag, **argument_kwargs)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    input_paths = (
        [*args.sources, args.warehouse]
        if args.run is _refresh
        else [getattr(args, "sources", args.warehouse)]
    )
    spark = get_job_session(input_paths)
    try:
        return 1 if args.run(args, Warehouse(spark, args.warehouse)) is False else 0
    except ArrcastError as error:
        log.error("%s", error)
        return 1 if isinstance(error, FailedCheckError) else 2
