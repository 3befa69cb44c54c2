"""End-to-end tests of the CLI commands and their exit codes."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from arrcast import cli
from arrcast.functions import formulas
from arrcast.sources.csv_format import write_csv
from arrcast.sources.deliveries import Sources
from arrcast.sources.schemas import REQUIRED_TABLES
from arrcast.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import values, write_sources


def run(command: str, warehouse: Warehouse, *options) -> int:
    return cli.main(
        [*command.split(), "--warehouse", warehouse.root, *map(str, options)]
    )


@pytest.fixture(scope="module")
def pack(spark, source_dir, tmp_path_factory):
    """Run the full `pack` pipeline and return its warehouse and output directory."""
    base_dir = tmp_path_factory.mktemp("pack")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    assert (
        run(
            "pack --warn-only",
            warehouse,
            "--sources",
            source_dir,
            "--output",
            base_dir / "out",
        )
        == 0
    )
    return warehouse, base_dir / "out"


def test_pack_records_row_and_failure_counts_per_step(pack):
    warehouse, _ = pack
    steps = warehouse.read("pack_steps").orderBy("step_number").collect()
    assert [step.step_number for step in steps] == list(range(1, 15))
    assert (steps[0].step, steps[-1].step) == ("validate_sources", "record_snapshot")
    for step in steps:
        if step.output not in ("extracts", "report.md"):
            output_df = warehouse.read(step.output)
            failures = (
                output_df.where("NOT passed").count()
                if "passed" in output_df.columns
                else 0
            )
            assert (step.row_count, step.failures, step.passed) == (
                output_df.count(),
                failures,
                failures == 0,
            ), step


def test_quality_gates_match_stored_backtest_results(pack):
    warehouse, _ = pack
    lenient_command = (
        "gates --renewals-brier 1 --renewals-logloss 99 --deals-logloss 99"
    )
    assert run(lenient_command, warehouse, "--deals-brier", 1) == 0
    assert run(lenient_command, warehouse, "--deals-brier", 0) == 1
    results = (
        warehouse.read("backtest_results")
        .toPandas()
        .groupby(["dataset", "model_name", "cutoff_month"])
    )
    for gate in warehouse.read("quality_gates").collect():
        predictions = results.get_group(
            (gate.dataset, gate.model_name, gate.cutoff_month)
        )
        assert gate.logloss == pytest.approx(
            brute_force.compute_log_loss(predictions["p_pred"], predictions["y_true"])
        )


def test_failed_checks_set_exit_code(pack, warehouse, source_dir, tmp_path, capsys):
    assert run("check-dashboards", pack[0]) == 0
    assert run("check-dashboards", warehouse) == 1
    assert run("months", pack[0]) == 0
    assert "top_arr_movers\t2025-12-01" in capsys.readouterr().out
    assert run("test", pack[0]) == 1
    assert "leakage" in capsys.readouterr().out
    assert run("validate", warehouse, "--sources", source_dir) == 1
    assert run("validate --warn-only", warehouse, "--sources", source_dir) == 0


def test_strict_pack_stops_at_first_failed_step(warehouse, source_dir, tmp_path):
    assert (
        run("pack", warehouse, "--sources", source_dir, "--output", tmp_path / "out")
        == 1
    )
    assert not warehouse.has("scenario_forecast")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command",
    [
        "gates",
        "train deals",
        "backtest renewals",
        "calibration-reports",
        "tenant-train",
        "drift",
    ],
)
def test_missing_input_is_reported(command, warehouse, caplog):
    assert run(command, warehouse) == 2
    assert "is missing" in caplog.text


def test_commands_run_on_single_customer_dataset(warehouse, tmp_path, capsys):
    source_dir = write_sources(
        tmp_path / "sources",
        customers=[{}],
        subscription_line_items=[{}],
        usage_events=[{"event_id": 1}],
    )
    assert run("build", warehouse, "--sources", tmp_path / "nowhere") == 2
    for command in (
        "merge-actuals",
        "merge-usage",
        "stream customer-mrr",
        "snapshot --run-date 2025-02-01",
        "tenant-export --company acme",
        "refresh",
    ):
        assert run(command, warehouse, "--sources", source_dir) == 0
    assert run("select-champions", warehouse) == 0
    assert values(warehouse.read("restatements"), "change_type") == ["inserted"] * 3
    assert (
        values(warehouse.read("model_selection"), "selection_reason")
        == ["no_backtest_data_default"] * 2
    )
    totals_query = "SELECT sum(mrr), sum(arr) FROM live_customer_mrr JOIN restatements USING (company_id, month)"
    assert run("sql", warehouse, totals_query) == 0
    assert "3600.0" in capsys.readouterr().out


def test_build_from_csv_with_string_ids_and_no_loaded_at(spark, warehouse, tmp_path):
    parquet_sources = Sources(
        spark,
        write_sources(
            tmp_path / "parquet", customers=[{}], subscription_line_items=[{}]
        ),
    )
    for table in REQUIRED_TABLES:
        df = parquet_sources[table].drop("loaded_at")
        if "customer_id" in df.columns:
            df = df.withColumns(formulas(customer_id="concat('C-', customer_id)"))
        write_csv(df, str(tmp_path / "csv" / f"{table}.csv"))
    assert (
        run(
            "build --format csv --text-ids --undated",
            warehouse,
            "--sources",
            tmp_path / "csv",
        )
        == 0
    )
    assert values(
        warehouse.read("customer_bookings"), "customer_id", "bookings_arr"
    ) == [("C-1", 1200.0)]


def test_inspect_reports_duplicate_keys_and_settings_violations(warehouse, tmp_path):
    invalid_row = {
        "segment": "smb",
        "stage": "Proposal",
        "p_base": 1.5,
        "p_upside": 1.0,
    }
    source_dir = write_sources(
        tmp_path / "sources",
        products=[{}, {}],
        stage_probability_config=[invalid_row, invalid_row],
    )
    assert run("inspect", warehouse, "--sources", source_dir) == 1
    assert values(warehouse.read("duplicate_keys"), "key_text", "conflicting") == [
        ("p", False)
    ]
    assert values(
        warehouse.read("settings_violations"), "rule", "column_name", "failures"
    ) == [
        ("missing", "p_downside", 2),
        ("range", "p_base", 2),
        ("repeated", "company_id, segment, stage", 1),
        ("unknown", "stage", 2),
    ]
