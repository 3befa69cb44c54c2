"""Pre- and post-build data quality gates. Each gate runs all of its checks rather than failing fast."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from arrcast.errors import ArrcastError
from arrcast.functions import formulas
from arrcast.graph import Facts
from arrcast.jobs.build import TABLE_KEYS
from arrcast.quality import audits, integrity, plausibility
from arrcast.quality.plausibility import Targets
from arrcast.session import run_concurrently
from arrcast.sources.deliveries import Sources
from arrcast.sources.schemas import SETTINGS_KEYS
from arrcast.sources.scratch import materialize
from arrcast.sources.warehouse import TableReader, Warehouse, create_small_df

log = logging.getLogger(__name__)

VALIDATED_SOURCES = (
    "customers",
    "subscription_line_items",
    "opportunity_snapshots",
    "usage_monthly",
)

NO_FAILURES_EXPR = "failures <=> 0"
COLUMN_RESULTS_SCHEMA = (
    "table_name string, column_name string, rule string, failures bigint"
)


class _Check(NamedTuple):
    """A check definition: a prefix for each result row, the callable to run, and fallback rows in case it raises."""

    label: tuple
    run: Callable[[], list[DataFrame]]
    otherwise: list[tuple]


def validate_sources(
    sources: Sources, warehouse: Warehouse, targets: Targets = Targets()
) -> DataFrame:
    """Run the five plausibility checks, log and store every failure with its allowed range, and return the summary."""
    sources.verify(VALIDATED_SOURCES)
    facts = Facts(sources).share("customer_profiles", "staged_lines", "line_bounds")
    check_specs = {
        "segment_mix": (
            partial(plausibility.segment_mix_check, targets=targets),
            ["customer_profiles"],
        ),
        "logo_churn": (
            partial(plausibility.logo_churn_check, targets=targets),
            ["staged_lines", "customer_profiles"],
        ),
        "concentration": (
            plausibility.concentration_check,
            ["staged_lines", "customer_profiles", "closing_months"],
        ),
        "deal_flow": (plausibility.deal_flow_check, ["staged_deals"]),
        "usage_signal": (
            plausibility.usage_signal_check,
            ["staged_usage", "customer_profiles"],
        ),
    }

    def run_check(
        check: Callable[..., DataFrame], input_tables: list[str]
    ) -> DataFrame:
        return materialize(check(*map(facts.read, input_tables)))

    results = dict(
        zip(
            check_specs,
            run_concurrently(
                sources.spark,
                [partial(run_check, *spec) for spec in check_specs.values()],
            ),
        )
    )
    customers = facts.customer_profiles
    writes = [
        lambda: warehouse.replace(
            "source_validation", plausibility.validation_summary(customers, results)
        ),
        lambda: warehouse.replace(
            "source_failures", plausibility.validation_failures(results, targets)
        ),
    ]
    summary, failures = run_concurrently(sources.spark, writes)
    failure_count = 0
    for failure_count, failure in enumerate(
        failures.orderBy("company_id", "check_name", "subject").toLocalIterator(), 1
    ):
        log.info("%s fails %s (%s): %s is %s, allowed from %s to %s", *failure)
    log.info(
        "%d failures in all; they are stored in the table 'source_failures'.",
        failure_count,
    )
    return summary


def inspect_sources(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Write a delivery's row-level violations, one table per type, and return the `findings` count for each."""
    sources.verify()
    staged_names = (
        "staged_customers",
        "staged_products",
        "staged_lines",
        "staged_deals",
        "staged_usage",
    )
    facts = Facts(sources).store(*staged_names)
    tables = {name: facts.read(name) for name in staged_names}
    findings = {
        "duplicate_keys": integrity.duplicate_keys(sources),
        "value_violations": integrity.count_value_violations(tables),
        "orphan_references": integrity.find_orphan_references(*tables.values()),
        "config_gaps": integrity.find_missing_config(
            facts.staged_customers, facts.staged_deals, sources
        ),
        "settings_violations": integrity.settings_violations(sources),
    }

    def write_findings(name: str) -> tuple:
        count = warehouse.replace(name, findings[name]).count()
        # Staging deduplicates by key, so duplicates are reported but do not fail the check.
        return name, count, count == 0 or name == "duplicate_keys"

    results = run_concurrently(
        sources.spark, [partial(write_findings, name) for name in findings]
    )
    return create_small_df(
        sources.spark, results, "table_name string, findings bigint, passed boolean"
    )


def _run_checks(
    spark: SparkSession, checks: Sequence[_Check], schema: str
) -> DataFrame:
    """Run all checks and collect their small results. On a read error, log it and use the check's `otherwise` rows."""

    def run_with_fallback(check: _Check) -> list[tuple]:
        try:
            return [
                (*check.label, *row)
                for result in check.run()
                for row in result.collect()
            ]
        except (ArrcastError, PySparkException, Py4JJavaError) as error:
            fallback_rows = [(*check.label, *row) for row in check.otherwise]
            log.error(
                "Check '%s' could not read its table: %s",
                fallback_rows[0][0],
                str(error).splitlines()[0],
            )
            return fallback_rows

    results = run_concurrently(
        spark, [partial(run_with_fallback, check) for check in checks]
    )
    return create_small_df(spark, [row for rows in results for row in rows], schema)


def audit_rules(spark: SparkSession, read_table: TableReader) -> DataFrame:
    """Count the rows that violate each business rule. The count is null if a mart cannot be read."""
    checks = [
        _Check(
            (),
            lambda test=test: [test(read_table)],
            [(name, None) for name in test_names],
        )
        for test_names, test in audits.RULE_TESTS.items()
    ]
    return _run_checks(spark, checks, "test_name string, failures bigint").withColumns(
        formulas(passed=NO_FAILURES_EXPR)
    )


def audit_keys(
    spark: SparkSession,
    read_table: TableReader,
    table_names: Sequence[str] = tuple(TABLE_KEYS),
) -> DataFrame:
    """Count null and duplicate keys in each of the given tables."""
    checks = [
        _Check(
            (name,),
            lambda name=name: [
                audits.count_key_violations(read_table(name), TABLE_KEYS[name])
            ],
            [(None, None, False)],
        )
        for name in table_names
    ]
    return _run_checks(
        spark,
        checks,
        "table_name string, null_keys bigint, repeated_keys bigint, passed boolean",
    )


def audit_columns(
    spark: SparkSession,
    read_table: TableReader,
    table_names: Sequence[str] = tuple(TABLE_KEYS),
) -> DataFrame:
    """Count missing, unknown and out-of-range values in the derived columns of the given tables."""
    checks = [
        _Check(
            (name,),
            partial(audits.column_tests, read_table, name),
            [("*", "readable", None)],
        )
        for name in table_names
    ]
    return _run_checks(spark, checks, COLUMN_RESULTS_SCHEMA).withColumns(
        formulas(passed=NO_FAILURES_EXPR)
    )


def read_column_audit_counts(
    warehouse: Warehouse, table_names: Sequence[str] = tuple(TABLE_KEYS)
) -> DataFrame:
    """Return the single-table `audit_columns` counts that were recorded at write time, without scanning any rows."""
    table_counts = (
        (name, warehouse.description(name).get("counts", {})) for name in table_names
    )
    rows = [
        (name, *label.split(":"), failures)
        for name, counts in table_counts
        for label, failures in counts.items()
    ]
    return create_small_df(warehouse.spark, rows, COLUMN_RESULTS_SCHEMA).withColumns(
        formulas(passed=NO_FAILURES_EXPR)
    )


def audit_written_columns(warehouse: Warehouse) -> DataFrame:
    """Return the `audit_columns` results for newly written tables. Only the orphan customer check scans rows."""
    read_table = warehouse.reader()
    fallback_rows = [("*", "readable", None)]
    checks = [
        _Check((name,), partial(audits.orphan_tests, read_table, name), fallback_rows)
        for name in TABLE_KEYS
    ]
    orphan_results = _run_checks(
        warehouse.spark, checks, COLUMN_RESULTS_SCHEMA
    ).withColumns(formulas(passed=NO_FAILURES_EXPR))
    return read_column_audit_counts(warehouse).unionByName(orphan_results)


def audit_settings(sources: Sources) -> DataFrame:
    """Count each settings table's rows with a missing value, duplicate key, unknown label or out-of-range number."""
    fallback_rows = [(rule, None) for rule in integrity.SETTINGS_VIOLATION_TYPES]
    checks = [
        _Check(
            (name,),
            lambda name=name: [
                integrity.count_invalid_settings_rows(sources[name], name)
            ],
            fallback_rows,
        )
        for name in SETTINGS_KEYS
    ]
    results = _run_checks(
        sources.spark, checks, "table_name string, rule string, failures bigint"
    )
    return results.withColumns(formulas(passed=NO_FAILURES_EXPR))


class AuditResults(NamedTuple):
    """Warehouse audit results. Each DataFrame has one row per test and a `passed` column."""

    rules: DataFrame
    keys: DataFrame
    columns: DataFrame


def audit_warehouse(
    warehouse: Warehouse, table_names: Sequence[str] = tuple(TABLE_KEYS)
) -> AuditResults:
    """Audit the business rules and the given tables' keys and columns, then store and return the results."""
    spark = warehouse.spark
    read_table = warehouse.reader()
    tasks = [
        lambda: warehouse.replace("rule_tests", audit_rules(spark, read_table)),
        lambda: warehouse.replace(
            "key_tests", audit_keys(spark, read_table, table_names)
        ),
        lambda: warehouse.replace(
            "column_tests", audit_columns(spark, read_table, table_names)
        ),
    ]
    return AuditResults(*run_concurrently(spark, tasks))


def check_dashboard_data(spark: SparkSession, read_table: TableReader) -> DataFrame:
    """Check that the marts used by the dashboards contain data. An unreadable mart fails its check."""
    checks = [
        _Check((name,), lambda check=check: [check(read_table)], [(0, 0.0, False)])
        for name, check in audits.DASHBOARD_CHECKS.items()
    ]
    return _run_checks(
        spark, checks, "check_name string, n bigint, amount double, passed boolean"
    )
