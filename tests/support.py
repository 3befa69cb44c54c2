"""Test helpers for comparing Spark results with a SQL reference and building small inputs."""

from collections.abc import Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrcast.plans import definitions
from arrcast.sources.schemas import SCHEMAS


class DuckDBReference:
    """Evaluate the SQL definitions in DuckDB over one source directory, materializing each at most once."""

    def __init__(
        self, source_dir: str | Path, sql_definitions: Mapping[str, str] | None = None
    ):
        self.known = sql_definitions or definitions.load(definitions.SQL_FOLDER)
        self.connection = duckdb.connect()
        self.connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            if path.exists():
                self.connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)

    def __getitem__(self, name: str) -> pa.Table:
        for table in (*definitions.resolve_dependencies(name, self.known), name):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table} AS {self.known[table]}"
            )
        return self.query(f"SELECT * FROM {name}")

    def query(self, statement: str) -> pa.Table:
        return self.connection.sql(statement).to_arrow_table()

    def frame(self, name: str) -> pd.DataFrame:
        return self[name].to_pandas()


def assert_df_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order. Only floating-point columns are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    got, want = (
        [f"{field.name} {field.type}" for field in table.schema]
        for table in (actual, expected)
    )
    assert got == want, f"columns differ:\n{got}\n{want}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            got, want = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{got}\n{want}")
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls in {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-6,
            err_msg=name,
        )


def parse_date(text: str) -> date:
    """Parse 'YYYY-MM-DD' as a date, or 'YYYY-MM' as the first day of that month."""
    return date.fromisoformat(text if len(text) > 7 else f"{text}-01")


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# Default column values per table, so tests only override the values they care about.
DEFAULT_LOADED_AT = parse_utc_timestamp("2025-01-01")
ROW_DEFAULTS = {
    "customers": {
        "customer_id": 1,
        "customer_name": "Customer",
        "segment": "smb",
        "crm_health_input": 5,
    },
    "products": {"product_id": "p", "product_family": "A"},
    "subscription_line_items": {
        "contract_id": "k",
        "customer_id": 1,
        "product_id": "p",
        "contract_start_date": parse_date("2024-01-01"),
        "contract_end_date": parse_date("2024-03-31"),
        "billing_frequency": "monthly",
        "quantity": 1,
        "unit_price": 100.0,
        "status": "active",
    },
    "opportunity_snapshots": {
        "snapshot_date": parse_date("2024-01-31"),
        "opportunity_id": "d",
        "segment": "smb",
        "stage": "proposal",
        "amount": 1200.0,
        "expected_close_date": parse_date("2024-02-15"),
        "opportunity_type": "new_biz",
    },
    "usage_monthly": {
        "month": parse_date("2024-01"),
        "customer_id": 1,
        "feature_key": "feature_a",
        "usage_count": 100.0,
        "active_users": 1,
    },
    "usage_events": {
        "customer_id": 1,
        "user_id": 1,
        "feature_key": "feature_a",
        "event_ts": parse_utc_timestamp("2026-01-15"),
        "event_count": 1,
    },
    "payments_monthly": {
        "month": parse_date("2024-01"),
        "customer_id": 1,
        "amount_collected": 100.0,
        "amount_invoiced": 100.0,
    },
}


def create_raw_arrow_table(table: str, *rows: dict) -> pa.Table:
    """Build a source table in Arrow, filling omitted columns with the defaults for company 'acme'."""
    defaults = {
        "company_id": "acme",
        "loaded_at": DEFAULT_LOADED_AT,
    } | ROW_DEFAULTS.get(table, {})
    return pa.Table.from_pylist(
        [defaults | row for row in rows],
        to_arrow_schema(StructType.fromDDL(SCHEMAS[table])),
    )


def create_raw_df(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(create_raw_arrow_table(table, *rows))


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet and return the directory path. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            create_raw_arrow_table(table, *tables.get(table, [])),
            source_dir / f"{table}.parquet",
        )
    return str(source_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as tuples or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return rows if len(columns) > 1 else [row[0] for row in rows]


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )
