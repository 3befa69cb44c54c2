import pyarrow.parquet as pq
import pytest


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and auto-broadcast joins so that small inputs are shuffled like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_rows(larger_source_dir):
    """Return a function that reads the given columns of a sample corpus table as tuples."""

    def read_rows(table: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(f"{larger_source_dir}/{table}.parquet")
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read_rows
