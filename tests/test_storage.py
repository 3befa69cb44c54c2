"""Test reading source files and writing tables, including after an interrupted write."""

import itertools
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from arrcast.errors import ArrcastError, InvalidInputError, MissingTableError
from arrcast.graph import Facts
from arrcast.sources.csv_format import read_csv, write_csv
from arrcast.sources.deliveries import Sources
from arrcast.sources.layouts import Layout
from arrcast.sources.schemas import REQUIRED_TABLES
from arrcast.sources.scratch import (
    RollingMaterializer,
    materialized,
    create_scratch_folder,
)
from arrcast.sources.warehouse import create_small_df
from tests.support import assert_df_equal, create_raw_arrow_table, values


def write_csv_sources(spark, folder: Path, **bodies: str) -> Sources:
    """Write a CSV file for each required table: its header, followed by any raw CSV text given for it."""
    for table in REQUIRED_TABLES:
        (folder / f"{table}.csv").write_text(
            ",".join(create_raw_arrow_table(table).column_names)
            + "\n"
            + bodies.get(table, "")
        )
    return Sources(spark, str(folder), "csv")


def test_all_missing_sources_are_reported(spark, tmp_path):
    with pytest.raises(MissingTableError, match="customers.parquet, products.parquet"):
        Sources(spark, str(tmp_path)).require()


def test_missing_parquet_columns_are_reported(spark, tmp_path):
    pq.write_table(
        create_raw_arrow_table("products", {}).drop_columns("loaded_at"),
        tmp_path / "products.parquet",
    )
    with pytest.raises(InvalidInputError, match="lacks the columns loaded_at"):
        Sources(spark, str(tmp_path)).verify(["products"])
    (tmp_path / "customers.parquet").mkdir()
    with pytest.raises(InvalidInputError, match="no readable Parquet"):
        Sources(spark, str(tmp_path)).verify(["customers"])


def test_folder_with_unrelated_files_is_not_overwritten(spark, warehouse):
    notes_path = Path(warehouse.path("summary"), "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep")
    for name in ("summary", "summary/notes.txt"):
        with pytest.raises(ArrcastError, match="not replaced"):
            warehouse.replace(name, spark.range(1))
    assert notes_path.read_text() == "keep"


def test_materialized_removes_scratch_table_on_exit(spark):
    with materialized(spark.range(3)) as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists()
    assert not data_file.parent.exists()
    assert Path(spark.conf.get("spark.checkpoint.dir")).exists()


def test_rolling_materializer_keeps_only_latest_scratch_table(spark):
    materializer = RollingMaterializer()
    first_df = materializer.store(spark.range(3))
    data_file = Path(first_df.inputFiles()[0].removeprefix("file:"))
    assert (
        values(materializer.store(first_df.filter("id > 0")), "id") == [1, 2]
        and not data_file.exists()
    )


def test_failed_table_is_not_retried_by_downstream_tables(spark, source_dir):
    attempts = []

    def raise_disk_full(name, *_):
        attempts.append(name)
        raise OSError("no space left")

    with pytest.raises(OSError, match="no space left"):
        tables = ["staged_lines", "line_months", "customer_mrr"]
        Facts(Sources(spark, source_dir)).store(
            published=tables, warehouse=SimpleNamespace(replace=raise_disk_full)
        )
    assert attempts == ["staged_lines"]


def test_partially_written_table_is_treated_as_missing(warehouse):
    Path(warehouse.path("half"), "_temporary").mkdir(parents=True)
    assert not warehouse.has("half")
    assert warehouse.read_optional("half", "x int").columns == ["x"]
    with pytest.raises(MissingTableError, match="half"):
        warehouse.read("half")


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ArrcastError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, "k int, v string")


def test_partition_without_success_marker_is_skipped(spark, warehouse):
    for dataset in ("deals", "renewals"):
        warehouse.replace_partition("scores", spark.range(3), "dataset", dataset)
    committed_dir = Path(warehouse.path("scores"), "dataset=deals")
    shutil.copytree(
        committed_dir,
        committed_dir.with_name("dataset=stopped"),
        ignore=shutil.ignore_patterns("*_SUCCESS*"),
    )
    assert (
        values(warehouse.read("scores"), "dataset") == ["deals"] * 3 + ["renewals"] * 3
    )


@pytest.mark.parametrize("count", [0, 5])
def test_partitioned_table_preserves_schema(spark, warehouse, count):
    df = spark.range(count).selectExpr("id", "'00' || id % 2 AS part", "id + 1 AS next")
    warehouse.replace(
        "parts",
        spark.range(9).selectExpr("id", "'old' AS part"),
        Layout(partition_by="part"),
    )
    assert_df_equal(warehouse.replace("parts", df, Layout(partition_by="part")), df)
    assert_df_equal(warehouse.read("parts"), df)


def test_single_line_csv_is_split_into_multiple_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "16k")
    body = "".join(
        f'acme,{customer_id}," A, ""B""",smb,NA,"",,2024-01-31,2025-01-01\n'
        for customer_id in range(2000)
    )
    multiline_sources = write_csv_sources(spark, tmp_path, customers=body)
    single_line_sources = Sources(
        spark, multiline_sources.folder, "csv", single_line=True
    )
    assert (
        multiline_sources["customers"].rdd.getNumPartitions()
        == 1
        < single_line_sources["customers"].rdd.getNumPartitions()
    )
    assert_df_equal(single_line_sources["customers"], multiline_sources["customers"])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = [
        "",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "a",
        "#",
        "\0",
        "\N{BOM}",
        "\N{LINE SEPARATOR}",
    ]
    texts = [None, *map("".join, itertools.product(tokens, repeat=3))]
    df = create_small_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n int, last string",
    )
    write_csv(df, str(tmp_path / "texts"))
    assert_df_equal(read_csv(spark, str(tmp_path / "texts"), df.schema), df)
