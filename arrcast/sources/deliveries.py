"""Raw source tables, each stored as a file or directory named `<table>.parquet` or `<table>.csv`."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrcast.errors import InvalidInputError, MissingTableError
from arrcast.session import run_concurrently
from arrcast.sources import files
from arrcast.sources.csv_format import READ_OPTIONS, SINGLE_LINE_OPTIONS
from arrcast.sources.schemas import REQUIRED_TABLES, SCHEMAS

FILE_FORMATS = ("parquet", "csv")


def loaded_before(cutoff_date: date) -> Column:
    """Return a predicate for rows loaded before 00:00 UTC on the given date."""
    return F.col("loaded_at") < datetime.combine(cutoff_date, time.min, UTC)


@dataclass(frozen=True)
class Sources:
    """Reader for the raw tables in a directory, using their declared schemas, e.g. `sources["customers"]`.

    Set `text_ids` to read customer IDs as strings rather than integers. Set `undated` for files with no
    `loaded_at` column, such as a one-off export, to use the file modification time instead.
    Set `single_line` if no CSV value contains a line break, so large files can be split across tasks.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    text_ids: bool = False
    undated: bool = False
    single_line: bool = False
    cutoff: date | None = None
    company: str | None = None

    def as_of(self, cutoff_date: date) -> "Sources":
        """Return a point-in-time view as of the start of a date. Settings tables have no history and are not filtered."""
        return replace(self, cutoff=cutoff_date)

    def of_company(self, company: str | None) -> "Sources":
        """Return the sources filtered to one company, or for all companies if `company` is None."""
        return replace(self, company=company)

    def path(self, table: str) -> str:
        return files.join_path(self.folder, f"{table}.{self.file_format}")

    def schema(self, table: str) -> str:
        return (
            SCHEMAS[table].replace("customer_id bigint", "customer_id string")
            if self.text_ids
            else SCHEMAS[table]
        )

    def require(self, tables: Iterable[str] = REQUIRED_TABLES) -> None:
        """Fail fast with a single error that lists all missing tables."""
        missing_tables = [
            f"{table}.{self.file_format}"
            for table in tables
            if not files.exists(self.spark, self.path(table))
        ]
        if missing_tables:
            raise MissingTableError(
                f"Sources are missing from {self.folder}: {', '.join(missing_tables)}"
            )

    def verify(self, tables: Sequence[str] = REQUIRED_TABLES) -> None:
        """Check that the tables and their Parquet columns exist, since Spark would read a missing column as nulls."""
        self.require(tables)
        if self.file_format == "parquet":
            run_concurrently(
                self.spark, [partial(self._verify_columns, table) for table in tables]
            )

    def __getitem__(self, table: str) -> DataFrame:
        return self._load(self.spark.read, table, self.path(table))

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream of the files arriving in its directory."""
        # The file stream source requires a directory or a glob, so wrap the name in braces to make it a glob.
        glob_path = files.join_path(self.folder, f"{{{table}.{self.file_format}}}")
        return self._load(
            self.spark.readStream.option("maxFilesPerTrigger", files_per_batch),
            table,
            glob_path,
        )

    def _file_schema(self, table: str) -> str:
        columns = [column.strip() for column in self.schema(table).split(",")]
        return ", ".join(
            column
            for column in columns
            if not (self.undated and column.startswith("loaded_at"))
        )

    def _load(self, reader, table: str, path: str) -> DataFrame:
        self.require([table])
        csv_options = SINGLE_LINE_OPTIONS if self.single_line else READ_OPTIONS
        options = csv_options if self.file_format == "csv" else {}
        df = reader.load(path, self.file_format, self._file_schema(table), **options)
        has_history = "loaded_at" in SCHEMAS[table]
        if has_history and self.undated:
            df = df.withColumn("loaded_at", F.col("_metadata.file_modification_time"))
        if has_history and self.cutoff:
            df = df.filter(loaded_before(self.cutoff))
        if self.company is not None and "company_id" in SCHEMAS[table]:
            df = df.filter(F.col("company_id") == self.company)
        return df

    def _verify_columns(self, table: str) -> None:
        try:
            actual_columns = {
                column.lower()
                for column in self.spark.read.parquet(self.path(table)).columns
            }
        except AnalysisException as error:
            raise InvalidInputError(
                f"{self.path(table)} holds no readable Parquet files."
            ) from error
        expected_columns = [
            column.split()[0] for column in self._file_schema(table).split(",")
        ]
        missing_columns = [
            column for column in expected_columns if column not in actual_columns
        ]
        if missing_columns:
            raise InvalidInputError(
                f"{self.path(table)} lacks the columns {', '.join(missing_columns)}."
            )
