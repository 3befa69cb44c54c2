"""Read and write named Parquet tables under a root folder."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arrcast.errors import MissingTableError
from arrcast.sources import files, layouts
from arrcast.sources.layouts import Layout
from arrcast.sources.scratch import create_scratch_folder

# A function that returns a table by name, such as `Warehouse.read` or `Marts.read`.
TableReader = Callable[[str], DataFrame]

# Table versions alternate between two folders. A version is committed atomically by an empty, numbered marker file.
VERSION_FOLDERS = ("even", "odd")
VERSION_MARKER_PREFIX = "_EDITION_"


@dataclass(frozen=True)
class Warehouse:
    """Versioned tables stored under `root/<name>`.

    A new version is written alongside the current one. Readers see the current version until the new one
    is committed, so a failed write does not affect them. An open version stays readable through one overwrite.
    """

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, name: str) -> str:
        return files.join_path(self.root, name)

    def location(self, name: str) -> str:
        """Return the folder of a table's current version, for tools that read plain Parquet."""
        version = self.edition(name)
        return self._edition_folder(name, version) if version else self.path(name)

    def has(self, name: str) -> bool:
        return bool(self._complete_folders(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, skipping any partition whose first write did not complete.

        Pass `schema` for tables written one partition at a time; otherwise Spark infers the partition column's type.
        """
        folders = self._complete_folders(name)
        if not folders:
            raise MissingTableError(
                f"Table '{name}' is missing from {self.root}; run the job that writes it first."
            )
        is_per_partition = "=" in folders[0].removeprefix(self.path(name))
        if not (schema or is_per_partition) and (
            metadata := layouts.description(self.spark, folders[0])
        ):
            return layouts.read_table(self.spark, folders[0], metadata)
        reader = self.spark.read.option(
            "basePath", self.path(name) if is_per_partition else folders[0]
        )
        return (reader.schema(schema) if schema else reader).parquet(*folders)

    def reader(self) -> TableReader:
        """Return a memoized `read` that opens each table only once, for jobs that do not modify the tables."""
        return cache(self.read)

    def read_optional(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if the table does not exist."""
        if self.has(name):
            return self.read(name, schema)
        return create_empty_df(self.spark, schema)

    def description(self, name: str) -> dict:
        """Return the metadata of a table's current version; see `layouts.description`."""
        return layouts.description(self.spark, self.location(name))

    @contextmanager
    def next_edition(self, name: str) -> Iterator[str]:
        """Yield the folder for a table's next version, and commit that version if the block succeeds."""
        files.validate_table_folder(
            self.spark, self.path(name), *VERSION_FOLDERS, f"{VERSION_MARKER_PREFIX}*"
        )
        version = self.edition(name) + 1
        yield self._edition_folder(name, version)
        files.write_text(
            self.spark,
            files.join_path(self.path(name), f"{VERSION_MARKER_PREFIX}{version}"),
            "",
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: Layout = Layout(),
        count_conditions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table and read it back. `df` may be derived from the table itself."""
        with self.next_edition(name) as folder:
            metadata = layouts.write_table(df, folder, layout, count_conditions)
        return layouts.read_table(self.spark, folder, metadata)

    def is_partitioned(self, name: str) -> bool:
        return bool(files.list_matching_names(self.spark, self.location(name), "*=*"))

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        files.create_table_writer(df, self.location(name)).partitionBy(column).save(
            partitionOverwriteMode="dynamic"
        )
        # Spark does not write a success marker in dynamic overwrite mode.
        files.mark_complete(self.spark, self.location(name))

    def replace_partition(
        self, name: str, df: DataFrame, column: str, value: str | int | date
    ) -> DataFrame:
        """Overwrite one partition, even if `df` is empty, and return it. Other partitions may be written concurrently."""
        return self.replace(f"{name}/{column}={value}", df.drop(column)).select(
            F.lit(value).alias(column), "*"
        )

    def edition(self, name: str) -> int:
        """Return a table's current version number, or 0 if no version has been committed."""
        markers = files.list_matching_names(
            self.spark, self.path(name), f"{VERSION_MARKER_PREFIX}*"
        )
        return max(
            (int(marker.removeprefix(VERSION_MARKER_PREFIX)) for marker in markers),
            default=0,
        )

    def _edition_folder(self, name: str, version: int) -> str:
        return files.join_path(self.path(name), VERSION_FOLDERS[version % 2])

    def _complete_folders(self, name: str) -> list[str]:
        if files.is_complete(self.spark, folder := self.location(name)):
            return [folder]
        partitions = (
            self.location(f"{name}/{part}")
            for part in files.list_matching_names(self.spark, self.path(name), "*=*")
        )
        return [
            partition
            for partition in partitions
            if files.is_complete(self.spark, partition)
        ]


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_small_df(spark, [], schema)
