"""Manifest-based output folders for files that tasks write directly, in formats Spark has no writer for.

Each task attempt writes to unique file names and reports them as rows of the folder's manifest, a
Parquet table. Spark commits the rows of only one attempt per task and readers use the manifest, so
orphaned files from failed or speculative attempts are never read.
"""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from arrcast.errors import ArrcastError, MissingTableError
from arrcast.sources import files

MANIFEST_NAME = "manifest"


def resolve_folder_url(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URL, which resolves identically on every node."""
    fs, path = files.get_filesystem_and_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its URL. Raises `ArrcastError` if it exists and is not empty."""
    if files.list_matching_names(spark, folder, "*"):
        raise ArrcastError(f"{folder} is not empty; name a new folder.")
    fs, path = files.get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    return resolve_folder_url(spark, folder)


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Trigger the tasks that write the files and commit their output rows as the manifest."""
    files.create_table_writer(manifest, files.join_path(folder, MANIFEST_NAME)).save()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a completed write."""
    path = files.join_path(folder, MANIFEST_NAME)
    if not files.is_complete(spark, path):
        raise MissingTableError(
            f"{folder} has no manifest; it was never written, or not to the end."
        )
    return spark.read.parquet(path)


def new_attempt_file_name(suffix: str) -> str:
    """Return a unique file name for the current task attempt. Names sort by partition id."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}{suffix}"


def create_file(folder_url: str, file_name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(f"{folder_url}/{file_name}")
    return fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(folder_url: str, file_name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(f"{folder_url}/{file_name}")
    return fs.open_input_file(path)
