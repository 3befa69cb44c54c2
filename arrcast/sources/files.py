"""Hadoop file system helpers for operations that DataFrame readers and writers do not provide."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from arrcast.errors import ArrcastError

# Everything a write can leave in a table directory: data files, partitions, markers, a model and hidden staging files.
TABLE_FILE_GLOBS = (
    "part-*,*=*,_SUCCESS,_SCHEMA,_FULL_COPY,_MODEL_*,_temporary,.*.crc,.spark-staging-*"
)

SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URL."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_entries(spark: SparkSession, directory: str, pattern: str):
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def join_path(directory: str, name: str) -> str:
    """Append a name to a directory path or URL."""
    return f"{str(directory).rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory and default file system."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree, or 0 if the path does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def read_footer_row_count(spark: SparkSession, path: str) -> int:
    """Return the row count from a Parquet file's footer, or 0 if the footer cannot be read."""
    parquet, (_, hadoop_path) = (
        spark._jvm.org.apache.parquet.hadoop,
        get_filesystem_and_path(spark, path),
    )
    try:
        reader = parquet.ParquetFileReader.open(
            spark._jsc.hadoopConfiguration(), hadoop_path
        )
    except Py4JJavaError:
        return 0
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the names of directory entries that match a glob pattern."""
    return [
        entry.getPath().getName() for entry in _list_entries(spark, directory, pattern)
    ]


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has a `_SUCCESS` marker from a completed write."""
    return exists(spark, join_path(directory, "_SUCCESS"))


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create the `_SUCCESS` marker for a write that does not produce its own."""
    write_text(spark, join_path(directory, "_SUCCESS"), "")


def validate_table_folder(
    spark: SparkSession, directory: str, *extra_globs: str
) -> None:
    """Raise if the directory contains anything other than table files and entries matching `extra_globs`."""
    entry_count = len(_list_entries(spark, directory, "*"))
    allowed_globs = ",".join((TABLE_FILE_GLOBS, *extra_globs))
    if entry_count and entry_count != len(
        _list_entries(spark, directory, f"{{{allowed_globs}}}")
    ):
        raise ArrcastError(
            f"{directory} holds files that are not part of a table, so it is not replaced."
        )


def create_table_writer(
    df: DataFrame, directory: str, file_format: str = "parquet"
) -> DataFrameWriter:
    """Create a writer whose `save()` overwrites the table in a directory. Raise if it contains unrelated files."""
    spark = df.sparkSession
    validate_table_folder(spark, directory)
    writer = (
        df.write.format(file_format)
        .mode("overwrite")
        .option("path", qualify_path(spark, directory))
    )
    # Some clusters disable the `_SUCCESS` marker that `is_complete` relies on, or default to dynamic partition overwrite.
    return writer.option(SUCCESS_MARKER_KEY, "true").option(
        "partitionOverwriteMode", "static"
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
