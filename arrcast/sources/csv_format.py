"""Lossless CSV I/O: RFC 4180 with a header, where an unquoted empty field is null and "" is an empty string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arrcast.sources import files

DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = DIALECT | {
    # Quoted values may contain line breaks, so files are not splittable and each is read by a single task.
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    # Spark reads any string equal to `nullValue` as null, so use a sentinel instead of the default "".
    "nullValue": "\0null\0",
    # If unset, this defaults to the NUL character, which would then be stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
}

# For files known to have no quoted line breaks. Lets Spark split large files across tasks.
SINGLE_LINE_OPTIONS = READ_OPTIONS | {"multiLine": "false"}

WRITE_OPTIONS = DIALECT | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV files whose header must match the schema. A malformed value fails the job that parses it."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV, overwriting the target directory."""
    files.create_table_writer(df, path, "csv").save(**WRITE_OPTIONS)
