"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Each table is written to a new, randomly named folder. Only those folders are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from arrcast.errors import ArrcastError
from arrcast.sources import files

# Writers and readers buffer a whole row group in memory, which matters when rows contain entire documents.
ROW_GROUP_BYTES = 32 * 2**20


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ArrcastError(
        "Set spark.checkpoint.dir to a folder that every executor can read and write."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    folder = files.join_path(_get_checkpoint_dir(spark), f"arrcast-{uuid.uuid4().hex}")
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    path = files.join_path(folder, "rows")
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss. It also gives the planner an accurate size, so a
    small result is broadcast without first shuffling the other side, and a large one is never broadcast.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit so that streaming jobs do not accumulate scratch tables."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _stored(rows, folder)
    finally:
        _delete_folder(rows.sparkSession, folder)


class RollingMaterializer:
    """Materialize successive results in a loop, deleting each table once the next one is written.

    The previous table must not be read again after that.
    """

    def __init__(self):
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        materialized_df = _stored(rows, self._folder)
        if previous_folder:
            _delete_folder(rows.sparkSession, previous_folder)
        return materialized_df


class NamedMaterializer:
    """Materialize tables with multiple consumers, tracking them by name so they can be deleted after their last use."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, str] = {}

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        self._folders[name] = create_scratch_folder(self._spark)
        return _stored(rows, self._folders[name])

    def keep_only(self, names: set[str]) -> set[str]:
        """Delete every table not in `names` and return the names of the deleted tables."""
        unused_names = self._folders.keys() - names
        for name in unused_names:
            _delete_folder(self._spark, self._folders.pop(name))
        return unused_names
