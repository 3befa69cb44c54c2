"""Load job settings from a TOML file."""

import tomllib

from pyspark.sql import SparkSession

from arrcast.errors import InvalidInputError
from arrcast.sources import files


def read_settings[T](
    spark: SparkSession, path: str | None, settings_class: type[T]
) -> T:
    """Parse a TOML file into the dataclass `settings_class`, using defaults for unset fields or when `path` is None."""
    if path is None:
        return settings_class()
    if not files.exists(spark, path):
        raise InvalidInputError(f"The settings file {path} is missing.")
    try:
        return settings_class(**tomllib.loads(files.read_text(spark, path)))
    except (tomllib.TOMLDecodeError, TypeError, AttributeError) as error:
        raise InvalidInputError(
            f"{path} does not hold valid settings: {error}"
        ) from error
