"""Registry of fitted classifiers saved in the warehouse, for scoring in a later session without the training data."""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from arrcast.errors import NoModelError
from arrcast.models.datasets import MODEL_NAMES, Dataset, FeatureColumns
from arrcast.models.linear import LinearModel
from arrcast.sources import files
from arrcast.sources.warehouse import Warehouse

MODEL_CLASSES = {"logistic": LinearModel}
DETAILS_FILE = "_MODEL_DETAILS"


def list_saved_models(warehouse: Warehouse, dataset: Dataset) -> list[str]:
    """Return the names of the dataset's saved models."""
    return [name for name in MODEL_NAMES if warehouse.has(_table(dataset, name))]


def get_model_versions(warehouse: Warehouse, dataset: Dataset) -> list[int]:
    """Return the version (number of saves) of each of the dataset's models."""
    return [warehouse.edition(_table(dataset, name)) for name in MODEL_NAMES]


def require_models(
    warehouse: Warehouse, dataset: Dataset, names: Sequence[str]
) -> None:
    """Raise `NoModelError` listing any of the requested models that have not been saved for the dataset."""
    if missing := " or ".join(
        name for name in names if not warehouse.has(_table(dataset, name))
    ):
        raise NoModelError(
            f"No {missing} model for {dataset.name} has been saved in {warehouse.root}; train it first."
        )


def _table(dataset: Dataset, name: str) -> str:
    return f"models/{dataset.name}/{name}"
