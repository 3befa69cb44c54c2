"""Applying a settings change gives the same result as a full rebuild, and tables stay readable throughout."""

from collections import defaultdict
from dataclasses import dataclass, field
from functools import partial

import pytest

from arrcast import graph
from arrcast.jobs import build
from arrcast.jobs.partial_build import SPINE_TABLE, DEPENDENTS, MODELS_INPUT
from arrcast.models.datasets import DATASETS
from arrcast.operators import percentiles, running, skew
from arrcast.sources.deliveries import Sources
from arrcast.sources.warehouse import create_empty_df
from tests.small_business import SOURCE_ROWS, SETTINGS
from tests.support import DuckDBReference, values, write_sources

# One insert, one update and one delete, all for the same company.
CHANGED_SETTINGS = SETTINGS | {
    "stage_probability_config": [
        *SETTINGS["stage_probability_config"],
        {"segment": "smb", "stage": "discovery"},
    ],
    "health_weights_config": [
        SETTINGS["health_weights_config"][0] | {"weight_usage": 0.1},
        *SETTINGS["health_weights_config"][1:],
    ],
    "slippage_config": SETTINGS["slippage_config"][1:],
}


@pytest.fixture
def in_use(spark, warehouse, tmp_path) -> DuckDBReference:
    folder = write_sources(tmp_path / "original", **SOURCE_ROWS, **SETTINGS)
    build.build_warehouse(Sources(spark, folder), warehouse)
    return DuckDBReference(folder)


@dataclass(frozen=True)
class SourcesSpy(Sources):
    opened: set[str] = field(default_factory=set)

    def __getitem__(self, table: str):
        self.opened.add(table)
        return (
            create_empty_df(self.spark, "month date")
            if table == SPINE_TABLE
            else super().__getitem__(table)
        )


class MartsSpy(graph.MartsOver):
    predictions = property(
        lambda self: self.sources.opened.add(MODELS_INPUT), lambda self, value: None
    )


def test_declared_dependents_match_actual_lineage(spark, tmp_path, monkeypatch):
    for module in (skew, percentiles, running):
        monkeypatch.setattr(module, "has_hot_key", lambda df, keys: False)
    monkeypatch.setattr(running, "materialize", lambda df: df)
    folder = write_sources(tmp_path)
    actual_dependents = defaultdict(set)
    actual_dependents[MODELS_INPUT] = {
        dataset.feature_table for dataset in DATASETS.values()
    }
    for name in build.PUBLISHED_TABLES:
        sources = SourcesSpy(spark, folder)
        MartsSpy(
            {SPINE_TABLE: partial(sources.__getitem__, SPINE_TABLE)}, sources, None
        ).read(name)
        for table in sources.opened:
            actual_dependents[table].add(name)
    assert {
        table: set(names) for table, names in DEPENDENTS.items()
    } == actual_dependents
    assert set().union(*actual_dependents.values()) == set(build.PUBLISHED_TABLES)
