"""Saved classifiers reproduce their training-time scores, and tree models stop early."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from arrcast.errors import NoModelError
from arrcast.graph import Facts
from arrcast.jobs import modelling
from arrcast.models.datasets import DEALS
from tests.support import values
from tests.test_models import make_synthetic_deals, store_deals


def win_rate_by_stage(deals):
    return np.where(deals["stage"] == "proposal", 0.8, 0.2)


def test_missing_model_is_reported_and_predictions_are_not_overwritten(warehouse):
    store_deals(warehouse, make_synthetic_deals(2, 10, lambda deals: 1.0))
    modelling.train_models(warehouse, DEALS, ["boosted"])
    with pytest.raises(NoModelError, match="No logistic model for deals"):
        modelling.score_with_saved_models(warehouse, DEALS)
    assert values(warehouse.read("predictions"), "p_ml") == [1.0] * 20
    assert (
        values(modelling.score_with_saved_models(warehouse, DEALS, ["boosted"]), "p_ml")
        == [1.0] * 20
    )
