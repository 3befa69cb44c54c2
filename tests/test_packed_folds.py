"""Large folds train on a single packed copy of their rows. All test data is synthetic."""

import numpy as np
import pytest

from arrcast.models import linear
from arrcast.models.datasets import DEALS
from arrcast.operators import logistic

NUM_ROWS = 6000


@pytest.fixture
def deals(spark):
    """Return five months of deals, with nulls and a stage that is absent from the earliest fold."""
    return spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "add_months(DATE '2024-01-01', int(id % 5)) AS snapshot_month",
        "if(id % 3 = 0, NULL, 'smb') AS segment",
        "if(id % 5 >= 2 AND id % 4 = 0, 'legal', 'proposal') AS stage",
        "'new_biz' AS opportunity_type",
        "if(id % 17 = 0, NULL, 1000D + id) AS amount",
        "int(id % 7) AS deal_age_months",
        "int(id % 11 < 2 + id % 7) AS closed_won_flag",
    )


def test_packed_blocks_are_bounded_and_preserve_all_rows_including_duplicates(
    deals, monkeypatch
):
    monkeypatch.setattr(linear, "ROWS_PER_PACKING", 256)
    duplicated_df = deals.union(deals)
    blocks = linear.pack_examples(duplicated_df, [], DEALS.inputs).collect()
    assert max(len(block.examples) for block in blocks) <= 3 * 256
    unpacked = [
        (block.stage, *row)
        for block in blocks
        for row in np.reshape(block.examples, (-1, 3))
    ]
    expected = duplicated_df.selectExpr(
        "stage", "closed_won_flag", "coalesce(amount, 0)", "deal_age_months"
    ).collect()
    assert sorted(unpacked) == sorted(map(tuple, expected))
