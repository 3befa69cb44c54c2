"""L2-regularised logistic regression: one model per group, all groups fitted in the same passes.

Each model minimises its total log loss plus half its squared weights; the intercept is not penalised.
Each group is first fitted in a single task on a bounded sample. For a small group the sample is the
whole group, so that fit is final. For a large group it is a warm start for full-batch Newton's
method: Spark aggregates the derivatives and one task per model solves for the next step.
Groups that share most of their rows can aggregate the derivatives from a single packed copy of the rows.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from arrcast.errors import ArrcastError
from arrcast.functions import formulas, named
from arrcast.functions.numbers import FLOAT_TOLERANCE
from arrcast.operators.reshape import union_by_name
from arrcast.sources.scratch import materialize

# Pickle the numeric helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WARM_START_ROWS = 20_000
MAX_ITERATIONS = 100

# Newton's method converges quadratically: after a step this small the error is about its square.
STEP_TOLERANCE = 1e-5

# Where the loss is nearly flat, a full Newton step overshoots badly, and each backtrack costs a pass over all rows.
MAX_STEP_SIZE = 4.0


@dataclass(frozen=True)
class Design:
    """The encoded feature columns that define the design matrix.

    Coefficient 0 is the intercept, followed by one coefficient per numeric column in `numbers`. Each
    column in `indicators` holds the coefficient index of the row's one-hot encoded category, or null.
    """

    numbers: Sequence[str]
    indicators: Sequence[str]

    def log_odds(self) -> str:
        """Return the SQL expression for the linear predictor, for rows joined with their model's `coefficients`."""
        numeric_terms = [
            f"coefficients[{index}] * {column}"
            for index, column in enumerate(self.numbers, 1)
        ]
        categorical_terms = [
            f"coalesce(get(coefficients, {indicator}), 0D)"
            for indicator in self.indicators
        ]
        return " + ".join(["coefficients[0]", *numeric_terms, *categorical_terms])

    def probability(self) -> str:
        """Return the SQL expression for the predicted probability of label 1."""
        return f"1 / (1 + exp(-({self.log_odds()})))"


class _FitState(NamedTuple):
    """Optimiser state: the coefficients to evaluate next, and the best coefficients so far with their objective."""

    coefficients: np.ndarray
    best: np.ndarray
    objective: float
    converged: bool


_FIT_STATE_SCHEMA = "coefficients array<double>, best array<double>, objective double, converged boolean"


def fit_logistic(
    rows: DataFrame,
    keys: Sequence[str],
    design: Design,
    packed: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Fit one model per group and return its `coefficients`.

    `rows` must have the design's columns, a binary `label`, and the group's `n_rows` and
    `n_coefficients`. Every group must contain both classes. `rows` is read twice.

    `packed` is called if any group is large, and returns the same rows packed into blocks. Each block
    has its rows' keys and indicators, a flat `examples` array of each row's label and raw numeric
    features, and the `centres` and `scales` used to standardise those features.
    """
    keys = list(keys)
    schema = f"{rows.select(*keys).schema.toDDL()}, {_FIT_STATE_SCHEMA}"
    rows = rows.select(
        *keys, *design.numbers, *design.indicators, "label", "n_rows", "n_coefficients"
    )
    sample = rows.where(
        f"n_rows <= {WARM_START_ROWS} OR rand(0) * n_rows < {WARM_START_ROWS}"
    )
    states = materialize(
        sample.groupBy(*keys).applyInPandas(partial(_warm_start, keys, design), schema)
    )
    converged_dfs = []
    for iteration in range(MAX_ITERATIONS):
        converged_dfs.append(states.where("converged").select(*keys, "coefficients"))
        pending = states.where("NOT converged")
        if pending.isEmpty():
            return union_by_name(converged_dfs)
        if iteration == 0:
            # Every iteration rereads these rows, so encode them only once.
            pending_rows = rows.join(pending, keys, "semi").drop(
                "n_rows", "n_coefficients"
            )
            rows = packed() if packed else materialize(pending_rows)
        sums = (_packed_derivative_sums if packed else _derivative_sums)(
            rows.join(pending, keys), keys, design
        )
        next_states = (
            sums.join(pending, keys)
            .groupBy(*keys)
            .applyInPandas(partial(_full_batch_step, keys, design), schema)
        )
        states = materialize(next_states)
    raise ArrcastError(
        f"Logistic regression did not converge in {MAX_ITERATIONS} steps; look for extreme inputs."
    )


def _derivative_sums(rows: DataFrame, keys: list[str], design: Design) -> DataFrame:
    """Sum the loss, gradient and Hessian terms per combination of categories, within which indicators are constant."""
    terms = ["1D", *design.numbers]
    pairs = combinations_with_replacement(enumerate(terms), 2)
    return (
        rows.withColumns(formulas(margin=design.log_odds()))
        .withColumns(formulas(p="1 / (1 + exp(-margin))"))
        .groupBy(*keys, *design.indicators)
        .agg(
            *named(
                loss="sum(greatest(margin, 0D) + log1p(exp(-abs(margin))) - label * margin)"
            ),
            *named(
                **{
                    f"slope_{i}": f"sum((p - label) * {term})"
                    for i, term in enumerate(terms)
                }
            ),
            *named(
                **{
                    f"curve_{i}_{j}": f"sum(p * (1 - p) * {a} * {b})"
                    for (i, a), (j, b) in pairs
                }
            ),
        )
    )


def _packed_derivative_sums(
    blocks: DataFrame, keys: list[str], design: Design
) -> DataFrame:
    """Compute the same aggregates as `_derivative_sums` from packed blocks."""
    terms = range(1 + len(design.numbers))
    pairs = combinations_with_replacement(terms, 2)
    sum_cols = [
        "loss",
        *(f"slope_{i}" for i in terms),
        *(f"curve_{i}_{j}" for i, j in pairs),
    ]
    group_cols = [*keys, *design.indicators]
    schema = ", ".join(
        [
            blocks.select(*group_cols).schema.toDDL(),
            *(f"{name} double" for name in sum_cols),
        ]
    )
    # Indicators are constant within a block, so their coefficients are added to its intercept.
    weights = f"concat(array({Design([], design.indicators).log_odds()}), slice(coefficients, 2, {len(terms) - 1}))"
    return (
        blocks.select(
            *group_cols, "examples", "centres", "scales", *named(weights=weights)
        )
        .mapInArrow(partial(_sum_block_derivatives, group_cols, sum_cols), schema)
        .groupBy(*group_cols)
        .agg(*named(**{name: f"sum({name})" for name in sum_cols}))
    )


def _sum_block_derivatives(group, names, batches):
    """Yield Arrow batches with one row per block, containing its `group` columns and derivative sums."""
    for batch in batches:
        sums = np.empty((len(names), batch.num_rows))
        for i, block in enumerate(
            zip(*batch.select(["examples", "centres", "scales", "weights"]).columns)
        ):
            sums[:, i] = _block_derivatives(
                *(scalar.values.to_numpy() for scalar in block)
            )
        yield pa.record_batch([*batch.select(group).columns, *sums], [*group, *names])


def _block_derivatives(examples, centres, scales, weights):
    """Return one block's loss, gradient and the upper triangle of its Hessian as a flat array."""
    x = examples.reshape(-1, len(weights)).T.copy()
    y = x[0].copy()
    x[0], x[1:] = 1, (x[1:] - centres[:, None]) / scales[:, None]
    x[np.abs(x) < FLOAT_TOLERANCE] = 0
    # Use einsum: with so few columns, a multithreaded matrix product would only contend with other tasks.
    margin = np.einsum("i,in->n", weights, x)
    softplus = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
    p = np.exp(margin - softplus)
    hessian = np.einsum("in,jn->ij", x * (p * (1 - p)), x)
    upper_triangle = [row[i:] for i, row in enumerate(hessian)]
    return np.concatenate(
        [
            [(softplus - y * margin).sum()],
            np.einsum("in,n->i", x, p - y),
            *upper_triangle,
        ]
    )


def _warm_start(keys, design, rows):
    """Fit one group on its sampled rows; the fit is final only if the sample is the whole group.

    Rows are weighted by the inverse sampling fraction. Otherwise the fit would be over-regularised,
    and correcting that takes more passes the larger the group is.
    """
    sample_weight = rows["n_rows"].iloc[0] / len(rows)
    n_coefficients = int(rows["n_coefficients"].iloc[0])
    x = _init_design_matrix(rows, design, n_coefficients)
    x[:, 1 : 1 + len(design.numbers)] = rows[list(design.numbers)].to_numpy(float)
    y = rows["label"].to_numpy(float)
    state = _FitState(np.zeros(n_coefficients), np.zeros(n_coefficients), np.inf, False)
    for _ in range(MAX_ITERATIONS if y.min() < y.max() else 0):
        margin = x @ state.coefficients
        softplus = np.logaddexp(0, margin)
        p = np.exp(margin - softplus)
        derivatives = (
            (softplus - y * margin).sum(),
            x.T @ (p - y),
            (x.T * (p * (1 - p))) @ x,
        )
        state = _newton_step(state, *(sample_weight * sums for sums in derivatives))
        if state.converged:
            break
    is_full_group = len(rows) == rows["n_rows"].iloc[0]
    return _fit_state_to_row(
        rows,
        keys,
        state._replace(objective=np.inf, converged=state.converged and is_full_group),
    )


def _full_batch_step(keys, design, sums):
    """Take one Newton step for a group from its `_derivative_sums`."""
    state = _FitState(*(sums[field].iloc[0] for field in _FitState._fields))
    indicator_matrix = _init_design_matrix(sums, design, len(state.coefficients))
    gradient = indicator_matrix.T @ sums["slope_0"].to_numpy()
    hessian = (indicator_matrix.T * sums["curve_0_0"].to_numpy()) @ indicator_matrix
    numeric_indices = range(1, 1 + len(design.numbers))
    for i in numeric_indices:
        gradient[i] = sums[f"slope_{i}"].sum()
        hessian[i, :] = hessian[:, i] = (
            indicator_matrix.T @ sums[f"curve_0_{i}"].to_numpy()
        )
    for i, j in combinations_with_replacement(numeric_indices, 2):
        hessian[i, j] = hessian[j, i] = sums[f"curve_{i}_{j}"].sum()
    return _fit_state_to_row(
        sums,
        keys,
        _clip_step(_newton_step(state, sums["loss"].sum(), gradient, hessian)),
    )


def _clip_step(state: _FitState) -> _FitState:
    """Scale the step down to at most `MAX_STEP_SIZE` or half the largest absolute coefficient, whichever is greater."""
    step = state.coefficients - state.best
    step_ratio = np.abs(step).max() / max(MAX_STEP_SIZE, np.abs(state.best).max() / 2)
    return (
        state._replace(coefficients=state.best + step / step_ratio)
        if step_ratio > 1
        else state
    )


def _newton_step(
    state: _FitState, loss: float, gradient: np.ndarray, hessian: np.ndarray
) -> _FitState:
    """Add the L2 penalty and take a Newton step, or backtrack halfway if the objective increased."""
    penalty_mask = np.arange(len(gradient)) > 0
    weights = state.coefficients * penalty_mask
    objective = loss + weights @ weights / 2
    if objective > state.objective * (1 + 1e-10):
        return state._replace(coefficients=(state.coefficients + state.best) / 2)
    step = np.linalg.solve(hessian + np.diag(penalty_mask), gradient + weights)
    return _FitState(
        state.coefficients - step,
        state.coefficients,
        objective,
        np.abs(step).max() < STEP_TOLERANCE,
    )


def _init_design_matrix(
    rows: pd.DataFrame, design: Design, n_coefficients: int
) -> np.ndarray:
    """Build a design matrix with only the intercept and indicator columns populated."""
    matrix = np.zeros((len(rows), n_coefficients))
    matrix[:, 0] = 1
    for indicator in design.indicators:
        matrix[np.arange(len(rows)), rows[indicator].fillna(0).to_numpy(int)] = 1
    return matrix


def _fit_state_to_row(
    group: pd.DataFrame, keys: list[str], state: _FitState
) -> pd.DataFrame:
    return pd.DataFrame([{key: group[key].iloc[0] for key in keys} | state._asdict()])
