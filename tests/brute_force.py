"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from arrcast.models.datasets import FeatureColumns


def fit_predict_logistic(
    train_df: pd.DataFrame, score_df: pd.DataFrame, features: FeatureColumns
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with dense IRLS and return probabilities for `score_df`."""
    y = train_df[features.label].to_numpy(float)
    if y.min() == y.max():
        return np.full(len(score_df), y[0])

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        columns = [np.ones(len(df))]
        for name in features.numeric:
            train_col = train_df[name].astype(float).fillna(0)
            columns.append(
                (df[name].astype(float).fillna(0) - train_col.mean())
                / (train_col.std(ddof=0) if train_col.nunique() > 1 else 1)
            )
        for name in features.categorical:
            levels = sorted(set(train_df[name].fillna("__null__")))[
                int(features.has_baseline) :
            ]
            columns += [df[name].fillna("__null__") == level for level in levels]
        return np.column_stack(columns).astype(float)

    x = build_design_matrix(train_df)
    ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(80):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) + ridge @ weights
        weights -= (
            np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, gradient) / 2
        )
    assert np.abs(gradient).max() < 1e-8
    return 1 / (1 + np.exp(-build_design_matrix(score_df) @ weights))


def isotonic(scores: pd.Series, labels: pd.Series) -> pd.Series:
    """Return the isotonic regression fit at each distinct score, using the max-min formula over interval means."""
    label_stats = labels.groupby(scores).agg(["sum", "count"])
    sums, counts = (
        np.concatenate([[0], label_stats[column].cumsum()])
        for column in ("sum", "count")
    )
    fitted = [
        (
            (sums[None, i + 1 :] - sums[: i + 1, None])
            / (counts[None, i + 1 :] - counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(label_stats))
    ]
    return pd.Series(fitted, index=label_stats.index)


def compute_roc_auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else 0.5


def compute_pr_auc(scores, labels) -> float:
    """Compute trapezoidal PR AUC, starting at precision 1 and using every distinct score as a threshold."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    if not labels.any():
        return np.nan
    selected_labels = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    return np.trapezoid(
        [1, *(y.mean() for y in selected_labels)],
        [0, *(y.sum() / labels.sum() for y in selected_labels)],
    )


def compute_log_loss(scores, labels) -> float:
    return -np.log(
        np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores)).clip(
            1e-7, 1 - 1e-7
        )
    ).mean()
