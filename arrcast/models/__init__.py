"""Renewal and deal classifiers: features, training, backtesting, evaluation and model selection."""
