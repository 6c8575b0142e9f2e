"""Fitted models: feed bias, GARCH, regimes, forecasts and anomaly scores."""
