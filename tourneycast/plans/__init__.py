"""Multi-step plans: feature panel, holdout validation, forecast."""
