"""Uplift models: feature encoding, training, hyperparameter search, scoring and persistence."""
