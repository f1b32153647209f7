"""Feature vectors, MLlib classifiers, cross-validation, tuning and model diagnostics."""
