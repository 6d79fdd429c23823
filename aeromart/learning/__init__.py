"""Spark ML models trained on warehouse data and evaluated on holdout dates."""
