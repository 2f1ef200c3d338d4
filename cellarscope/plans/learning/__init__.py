"""Curve fitting and machine learning models trained on historical fleet data."""
