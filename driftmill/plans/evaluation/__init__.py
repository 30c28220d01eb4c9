"""Evaluate stored holdout predictions across multiple runs."""
