"""Spark jobs for tabular machine learning pipelines.

Ingestion, cleaning, retraining checks, training, champion selection, scoring and monitoring are
each implemented as DataFrame operators. ``driftmill.plans`` composes them into restartable jobs.
"""

__version__ = "0.1.0"
