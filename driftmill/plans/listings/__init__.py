"""House listing pipelines: ingestion, cleaning, drift-triggered retraining and price prediction."""
