"""Hospital encounter pipelines: batch ingestion, upserts and early readmission prediction."""
