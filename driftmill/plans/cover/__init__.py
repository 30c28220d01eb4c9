"""Ingestion, deduplication, conversion and cover type classification of forest cells."""
