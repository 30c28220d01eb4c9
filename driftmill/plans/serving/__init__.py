"""Prediction request handling and the serving log."""
