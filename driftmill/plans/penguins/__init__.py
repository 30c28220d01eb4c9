"""Penguin pipelines: table refresh, classifier comparison and species prediction."""
