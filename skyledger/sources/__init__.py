"""Observation sources: stored tables, landed files, the observation service and synthetic data."""
