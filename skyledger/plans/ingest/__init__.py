"""Ingestion pipeline: plan requests, validate and land responses, and monitor the feed."""
