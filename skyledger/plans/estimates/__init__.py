"""Approximate queries with known error bounds, based on mergeable sketches and samples."""
