"""Geospatial analyses: neighbouring stations, map grids and regional weather events."""
