"""Structured Streaming jobs.

Each job builder takes a stream and a folder and returns a `Job`, which can run until stopped or
until all available input is processed. `queries.py` replays a data folder's history through each.
"""
