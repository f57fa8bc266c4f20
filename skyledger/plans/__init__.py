"""Batch jobs, one package per subject area.

In each package, the modules define DataFrame transformations, `queries.py` runs them on a data
directory, and each `<query>.sql` is the equivalent DuckDB reference query used by the tests.
"""
