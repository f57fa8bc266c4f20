"""Data quality checks for invalid and duplicate readings, sensor faults, gaps and delays."""
