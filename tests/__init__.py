"""Library tests. TEST_DATA_DIR points to the directory that contains the sample datasets."""
