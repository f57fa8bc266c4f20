"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text`. Both may contain duplicates and nulls,
and other columns may have any name. Nothing else in skyledger depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
