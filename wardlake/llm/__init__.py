"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this subpackage. Its README describes each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need NumPy, Arrow and xxhash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
