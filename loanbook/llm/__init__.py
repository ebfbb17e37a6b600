"""Operators that prepare text corpora for training language models.

The functions of this package travel to Python workers by value, so they run on
executors where the package is not installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
