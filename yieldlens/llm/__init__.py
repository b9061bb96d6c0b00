"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; `jobs` applies them to the
tables of a data folder.  Result columns replace input columns of the same
name, and every other input column is left alone.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their job, so the executors
# don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
