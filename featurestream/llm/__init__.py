"""Operators that prepare text and vectors for training language models.

Each module holds one operator on plain DataFrames and, at its end, the job
that applies it to a folder of tables. Functions that run inside tasks are
shipped to the Python workers by value, so workers need numpy and pyarrow but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
