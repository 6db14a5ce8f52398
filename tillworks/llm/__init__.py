"""Prepare text and embeddings as training data for language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value with
each job, so executors need NumPy, pandas and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
