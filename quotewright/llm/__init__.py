"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Its task functions are pickled by value, so
executors need NumPy, PyArrow, xxhash and tokenizers installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
