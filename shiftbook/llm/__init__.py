"""Corpus preprocessing for language model training. The rest of the library is independent of it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need NumPy, PyArrow and the codecs installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
