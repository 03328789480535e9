"""Operators that turn a text corpus into training data for language models. See this package's README.md for a list."""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each job, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
