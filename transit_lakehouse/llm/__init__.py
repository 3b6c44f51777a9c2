"""Operators that prepare text collections for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are shipped by value, so executors need
# only the third-party packages that a function uses, not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
