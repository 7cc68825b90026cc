"""Operators that prepare text corpora for language-model training.

Functions of this package that run inside Spark tasks travel to the executors
whole, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
