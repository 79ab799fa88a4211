"""Operators that prepare text corpora for language-model training.

Their task functions travel to the executors by value, so executors need the
libraries these use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
