"""Corpus preparation for language-model training: filtering, deduplication, scoring, mixing and sharding.

Functions that run in tasks travel to the executors by value, so these need
not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
