"""Text corpus preparation for LLM training: filtering, scanning, deduplication, search, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
