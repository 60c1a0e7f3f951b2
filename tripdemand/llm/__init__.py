"""Text preprocessing for LLM training: filtering, deduplication, search, tokenization, packing and sharding.

The operators take and return DataFrames. Intermediate tables are written to ``spark.checkpoint.dir``,
so losing an executor only requires rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
