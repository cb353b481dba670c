"""Preparation of training text: filtering, deduplication, redaction, counting and packing.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder
of tables.  Python code runs inside Spark tasks on Arrow batches, a few documents
at a time; joins, groupings and orderings are Spark's.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
