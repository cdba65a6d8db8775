"""Text corpus preparation for language model training: scan, score, deduplicate, mix and pack.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a
``text`` column. Each operator reads only the columns it specifies, so extra columns
can have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
