"""Operators that prepare a text corpus for training language models.

Each operator reads only its documented columns and returns a fixed output schema, so extra input
columns never cause name collisions. Functions that filter or rewrite documents pass extra columns
through unchanged. An empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
