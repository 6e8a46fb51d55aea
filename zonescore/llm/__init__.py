"""Operators that turn a raw text corpus into training data, and their queries.

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with each task, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
