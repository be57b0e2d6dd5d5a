"""Operators that prepare text and embedding corpora for model training.

Each module holds one operator with a general interface and a report that
applies it to a folder of tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
