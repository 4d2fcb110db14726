"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only the columns it
specifies, so extra columns never cause name collisions. Empty input produces empty output.
Intermediate results are written to the directory set by ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
