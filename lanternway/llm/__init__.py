"""Operators that prepare text, embeddings and chat logs for training language models.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
each job, so executors don't need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
