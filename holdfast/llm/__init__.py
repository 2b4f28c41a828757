"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in Holdfast imports this package. Its task code is pickled by value and shipped with
each job, so executors need the third-party libraries but do not need Holdfast installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
