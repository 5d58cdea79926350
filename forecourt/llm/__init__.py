"""Prepares text corpora for training language models: filtering, deduplication, scrubbing and packing.

Each operator has its own module and takes DataFrames; ``jobs`` applies them to a directory of tables.
Documents are rows with ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
