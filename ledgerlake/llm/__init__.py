"""Preparing text corpora for model training: filtering, deduplication, scans, extraction and mixing."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel whole, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
