"""Preparation of text, conversation and vector data for language-model training.

Functions that run in Python workers travel with their tasks, so executors
need the third-party libraries but not this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
