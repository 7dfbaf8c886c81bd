"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame with an id and a text column, ignores all
other columns, and reads whole tables and whole texts.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the jobs, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
