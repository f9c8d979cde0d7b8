"""Operators that prepare text corpora for language model training.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. All operators treat null text as empty
and allow extra columns with any names. Intermediate tables are written to ``spark.checkpoint.dir``,
and all randomness is seeded, so executor loss does not affect results.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
