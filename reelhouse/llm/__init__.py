"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that annotate documents
preserve all other columns, overwriting one only if it has the same name as an output column. An empty corpus
produces an empty result. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
