"""Operators that turn a raw web corpus into training data for language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
- Text is processed in full regardless of length, and null text is treated as an empty string.
- Operators that add columns preserve all rows and other columns, and overwrite any column with the same name.
- Hashes are used in place of random numbers, so reruns and task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
