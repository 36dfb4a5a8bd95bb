"""Operators that turn crawled pages and raw documents into training data for language models.

All operators follow four conventions. Null text is treated as an empty string. Rows with a null
ID are dropped because they cannot be referenced. Only the documented columns are read, so extra
columns may have any name. Invalid UTF-8 is preserved by byte-level operators and decoded as
replacement characters by character-level operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
