"""Text corpus preparation for language-model training: extraction, scoring, deduplication, encoding and sharding.

Every operator takes a DataFrame and returns the same rows with its output columns added. An output column overwrites
an input column of the same name, and all other columns pass through regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
