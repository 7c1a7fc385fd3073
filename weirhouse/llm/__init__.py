"""Text preprocessing for LLM training: filtering, deduplication, privacy, counting, packing and sharding.

Operators take a DataFrame of documents and the names of their input columns. Operators that add columns overwrite
existing columns of the same name and preserve all others, whatever their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value into task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
