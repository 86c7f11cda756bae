"""Prepare a text corpus for language-model training: filter, deduplicate, mix, pack and shard.

The operators take and return DataFrames. See `documents` for their shared edge-case handling.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
