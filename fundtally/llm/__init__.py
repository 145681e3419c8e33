"""Text corpus preparation for language model training: counting, scanning, filtering, deduplication and mixing.

Operators take and return DataFrames. ``fundtally.llm.queries`` applies each of them to the tables in a data directory.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
