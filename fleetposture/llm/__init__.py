"""Text preprocessing for LLM training: extraction, filtering, deduplication, decontamination and mixing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the array helpers by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
