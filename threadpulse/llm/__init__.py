"""Prepare text for language model training: filtering, deduplication, formatting and packing.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors need only its dependencies, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
