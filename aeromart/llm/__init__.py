"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; some also need ``lang`` or ``source``.
They select only the columns they need, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
