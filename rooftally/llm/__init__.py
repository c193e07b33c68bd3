"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and sharding.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
