"""Operators for preparing LLM training data: filtering, deduplication, mixing and tokenization.

Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- An id identifies one text, so rows with the same id are assumed to be duplicates.
- Output columns overwrite input columns of the same name. No other column names are reserved.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
