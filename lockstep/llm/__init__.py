"""Corpus preparation for language model training: cleaning, deduplication, mixing and tokenization.

All operators process texts without truncation and return empty output for empty input. Output columns
overwrite existing columns of the same name, and unrelated columns never affect the result. Each function's
docstring describes how it handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
