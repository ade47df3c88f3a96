"""LLM training data preparation: extraction, filtering, deduplication, mixing, tokenization and sharding.

Operators take a DataFrame of documents, with an integer ``doc_id`` and a string ``text``, and append
their results as new columns. Other columns pass through unchanged, unless they share a name with an
output column, in which case they are overwritten. Empty input produces empty output.
A *word* is a sequence of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
