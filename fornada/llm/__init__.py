"""Prepare a text corpus for LLM training: filtering, deduplication, mixing and tokenization.

A corpus is a DataFrame with a bigint `doc_id` and a string `text`. Words are delimited by ASCII
whitespace. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
