"""Text corpus preparation for language model training: filtering, deduplication and mixing.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`.
See `duecast.llm.documents` for how they handle nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
