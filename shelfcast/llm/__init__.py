"""Operators that prepare a text corpus for training a language model.

All operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as empty. Rows with a null `doc_id` can't be referenced and are excluded.
- Texts are never truncated, regardless of length.
- Other columns are ignored or passed through, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Intermediate results are written to the session's shared folder, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
