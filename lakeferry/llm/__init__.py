"""Operators that prepare text corpora for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` and processes texts without truncation. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and a task's memory use scales only with its longest text.
- A null ``doc_id`` is a valid id and sorts first.
- Every input row produces a result, including duplicate rows. Rows with the same id but different
  text are separate documents.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of their names. Functions that return documents pass
  them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
