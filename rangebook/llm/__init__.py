"""Operators that prepare text corpora for training language models.

Every document operator takes a DataFrame with ``doc_id`` and ``text`` and returns one row per input
row, with all input columns plus the operator's output columns. All follow the same contract:

- Null text is treated as an empty string. Text is never truncated.
- Nulls in any column (including ``doc_id``) and duplicate rows or ids never cause dropped rows.
- Output columns overwrite input columns of the same name. No other column names are reserved.
- Empty input produces empty output.

See ``README.md`` in this directory for a description of the methods.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
