"""Operators that prepare a text corpus for training a language model.

All operators take DataFrames with an integer `doc_id` and a `text` column, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Columns that an operator doesn't use are ignored or passed through, regardless of their names.
- Scores and license matches are computed per row. Operators that compare documents drop rows with a null id
  and deduplicate by id, keeping the row with the maximum text.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
