"""Prepare text corpora for training language models.

Each operator is a function from DataFrames to a DataFrame; ``jobs`` applies them to a folder of
tables. These rules apply to all operators, whose docstrings cover any further edge cases:

- Rows are keyed by id. Rows with a null id are dropped, and duplicate ids count once.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- Operators read only the columns they document, so other columns can have any name.
- An empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
