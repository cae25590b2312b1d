"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- null ids compare equal to each other and sort last;
- rows with the same id and text get the same result, and rows that share only the id are separate documents;
- extra columns never affect a result, regardless of their names, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
