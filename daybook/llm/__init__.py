"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, invalid UTF-8 bytes are read as U+FFFD, and text is never truncated;
- each row is a separate document, even if its `doc_id` is null or duplicated;
- extra columns are passed through or ignored, and an output column replaces an input column of the same name;
- an empty input produces an empty result.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
