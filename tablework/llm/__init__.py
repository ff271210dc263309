"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text`, and follows these conventions:

- Null text is treated as empty. Texts are never truncated.
- A null `doc_id` is a valid id and sorts last.
- Other columns are ignored. Operators that add columns overwrite existing ones with the same name,
  and filters return the input columns unchanged.
- An empty input produces an empty result with the usual schema.

Task code is pickled by value, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
