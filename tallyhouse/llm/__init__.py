"""LLM training data preparation: filtering, deduplication, scoring, mixing and formatting.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` and `text` and returns
all input rows with additional columns. All operators handle edge cases the same way:

- Null text is treated as an empty string, and long texts are never truncated.
- Null IDs sort last.
- Rows with the same ID and text count as one document and all receive the same result. Rows that
  share only the ID are distinct documents, ordered deterministically based on their text.
- Other columns pass through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
