"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and return it with result columns
added. Unless documented otherwise, they all handle edge cases as follows:

- Null text is treated as empty. Texts are never truncated.
- A null ``doc_id`` stays null in the output, and sorts last wherever ordering matters.
- Each input row produces one output row. Rows with the same id and text get the same result.
- Other columns pass through without being read. A result column overwrites an input column of the same name.
- Empty input produces empty output with the same columns.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
