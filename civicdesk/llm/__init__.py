"""Operators that prepare a text corpus for language model training.

Nothing else in the library imports this subpackage. Its operators take a DataFrame with an integer
``doc_id`` column and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- A document is identified by its id and text. Rows that match on both are duplicates, while rows
  that share only the id are distinct documents. When selecting the smallest id, nulls sort last
  and ties are broken by a hash of the text.
- Other columns never affect the result. Output columns overwrite input columns of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle all submodules' task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
