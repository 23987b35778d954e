"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Operators take and return DataFrames, and share these conventions:

- Documents have ``doc_id`` and ``text`` columns. Null text is treated as an empty string, and text
  is never truncated.
- Operators that add columns pass all other columns through, regardless of name. An input column is
  overwritten only if it has the same name as an output column.
- Duplicate rows are preserved, null is a valid key, and empty input produces empty output.
- Results do not depend on the order or partitioning of the input.
- Reused intermediate results are materialized in the session's shared directory to tolerate
  executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
