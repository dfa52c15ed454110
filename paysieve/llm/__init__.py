"""Text corpus preprocessing for LLM training: filtering, deduplication, mixing and packing.

All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be duplicated or null. Operators that add columns preserve every input row.
- An output column overwrites an input column of the same name. All other columns pass through
  unchanged, regardless of their names.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
