"""Operators that prepare a text corpus for training language models.

All operators handle edge cases the same way unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Operators that add columns preserve all input rows and columns, but overwrite any input column
  with the same name as an added one. Other operators ignore the columns that they do not read.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
