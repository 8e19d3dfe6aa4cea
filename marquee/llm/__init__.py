"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

All operators handle edge cases consistently. Null text is treated as an empty string, and empty input produces
empty output. Other input columns pass through unchanged regardless of name, unless the operator adds a column
with the same name, which overwrites the original. Documents are identified by the combination of id and text,
so ids may be null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
