"""Operators that prepare a text corpus for language-model training. The rest of the library does not depend on them.

Operators that add columns preserve all input rows, including duplicates, and all other columns. An added column
overwrites any input column with the same name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
