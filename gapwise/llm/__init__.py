"""Text corpus preprocessing for language model training.

Each operator has its own module, and :mod:`gapwise.llm.queries` applies them to a directory of
tables. Nothing else in the library depends on this package.

Unless its docstring says otherwise, an operator returns one row per input row, including
duplicate rows and rows with null ids. Added columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
