"""Operators that prepare a text corpus for training language models.

*Documents* are DataFrames with ``doc_id`` and ``text`` columns. Reporting operators return the id
plus their own output columns and ignore all other input columns. Operators that filter, transform
or repeat documents return exactly the input columns, regardless of their names. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize these modules with the tasks so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
