"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. `queries` applies each operator to a data
directory, and ``python -m tallyhouse.llm`` runs those jobs from the command line.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
