"""Operators that turn a web crawl into training data for a language model.

All operators follow these conventions, and each module documents its own edge cases:

* Input column names are passed as arguments. Other columns pass through unchanged, whatever their
  names, except that an output column replaces an input column of the same name.
* An empty input produces an empty result with the usual schema.
* Intermediate results are written to shared storage, so losing an executor loses only its running
  tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
