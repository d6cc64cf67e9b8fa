"""Operators that turn crawled text into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Each operator reads only its documented
columns, so additional columns can have any name. Operators that return documents pass those columns
through, overwriting any whose name collides with an output column.

Most operators scan their input more than once, and retried tasks reread their partition. Pass a
materialized table so that the rows and their order are deterministic.
"""

import sys

from pyspark import cloudpickle

# Serialize task code with the job, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
