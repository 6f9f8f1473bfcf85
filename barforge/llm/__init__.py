"""Training-corpus jobs over document tables: filters, deduplication, mixing and packing.

The functions that run on executors are shipped with the job, so executors
need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
