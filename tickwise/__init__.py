"""tickwise: market-data pipelines and analytics as Spark jobs.

Functions from this package that run on executors (the few grouped pandas
steps) are shipped by value, so workers need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
