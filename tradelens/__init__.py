"""Trade transaction analytics on Spark.

Reads semicolon-delimited trade feed lines (from text files, archives or a
landed-lines table) and computes counts, means, extremes, rankings and
data-quality reports as Spark DataFrames, batch or streaming.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (archive decoding, name folding,
# streaming state) is shipped with its source, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
