"""parkgrid: paid-parking occupancy analytics on Apache Spark.

The library turns a paid-parking meter feed into the analyses a parking
operations team runs on it: cleaned, typed readings; activity per map-grid
cell over sliding event-time windows; hourly occupancy per local calendar
day; rankings, profiles and audits; search-index documents with stable ids;
and the same windowed results as Structured Streaming jobs with event-time
watermarks.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own column expressions, so Catalyst can prune columns, push filters
into the scan and generate code for the whole stage.  Functions compose with
``DataFrame.transform`` and work on batch and streaming DataFrames alike
unless their docstring says otherwise.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on executors travel with the job, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
