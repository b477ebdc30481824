"""snowline: Spark jobs over daily readings from networks of snow and weather stations.

The package turns raw station reports and scraped station lists into typed tables,
answers dashboard questions (distributions, date ranges, station lists, maps, county
panels), fills and decomposes station time series, and fits, scores and stores
seasonal ARIMA and additive trend-plus-seasonality models for every station in one
Spark job.

Layout:

* ``functions``  Column expressions (dates, labels, numbers, HTML text).
* ``operators``  DataFrame -> DataFrame building blocks (filters, joins, windows,
  aggregates, extraction, models).
* ``sources``    Reading and writing tables, stores and external databases.
* ``plans``      Named end-to-end queries that take ``(spark, root)``.
* ``streaming``  Structured Streaming versions of ingest and upsert.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Grouped pandas kernels and pandas UDFs run in Python workers, which may not have this
# package installed (or on their path). Serializing its functions by value ships the
# code with each task, so workers need only numpy, pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
