"""teleflow: batch and streaming analytics over phone traffic logs, built on Spark.

The library turns raw tab-separated traffic logs and typed traffic events into
per-phone totals, rankings, prefix buckets and a family of traffic reports.
Every operator is a plain function over DataFrames so that Catalyst sees the
whole plan; paths are always arguments.

Subpackages:

* ``functions``  - column expressions (field parsing, normalisation, routing rules)
* ``sources``    - readers and writers (tables, landing folders, text sinks, versioned tables)
* ``operators``  - reusable DataFrame operators (parse, aggregate, rank, route, ...)
* ``plans``      - named reports and jobs; each takes ``(spark, tables_dir)`` or paths
* ``streaming``  - Structured Streaming versions of the running reports
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's functions to Python workers by value, so user functions
# and operators built on it run on executors where the package is not installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
