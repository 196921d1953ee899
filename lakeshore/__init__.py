"""Spark-native data-engineering jobs.

Plain functions over DataFrames and Structured Streaming: relational reports, as-of and
validity-range joins, sequence analytics, change-log snapshots and upserts, warehouse
modelling, data-quality checks, file-layout jobs and restartable streams. Everything is
planned by Catalyst; Python runs only where a job is about user code.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys

from pyspark import cloudpickle

# User functions sent to Python workers (UDF bodies, per-partition maps, reducers) are
# shipped with their code instead of by import name, so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
