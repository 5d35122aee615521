"""tidewater: event-stream analytics on Spark DataFrames.

Every job is a function from DataFrames to a DataFrame, so the same code runs
on bounded Parquet tables and on Structured Streaming input. Sub-packages:

- ``sources``: declared table schemas, topic-record decoding and sinks.
- ``functions``: small column-expression helpers (time, text, formatting).
- ``operators``: reusable relational building blocks (windows, sessions,
  as-of and interval joins, range frames, ranking, changelogs, vectors).
- ``plans``: the business pipelines (fraud, orders, sales, customers,
  services, inventory, clickstream, IoT, stream applications, chat, retrieval).
- ``streaming``: long-running forms of the pipelines with checkpoints and
  idempotent sinks.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few pandas steps (vector scoring, model calls) run in Python workers.
# Pickling this package's functions by value means executors need numpy,
# pandas and pyarrow, but not this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
