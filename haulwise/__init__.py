"""haulwise: incremental export of freight tracking data as Spark jobs.

The library turns recently changed GPS pings and stop events into
time-zone-aware JSON documents with stable natural keys, delivers them at
least once to a partner endpoint, and keeps a delivery ledger and a sync
cursor as append-only Parquet tables.  Every step is a DataFrame function;
only delivery and state writes have side effects.

Sub-packages:

* ``sources``   - table readers with fixed schemas, ledger and cursor stores
* ``functions`` - column expressions (time labels, zones, keys, codes)
* ``operators`` - extraction, documents, ledger and cursor logic, delivery
* ``plans``     - end-to-end jobs: sync ticks, cleanup, previews, exploration
* ``streaming`` - the sync tick driven by Structured Streaming micro-batches
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions this package runs on executors (the zone table builder, the
# delivery sender) are shipped by value, so executors need only PySpark,
# pandas and pyarrow, not an installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
