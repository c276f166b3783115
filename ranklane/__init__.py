"""ranklane: recommendation analytics as Spark DataFrame jobs.

Every operator takes and returns DataFrames, with column names as arguments, so
Catalyst plans the whole job (pushdown, pruning, partial aggregation) and the
work runs distributed on the executors.

Subpackages:

* ``sources``   -- table loading and format conversion (Parquet, CSV, JSON, JDBC, REST, file listings).
* ``functions`` -- shared column expressions and DataFrame idioms (top-k, latest row, stats joins, UTC fields, hashes).
* ``operators`` -- cleaning, feature, time-series, neighbourhood, factor, neural, ensemble, evaluation,
  warehouse and event operators.
* ``plans``     -- runnable jobs and named queries that bind tables to operators.
* ``streaming`` -- Structured Streaming versions of the event and monitoring jobs.
"""

__version__ = "0.1.0"
