"""quarry: warehouse loads, profiling, modelling and retrieval as Spark jobs.

Every public function takes and returns Spark DataFrames (or writes tables
through Spark), so the same code runs on a laptop and on a large cluster.

Subpackages:

* ``quarry.sources``   - typed readers and writers (CSV, JSON, Parquet, keyed files).
* ``quarry.functions`` - column expressions (surrogate keys, date parsing, codes).
* ``quarry.operators`` - DataFrame operators (cleaning, warehouse loads,
  aggregation, profiling, features, models, metrics, retrieval).
* ``quarry.plans``     - the jobs of the four workloads, bound to named tables.
* ``quarry.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
