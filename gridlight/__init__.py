"""gridlight: night-light / population overlay analytics on Spark.

The library turns tiled overlay polygons and zonal-statistics CSV tiles into
per-fragment light-to-population documents, plus the reports and aggregates
a data team needs around that job.  Every step is a DataFrame transformation
so that Catalyst plans it and Spark distributes it.

Subpackages:

* ``sources``   - reading inputs: file listings, CSV tiles, overlay records.
* ``functions`` - Column expressions: centroid, coercion, IEEE ratios.
* ``operators`` - table operators: joins, column drops, stamping, Gini.
* ``plans``     - whole jobs, each a function of (spark, tables_dir).
* ``sinks``     - document writers that replace a target atomically.
* ``streaming`` - incremental ingest and the incremental light-population job.
"""

__version__ = "0.1.0"
