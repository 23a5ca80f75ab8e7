"""flowsieve: prepare wide network-traffic feature tables and compare binary
classifiers on them, as Spark DataFrame and MLlib jobs.

Layout:

* ``sources``   reading and writing tables, CSV files and raw export lines
* ``functions`` column expressions: missing-value tests, hash buckets, metrics
* ``operators`` DataFrame-to-DataFrame building blocks and MLlib estimators
* ``plans``     whole jobs over the project tables, each a function of
                ``(spark, root)`` where ``root`` is the folder holding the tables
* ``streaming`` Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
