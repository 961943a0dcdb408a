"""derrick: oil-field operations analytics on Apache Spark.

The package turns the raw operational tables of an oil company (well register,
daily production, well telemetry, production targets, pump sensors, pump
failures and truck deliveries) into a date-partitioned Parquet lake, quality
reports, analytical marts and model outputs. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
optimizer can push filters, prune columns and plan the shuffles.

Layout:

* ``derrick.functions``  column expressions (rounding, exact means, ratios, binning)
* ``derrick.sources``    declared schemas, table readers, lake and mart writers
* ``derrick.operators``  reusable operators (quality checks, cleaning, order
  statistics, joins in time, statistics, machine learning)
* ``derrick.plans``      the jobs: one function per published dataset or report
* ``derrick.streaming``  incremental and streaming maintenance of the marts
"""

__version__ = "0.1.0"
