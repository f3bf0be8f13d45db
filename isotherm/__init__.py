"""isotherm: Spark-native analytics for dated climate measurements.

The library reads monthly temperature panels (per country, state and city),
a global baseline series and raw delivered CSV files, and expresses every
analysis as Spark DataFrame plans: per-month panel means aligned with the
baseline, deviation search, climatologies, trends, data-quality reports,
ingestion with quarantine, upserts and Structured Streaming jobs.

Subpackages:

* ``sources``   - table readers with explicit schemas, text/CSV/JDBC readers, sinks
* ``functions`` - Column-level building blocks (parsing, labels, coordinates)
* ``operators`` - reusable DataFrame operators (means, alignment, latest version, ...)
* ``plans``     - end-to-end jobs, each a function ``(spark, data_dir) -> DataFrame``
* ``streaming`` - Structured Streaming jobs over a landing folder
"""

__version__ = "0.1.0"
