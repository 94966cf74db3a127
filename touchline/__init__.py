"""touchline: sports performance and event-operations analytics on Spark.

Modules:

- ``sources``   declared schemas, readers, write-once table publishing, CSV and JSON I/O
- ``functions`` scalar column expressions (rounding, ratios, labels, text parsing)
- ``operators`` reusable DataFrame operators (ranking, aggregation, statistics, audits, models)
- ``plans``     the analyses themselves, one function per query, each taking
                ``(spark, tables_dir)`` and returning a DataFrame
- ``streaming`` Structured Streaming jobs for continuously arriving rows
"""

__version__ = "0.1.0"
