"""airgrain: air-quality and weather analytics on Spark.

The package turns stored API responses of an air-quality feed into a
date-partitioned Parquet lake, loads it in batch or as a restartable stream,
and builds a star schema and reporting mart with US and China AQI categories
and data-quality assertions. Every job is a DataFrame plan; nothing is
collected to the driver except scalar results such as row counts.

Layout:

- ``functions``: column expressions (timestamp parsing, surrogate keys, AQI
  bands, calendar parts).
- ``sources``: decoding stored responses (place hierarchy, city snapshots,
  paged measurements) and reading the lake and raw table.
- ``operators``: reshaping, filters, relational helpers, quality checks and
  reports.
- ``sinks``: writing the lake, tables and run snapshots.
- ``plans``: the models (staging, dimensions, fact, mart), the warehouse
  rebuild and the daily run.
- ``streaming``: incremental loads and streaming deduplication.
- ``jobs``: one function per named job taking ``(spark, tables_dir)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
