"""Landed datasets, catalog tables and run snapshots.

Every writer is a plain DataFrameWriter call; the functions fix the mode and
format so the semantics (replace, append, per-run side-by-side) are explicit.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


FORMATS = ("json", "parquet")

# JSON text of times, to the microsecond.
JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_replace(df: DataFrame, target: str, format: str = "json") -> str:
    """Replace the dataset at ``target`` with ``df``; only the last write remains.

    The default format is gzip-compressed JSON lines; ``format="parquet"``
    writes Parquet. Returns ``target``.
    """
    if format not in FORMATS:
        raise ValueError(f"unknown format {format!r}; expected one of {FORMATS}")
    writer = df.write.mode("overwrite")
    if format == "json":
        writer.options(compression="gzip", **JSON_TIMES).json(target)
    else:
        writer.parquet(target)
    return target


def read_landed(spark: SparkSession, target: str, schema: StructType, format: str = "json") -> DataFrame:
    """Read a landed dataset back with its declared schema."""
    reader = spark.read.schema(schema)
    if format == "json":
        return reader.options(**JSON_TIMES).json(target)
    return reader.parquet(target)


def write_append(df: DataFrame, target: str, format: str = "parquet") -> str:
    """Append ``df`` to the dataset at ``target`` with no key: repeats stay."""
    if format not in FORMATS:
        raise ValueError(f"unknown format {format!r}; expected one of {FORMATS}")
    writer = df.write.mode("append")
    if format == "json":
        writer.options(compression="gzip", **JSON_TIMES).json(target)
    else:
        writer.parquet(target)
    return target


def write_destination(df: DataFrame, kind: str, target: str, table_path: str | None = None) -> str:
    """Send rows to a catalog table (``kind`` "table") or a lake path ("lake").

    ``kind`` ignores case. An unknown kind raises ``ValueError`` before
    anything is written. For a table, ``target`` is the table name and
    ``table_path`` an optional storage location.
    """
    k = (kind or "").strip().lower()
    if k not in ("table", "lake"):
        raise ValueError(f"unknown destination kind {kind!r}; expected 'table' or 'lake'")
    if k == "table":
        writer = df.write.mode("append").format("parquet")
        if table_path:
            writer = writer.option("path", table_path)
        writer.saveAsTable(target)
    else:
        df.write.mode("append").parquet(target)
    return target


def write_run_snapshot(df: DataFrame, root: str, run_id: str) -> str:
    """Write ``df`` as run ``run_id`` beside earlier runs under ``root``.

    Runs are ``run_id=`` folders written with dynamic partition overwrite: a
    run replaces only itself, and each run stays readable on its own.
    """
    out = df.withColumn("run_id", F.lit(run_id))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(root)
    return root


def read_run_snapshot(spark: SparkSession, root: str, schema: StructType, run_id: str) -> DataFrame:
    """One run's rows, selected by a partition filter on ``run_id``."""
    with_run = StructType(list(schema.fields) + [StructField("run_id", StringType(), True)])
    return spark.read.schema(with_run).parquet(root).where(F.col("run_id") == run_id)


def with_descriptions(df: DataFrame, descriptions: dict[str, str]) -> DataFrame:
    """Attach column descriptions as ``comment`` metadata (kept by the catalog)."""
    return df.select(
        *[
            F.col(f"`{c}`").alias(c, metadata={"comment": descriptions[c]}) if c in descriptions else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def write_declared_table(df: DataFrame, name: str, schema: StructType, path: str | None = None,
                         descriptions: dict[str, str] | None = None, mode: str = "overwrite") -> str:
    """Store ``df`` as catalog table ``name`` with declared types and column descriptions.

    A column of the declared schema missing from ``df`` raises ``ValueError``
    before anything is written; ``df.to(schema)`` then reorders and casts to
    the declared types and drops extra columns. ``path`` places the table's
    files (an external table).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for table {name}: {missing}")
    typed = df.to(schema)
    if descriptions:
        typed = with_descriptions(typed, descriptions)
    writer = typed.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def materialize_view(df: DataFrame, name: str) -> str:
    """Publish ``df`` as a temporary view evaluated on each read."""
    df.createOrReplaceTempView(name)
    return name


def materialize_table(df: DataFrame, name: str, path: str | None = None,
                      descriptions: dict[str, str] | None = None, buckets: int = 0, key: str | None = None) -> str:
    """Rebuild catalog table ``name`` in full from ``df``.

    With ``path``, each rebuild is written to a new folder below it. Once that
    is complete, the table's location is switched, so readers see the old rows
    or the new ones, and a rebuild that fails leaves the table as it was. Old
    folders stay for queries that still read them; their expiry belongs to the
    store's lifecycle rules. A table whose columns have changed is replaced.

    With ``buckets``, rows are stored by the hash of ``key``, a file for each
    bucket. Tables with as many buckets of the same key join without moving a
    row. A very frequent key makes its bucket as large, so this is for joins
    whose smaller side is too large to be broadcast.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    out = with_descriptions(df, descriptions) if descriptions else df
    writer = (out.repartition(buckets, key) if buckets else out).write.format("parquet")
    if buckets:
        writer = writer.bucketBy(buckets, key).sortBy(key)
    if not path:
        writer.mode("overwrite").saveAsTable(name)
        return name
    location, new = f"{path.rstrip('/')}/{version}", f"{name}_{version}"
    writer.option("path", location).saveAsTable(new)
    if not spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
        return name
    if _layout(spark, name) == _layout(spark, new):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_location(spark, new)}'")
        spark.catalog.refreshTable(name)
    else:
        writer.mode("overwrite").option("path", f"{location}-replaced").saveAsTable(name)
    spark.sql(f"DROP TABLE {new}")  # its files are the table's now
    return name


def _described(spark: SparkSession, name: str) -> list[tuple]:
    return [tuple(r) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()]


def _location(spark: SparkSession, name: str) -> str:
    return next(value for field, value, _ in _described(spark, name) if field == "Location")


def _layout(spark: SparkSession, name: str) -> list[tuple]:
    """Columns with types and descriptions, and what tells how rows are stored."""
    rows = _described(spark, name)
    end = next(i for i, row in enumerate(rows) if row[0].startswith("#"))
    return rows[:end] + [row for row in rows[end:] if row[0] in ("Type", "Provider", "Num Buckets", "Bucket Columns", "Sort Columns")]


def apply_retention(df: DataFrame, as_of, days: int = 30, load_date_col: str = "load_date") -> dict[str, DataFrame]:
    """Split rows into kept and expired by the age of their load day.

    A row is kept while ``as_of - load_date < days``. Returns ``kept`` rows and
    ``expired`` (one row per expired load day with its row count).
    """
    as_of_col = F.lit(as_of).cast("date") if isinstance(as_of, (str, dt.date)) else as_of
    age = F.datediff(as_of_col, F.col(load_date_col))
    kept = df.where(age < days)
    expired = df.where(~(age < days) | age.isNull()).groupBy(load_date_col).agg(F.count(F.lit(1)).alias("rows"))
    return {"kept": kept, "expired": expired}


def counted_write(df: DataFrame, write, name: str) -> int:
    """Run ``write(observed_df)`` and return the row count observed by that write."""
    obs = Observation(name)
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])



# Reference SQL (DuckDB) for the writer jobs with their production parameters.
WRITE_REPLACE_SQL = "SELECT * FROM air_quality_raw WHERE load_date = DATE '2025-01-16'"
WRITE_APPEND_SQL = """
SELECT * FROM air_quality_raw WHERE load_date = DATE '2025-01-15'
UNION ALL SELECT * FROM air_quality_raw WHERE load_date = DATE '2025-01-16'
UNION ALL SELECT * FROM air_quality_raw WHERE load_date = DATE '2025-01-16'
"""
WRITE_DESTINATION_SQL = "SELECT * FROM measurements WHERE country = 'XN'"
WRITE_RUN_SNAPSHOT_SQL = "SELECT *, 'r1' AS run_id FROM air_quality_raw WHERE load_date <= DATE '2025-01-31'"
APPLY_RETENTION_SQL = "SELECT * FROM air_quality_raw WHERE date_diff('day', load_date, DATE '2025-03-31') < 30"
LOAD_COUNTS_SQL = """
SELECT 'air_quality_raw' AS "table", count(*) AS rows FROM air_quality_raw
UNION ALL SELECT 'measurements', count(*) FROM measurements
"""
