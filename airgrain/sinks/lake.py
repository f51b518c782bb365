"""The snapshot lake: Parquet folders ``year=yyyy/month=MM/day=dd`` by load day.

Rows go to the folder of their load date (not their reading date). Writes use
dynamic partition overwrite, so a write replaces exactly the day folders it
touches and a rerun of the same days gives the same lake. Partition values
are zero-padded text and are read back as text through the declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airgrain import schemas
from airgrain.functions.calendar import partition_date_parts
from airgrain.session import prepare

def with_partition_columns(df: DataFrame, date_col: str = "load_date") -> DataFrame:
    """Add the zero-padded ``year``, ``month`` and ``day`` text of ``date_col``."""
    year, month, day = partition_date_parts(date_col)[:3]
    return df.select("*", year, month, day)


def land_daily_partitions(df: DataFrame, root: str, observation: Observation | None = None) -> str:
    """Write snapshot rows to the lake under ``root`` by load day.

    Replaces only the day folders present in ``df``; other days are left
    alone. Returns ``root``. Pass an ``Observation`` to have the write itself
    count the rows it wrote.

    The write is map-side: each task writes its own rows into the day folders
    they belong to, so there is no shuffle, and a day holding a large share
    of the rows is written by every task that holds part of it rather than by
    one task. A daily load holds one day, so it writes one file per task.
    """
    spark = df.sparkSession
    prepare(spark)
    out = with_partition_columns(df.select(*schemas.RAW_COLUMNS))
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*schemas.PARTITION_COLUMNS)
        .parquet(root)
    )
    return root


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The whole lake with the 20 snapshot columns and text ``year``/``month``/``day``."""
    prepare(spark)
    return spark.read.schema(schemas.LAKE_SCHEMA).parquet(root)


def day_filter(day) -> F.Column:
    """Partition predicate selecting one load day's folder."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (
        (F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}") & (F.col("day") == f"{d.day:02d}")
    )


def scan_daily_partition(spark: SparkSession, root: str, day) -> DataFrame:
    """Rows of one load day, read from that day's folder only.

    The predicate is on the partition columns, so the file index prunes every
    other folder before any file is opened (``PartitionFilters`` in the plan).
    The partition columns are dropped from the result.
    """
    return read_lake(spark, root).where(day_filter(day)).select(*schemas.RAW_COLUMNS)


def load_daily_append(spark: SparkSession, root: str, day, target: str) -> int:
    """Append one lake day to the raw table at ``target`` (Parquet, no key).

    Loading a day twice appends its rows twice. Returns the number of rows the
    append wrote, counted by the write itself.
    """
    obs = Observation(f"load_{dt.date.fromisoformat(day) if isinstance(day, str) else day}".replace("-", "_"))
    rows = scan_daily_partition(spark, root, day).observe(obs, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("append").parquet(target)
    return int(obs.get["rows"])


# Reference SQL (DuckDB) over the air_quality_raw view for the lake jobs.
_RAW_COLUMNS_SQL = ", ".join(schemas.RAW_COLUMNS)
LAND_DAILY_PARTITIONS_SQL = f"""
SELECT {_RAW_COLUMNS_SQL}, strftime(load_date, '%Y') AS year, strftime(load_date, '%m') AS month,
  strftime(load_date, '%d') AS day
FROM air_quality_raw
"""
SCAN_DAILY_PARTITION_SQL = f"SELECT {_RAW_COLUMNS_SQL} FROM air_quality_raw WHERE load_date = DATE '2025-02-10'"
LOAD_DAILY_APPEND_SQL = f"""
SELECT {_RAW_COLUMNS_SQL} FROM air_quality_raw WHERE load_date IN (DATE '2025-02-10', DATE '2025-02-11')
"""
INCREMENTAL_LOAD_SQL = f"SELECT {_RAW_COLUMNS_SQL} FROM air_quality_raw"
