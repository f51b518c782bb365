"""Measurements stored in order of time, with an index of rows by hour and file, so that a page reads only its own files.

Every load goes to a new folder. Once its rows are complete, its entry in the
index tells how many rows of each hour lie in which file. Only then do readers
see it; a load that is written again takes the place of its earlier rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airgrain.operators.relational import hours_of_page, order_by_time, page_within, reading_hour
from airgrain.schemas import MEASUREMENTS_SCHEMA
from airgrain.session import finished_writes, prepare

STORED_SCHEMA = StructType([*MEASUREMENTS_SCHEMA, StructField("hour", LongType())])
INDEX_SCHEMA = "load string, written_at timestamp, folder string, file string, hour bigint, n bigint"


def add_load(rows: DataFrame, path: str, load: str) -> None:
    """Store ``rows`` (the measurement columns) as load ``load`` of the store at ``path``.

    Each task writes a range of hours in order, so an hour lies in few files
    and in few parts of these. The row number in the range lets an hour that
    holds much of the load spread over several tasks.
    """
    spark = prepare(rows.sparkSession)
    folder = f"rows/{uuid.uuid4().hex}"
    numbered = rows.select("*", reading_hour("date_utc").alias("hour"), F.monotonically_increasing_id().alias("_row"))
    numbered.repartitionByRange("hour", "_row").sortWithinPartitions("hour").drop("_row").write.parquet(f"{path}/{folder}")
    stored = spark.read.schema("hour bigint").parquet(f"{path}/{folder}")
    counts = stored.groupBy(F.col("_metadata.file_name").alias("file"), "hour").agg(F.count(F.lit(1)).alias("n"))
    # A load without rows has an entry too, for it may take the place of one with rows.
    entry = counts.unionByName(spark.createDataFrame([(None, None, 0)], "file string, hour bigint, n bigint")).select(
        F.lit(load).alias("load"), F.current_timestamp().alias("written_at"), F.lit(folder).alias("folder"), "file", "hour", "n"
    )
    entry.coalesce(1).write.parquet(f"{path}/index/{uuid.uuid4().hex}")


def load_index(spark: SparkSession, path: str) -> DataFrame:
    """``file, hour, n`` of the loads in force: for each, the one that was written last."""
    entries = finished_writes(spark, f"{path}/index")
    index = spark.read.schema(INDEX_SCHEMA).parquet(*entries) if entries else spark.createDataFrame([], INDEX_SCHEMA)
    last = index.groupBy("load").agg(F.max_by("folder", F.struct("written_at", "folder")).alias("folder"))
    in_force = index.join(last, ["load", "folder"], "left_semi").where(F.col("n") > 0)
    return in_force.select(F.concat_ws("/", "folder", "file").alias("file"), "hour", "n")


def stored_page(spark: SparkSession, path: str, limit: int = 10000, page: int = 1) -> DataFrame:
    """One 1-based page of the stored measurements in the order of ``relational.order_by_time``.

    The index tells which hours hold the page and which files hold these. Each
    file holds at least a row of them, so a page never names more files than
    its hours have rows.
    """
    prepare(spark)
    index = load_index(spark, path)
    held = hours_of_page(index.groupBy("hour").agg(F.sum("n").alias("n")), limit, page).withColumnRenamed("hour", "held")
    parts = index.join(held, F.col("hour").eqNullSafe(F.col("held"))).groupBy("file").agg(
        F.min("before").alias("before"), F.min("hour").alias("low"), F.max("hour").alias("high"),
        F.max(F.col("hour").isNull()).alias("without_time"),
    ).collect()
    if not parts:
        return order_by_time(spark.createDataFrame([], MEASUREMENTS_SCHEMA))
    stored = spark.read.schema(STORED_SCHEMA).parquet(*[f"{path}/{p.file}" for p in parts])
    timed = [p for p in parts if p.low is not None]
    within = F.col("hour").between(min(p.low for p in timed), max(p.high for p in timed)) if timed else F.lit(False)
    if any(p.without_time for p in parts):
        within = within | F.col("hour").isNull()
    return page_within(stored.where(within).drop("hour"), min(p.before for p in parts), limit, page)
