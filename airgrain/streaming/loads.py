"""Incremental loads: the lake read as a stream of files.

Each run is a streaming query with ``trigger(availableNow=True)``: it
processes every file not yet recorded in its checkpoint and stops. A new file
tells that its load day has changed. The day's folder is then read whole and
replaces that day in the target, which is stored by load day. So a day that is
landed again is loaded once, a batch that is replayed after a failure writes
the same rows, and a run with no new files changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrain import schemas
from airgrain.plans.models import fact_air_quality, stg_air_quality
from airgrain.session import prepare
from airgrain.sinks.lake import read_lake

STORED_BY = "loaded_day"  # the target's partition column


def lake_stream(spark: SparkSession, lake_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The snapshot lake as a stream of new files, with the declared schema."""
    prepare(spark)
    reader = spark.readStream.schema(schemas.LAKE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(lake_root)


def replace_changed_days(stream: DataFrame, lake_root: str, target: str, checkpoint: str,
                         rows: Callable[[DataFrame], DataFrame]) -> int:
    """Replace in ``target`` each load day that ``stream`` has new files of, then stop.

    ``rows`` turns a day's lake rows into the target's and keeps ``load_date``,
    if only at the end. Returns the number of input rows processed by this run.
    """
    spark = stream.sparkSession
    folder = F.concat_ws("-", "year", "month", "day")

    def replace(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select(folder).distinct().collect()]
        if days:
            changed = rows(read_lake(spark, lake_root).where(folder.isin(days)))
            (
                changed.withColumn(STORED_BY, F.col("load_date").cast("string"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(STORED_BY)
                .parquet(target)
            )

    writer = stream.writeStream.foreachBatch(replace).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def incremental_load(spark: SparkSession, lake_root: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> int:
    """Load newly landed lake files into the raw table at ``target``; returns rows loaded.

    ``max_files_per_trigger`` bounds each micro-batch; a run still processes
    everything available, in as many batches as needed.
    """
    stream = lake_stream(spark, lake_root, max_files_per_trigger)
    return replace_changed_days(stream, lake_root, target, checkpoint, lambda lake: lake.select(*schemas.RAW_COLUMNS))


def streaming_fact(spark: SparkSession, lake_root: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> int:
    """Put the fact rows of newly landed load days into the fact table at ``target``.

    The fact is a stateless projection of each raw row, so the streamed fact
    equals the batch fact over the same rows.
    """
    stream = lake_stream(spark, lake_root, max_files_per_trigger)
    day = ["load_date"]
    facts = lambda lake: fact_air_quality(stg_air_quality(lake, keep=day), keep=day)
    return replace_changed_days(stream, lake_root, target, checkpoint, facts)


def read_target(spark: SparkSession, target: str, schema) -> DataFrame:
    """Read the columns of ``schema`` from a loaded target."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def land_measurements(df: DataFrame, root: str) -> str:
    """Write measurements to a stream source folder, one ``ingestion_date=`` folder per UTC day."""
    out = df.withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingestion_date").parquet(root)
    return root
