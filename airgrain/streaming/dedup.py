"""Dropping readings that the overlapping fetch window brings in again.

Each extract fetches the last seven days, so a reading arrives again on later
days. Of the copies of a reading the earliest-ingested one is kept. The target
is stored by reading day, and a copy has the day of its reading. A micro-batch
is therefore combined with the stored rows of the days it touches, the earliest
copies are chosen anew, and those days are replaced. The result doesn't depend on the
order of files or the size of batches.

The combined days are first stored under the batch's number in a journal. If a
run stops while days are being replaced, the next one replays the batch from
there, so a day whose old files are gone already is written again in full. A
batch that had been finished changes nothing when it is replayed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airgrain import schemas
from airgrain.operators.reports import FIRST_ARRIVALS_SQL, first_arrivals
from airgrain.session import delete_created_path, finished_writes, path_exists, prepare

STORED_BY = "reading_day"  # the target's partition column
READING_KEY = ["location_id", "parameter", "date_utc"]


def earliest_copies(df: DataFrame, keys=READING_KEY) -> DataFrame:
    """One row per key: the earliest-ingested copy, ties to the most complete copy."""
    return first_arrivals(df, keys)


def _target_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(STORED_BY, StringType(), True)])


def _combine_days(batch: DataFrame, target: str, keys, schema: StructType, time_col: str) -> DataFrame:
    """The earliest copies among a batch's rows and the stored ones of the days that it touches."""
    spark = batch.sparkSession
    # Days as text: a date that passes through Python could shift with the driver's time zone.
    day = F.coalesce(F.to_date(time_col).cast("string"), F.lit("none"))
    rows = batch.withColumn(STORED_BY, day)
    if path_exists(spark, target):
        days = [r[0] for r in rows.select(STORED_BY).distinct().collect()]
        stored = spark.read.schema(_target_schema(schema)).parquet(target).where(F.col(STORED_BY).isin(days))
        rows = rows.unionByName(stored)
    return earliest_copies(rows.drop(STORED_BY), keys).withColumn(STORED_BY, day)


def _replace_days(days: DataFrame, target: str) -> None:
    """Put whole days into ``target`` in place of those that it has."""
    writer = days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(STORED_BY).parquet(target)


def _batch_writer(spark: SparkSession, target: str, journal: str, keys, schema: StructType, time_col: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        entry = f"{journal}/batch-{batch_id}"
        finished, own = finished_writes(spark, entry), None
        if not finished:
            own = f"{entry}/{uuid.uuid4().hex}"
            _combine_days(batch, target, keys, schema, time_col).write.parquet(own)
        _replace_days(spark.read.schema(_target_schema(schema)).parquet(own or finished[0]), target)
        if own:  # an entry that an earlier run left stays, as only that run could know it to be its own
            delete_created_path(spark, own, created_by_this_run=True)

    return write_batch


def late_data_reload(spark: SparkSession, source_root: str, target: str, checkpoint: str,
                     keys=READING_KEY, schema: StructType = schemas.MEASUREMENTS_SCHEMA,
                     time_col: str = "date_utc", max_files_per_trigger: int | None = None) -> None:
    """Stream measurement files from ``source_root`` and keep the first arrival of each reading.

    Runs every available file, then stops. Restarting from ``checkpoint``
    resumes after the last committed batch; the journal of combined days lies
    below it. ``max_files_per_trigger`` bounds each micro-batch.
    """
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_root).select(*schema.fieldNames())
    write_batch = _batch_writer(spark, target, f"{checkpoint.rstrip('/')}/combined-days", keys, schema, time_col)
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_deduplicated(spark: SparkSession, target: str, schema: StructType = schemas.MEASUREMENTS_SCHEMA) -> DataFrame:
    """The deduplicated readings written so far, without the partition columns."""
    return spark.read.schema(_target_schema(schema)).parquet(target).select(*schema.fieldNames())


def drop_refetched(df: DataFrame, keys=READING_KEY) -> DataFrame:
    """Batch form: the earliest-ingested copy of each reading key."""
    return earliest_copies(df, keys)


# Reference SQL (DuckDB): the earliest-ingested copy of each reading.
LATE_DATA_RELOAD_SQL = FIRST_ARRIVALS_SQL
