"""One day end to end: extract, land, append to raw, rebuild, report.

Every write of the run is idempotent for its day: the lake day folder and the
raw table's ``load_date`` partition are replaced with dynamic partition
overwrite, and load and row ids are derived from the day and the response,
so rerunning a day (also after a stop at any point) leaves the same tables
and the day's rows are in raw once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrain import schemas
from airgrain.plans.warehouse import build_warehouse
from airgrain.session import prepare
from airgrain.sinks.lake import land_daily_partitions, scan_daily_partition
from airgrain.sources.snapshots import extract_city_snapshots


def load_stamp(day: dt.date) -> str:
    """Load id of a day's run: epoch seconds of the day's start, with a fraction."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return f"{start.timestamp():.6f}"


def as_raw_rows(rows: DataFrame) -> DataFrame:
    """Raw-shaped rows of extracted snapshots, loaded on the UTC day they were fetched.

    The load id is the epoch seconds of that day's start and the row id a hash
    of the load id and the response id, so reloading a day gives the same ids.
    """
    load_date = F.to_date("fetched_at")
    load_id = F.format_string("%.6f", F.unix_timestamp(load_date.cast("timestamp")).cast("double"))
    return rows.select(
        *schemas.SNAPSHOT_COLUMNS,
        load_id.alias("load_id"),
        load_date.alias("load_date"),
        F.md5(F.concat_ws("-", load_id, F.col("response_id").cast("string"))).alias("row_id"),
    )


def day_snapshots(city_responses: DataFrame, day: dt.date) -> DataFrame:
    """Raw-shaped snapshot rows of the city responses fetched on ``day`` (UTC)."""
    fetched = city_responses.where(F.to_date("fetched_at") == F.lit(day.isoformat()).cast("date"))
    return as_raw_rows(extract_city_snapshots(fetched)["rows"])


def append_day_to_raw(spark: SparkSession, lake_root: str, day: dt.date, raw_root: str) -> None:
    """Put the lake's ``day`` into the raw table's ``load_date`` partition (replacing it)."""
    rows = scan_daily_partition(spark, lake_root, day)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(raw_root)


def read_raw_table(spark: SparkSession, raw_root: str, history: DataFrame | None = None) -> DataFrame:
    """The raw table stored by load day, in table column order.

    With ``history`` the table is that frame plus the load days stored under
    ``raw_root`` (days present in both are taken from ``raw_root``), so a run
    can append to an existing table without copying it.
    """
    from airgrain.session import path_exists

    appended = None
    if path_exists(spark, raw_root):
        appended = spark.read.schema(schemas.RAW_SCHEMA).parquet(raw_root).select(*schemas.RAW_COLUMNS)
    if history is None:
        if appended is None:
            raise ValueError(f"no raw table at {raw_root}")
        return appended
    base = history.select(*schemas.RAW_COLUMNS)
    if appended is None:
        return base
    days = appended.select("load_date").distinct()
    return base.join(days, "load_date", "left_anti").select(*schemas.RAW_COLUMNS).unionByName(appended)


def daily_run(spark: SparkSession, city_responses: DataFrame, day, lake_root: str, raw_root: str,
              warehouse_root: str, start: str = "2025-01-01", prefix: str = "",
              history: DataFrame | None = None) -> dict:
    """Run ``day``: extract its snapshots, land them, append to raw, rebuild and check.

    ``raw_root`` holds the raw table partitioned by load day; the day is put
    into its ``load_date`` partition. With ``history``, the raw table is that
    frame plus the days under ``raw_root``. Returns ``counts`` (table, rows)
    for landed, air_quality_raw, fact_air_quality and air_quality_mart, and
    ``report`` (the ten assertions).
    """
    prepare(spark)
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    land_daily_partitions(day_snapshots(city_responses, d), lake_root)
    append_day_to_raw(spark, lake_root, d, raw_root)
    raw = read_raw_table(spark, raw_root, history)
    built = build_warehouse(spark, raw, warehouse_root, start=start, as_of=d.isoformat(), prefix=prefix)
    landed = scan_daily_partition(spark, lake_root, d)
    counted = {
        "landed": landed,
        "air_quality_raw": raw,
        "fact_air_quality": built["tables"]["fact_air_quality"],
        "air_quality_mart": built["tables"]["air_quality_mart"],
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in counted.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return {"counts": counts, "report": built["report"]}
