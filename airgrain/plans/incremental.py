"""Incremental daily maintenance of the fact and the geography.

A full rebuild re-reads, re-parses and re-hashes the whole raw history every
day. The fact is a projection of each raw row and the geography's means are
sums divided by counts, so both can be maintained from the new day alone:

- the fact table is stored by load day; a run replaces the day's partition
  with the fact rows of that day's raw rows;
- the geography keeps a small state per city (coordinate sums and counts),
  versioned by run day: the state as of ``D`` is the latest earlier state plus
  the sums of day ``D``'s rows, so rerunning ``D`` rebuilds the same version;
- the mart is rebuilt from the stored fact and the current geography, which
  reads only the fact's stored columns.

The results equal the full rebuild's, up to the last bits of the coordinate
means (sums of doubles added in another order).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from airgrain import schemas
from airgrain.functions.keys import geography_key
from airgrain.operators.quality import quality_report
from airgrain.plans import daily
from airgrain.plans.models import PLACE, air_quality_mart, build_models, fact_air_quality, stg_air_quality
from airgrain.plans.warehouse import DESCRIPTIONS
from airgrain.session import path_exists, prepare
from airgrain.sinks.lake import land_daily_partitions, scan_daily_partition
from airgrain.sinks.writers import materialize_table, materialize_view

GEO_STATE_SCHEMA = StructType(
    [
        StructField("city", StringType(), True),
        StructField("state", StringType(), True),
        StructField("country", StringType(), True),
        StructField("sum_longitude", DoubleType(), True),
        StructField("n_longitude", LongType(), True),
        StructField("sum_latitude", DoubleType(), True),
        StructField("n_latitude", LongType(), True),
        StructField("as_of", DateType(), True),
    ]
)
SUMS = ["sum_longitude", "n_longitude", "sum_latitude", "n_latitude"]


def _day(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def fact_rows_by_day(raw_rows: DataFrame) -> DataFrame:
    """The fact rows of ``raw_rows`` with their ``load_date`` (the storage partition)."""
    return fact_air_quality(stg_air_quality(raw_rows, keep=["load_date"]), keep=["load_date"])


def write_fact_days(raw_rows: DataFrame, fact_root: str) -> None:
    """Replace the fact partitions of the load days present in ``raw_rows``."""
    prepare(raw_rows.sparkSession)
    (
        fact_rows_by_day(raw_rows).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(fact_root)
    )


def read_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    """The stored fact (all load days) with the fact columns only."""
    empty = spark.createDataFrame([], schemas.RAW_SCHEMA)
    schema = fact_rows_by_day(empty).schema
    return spark.read.schema(schema).parquet(fact_root).drop("load_date")


def day_sums(raw_rows: DataFrame) -> DataFrame:
    """Coordinate sums and counts per city of rows with known state and country."""
    known = raw_rows.where(F.col("state").isNotNull() & F.col("country").isNotNull())
    return known.groupBy(*PLACE).agg(
        F.sum("geo_longitude").alias("sum_longitude"),
        F.count("geo_longitude").alias("n_longitude"),
        F.sum("geo_latitude").alias("sum_latitude"),
        F.count("geo_latitude").alias("n_latitude"),
    )


def read_geo_state(spark: SparkSession, state_root: str, as_of) -> DataFrame | None:
    """The latest geography state on or before ``as_of``, or None if there is none."""
    if not path_exists(spark, state_root):
        return None
    states = spark.read.schema(GEO_STATE_SCHEMA).parquet(state_root)
    latest = states.where(F.col("as_of") <= F.lit(_day(as_of).isoformat()).cast("date")).agg(F.max("as_of")).first()[0]
    if latest is None:
        return None
    return states.where(F.col("as_of") == F.lit(latest.isoformat()).cast("date"))


def update_geo_state(spark: SparkSession, state_root: str, raw_rows: DataFrame, as_of) -> DataFrame:
    """Write the state as of ``as_of``: the latest earlier state plus the sums of ``raw_rows``."""
    d = _day(as_of)
    previous = read_geo_state(spark, state_root, d - dt.timedelta(days=1))
    parts = day_sums(raw_rows)
    if previous is not None:
        parts = previous.select(*PLACE, *SUMS).unionByName(parts)
    merged = parts.groupBy(*PLACE).agg(*[F.sum(c).alias(c) for c in SUMS])
    merged = merged.select(*PLACE, *[F.col(c).cast(t) for c, t in zip(SUMS, ["double", "bigint", "double", "bigint"])],
                           F.lit(d.isoformat()).cast("date").alias("as_of"))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(state_root)
    )
    return read_geo_state(spark, state_root, d)


def geography_from_state(state: DataFrame) -> DataFrame:
    """The geography dimension from the per-city sums (NULL-city coordinates stay NULL)."""
    known_city = F.col("city").isNotNull()
    lon = F.when(known_city & (F.col("n_longitude") > 0), F.col("sum_longitude") / F.col("n_longitude"))
    lat = F.when(known_city & (F.col("n_latitude") > 0), F.col("sum_latitude") / F.col("n_latitude"))
    return state.select(geography_key().alias("geography_id"), *PLACE, lon.alias("longitude"), lat.alias("latitude"))


def backfill(spark: SparkSession, raw: DataFrame, fact_root: str, state_root: str) -> None:
    """Initialise the incremental state from the raw history: fact days and geography sums."""
    write_fact_days(raw, fact_root)
    last = raw.agg(F.max("load_date")).first()[0]
    if last is not None:
        update_geo_state(spark, state_root, raw, last)


def daily_run_incremental(spark: SparkSession, city_responses: DataFrame, day, lake_root: str, raw_root: str,
                          fact_root: str, state_root: str, warehouse_root: str, start: str = "2025-01-01",
                          prefix: str = "", history: DataFrame | None = None) -> dict:
    """Run ``day`` touching only that day's raw rows for the fact and the geography.

    Extracts and lands the day, puts it into the raw table's day partition,
    replaces the fact's day partition, advances the geography state, then
    publishes the geography, calendar and mart tables (the mart from the
    stored fact) and the fact as a view over its stored days, and runs the
    ten assertions. Returns ``counts`` and ``report`` like ``daily_run``.
    """
    prepare(spark)
    d = _day(day)
    land_daily_partitions(daily.day_snapshots(city_responses, d), lake_root)
    daily.append_day_to_raw(spark, lake_root, d, raw_root)
    day_rows = scan_daily_partition(spark, lake_root, d)
    write_fact_days(day_rows, fact_root)
    state = update_geo_state(spark, state_root, day_rows, d)
    raw = daily.read_raw_table(spark, raw_root, history)
    fact = read_fact(spark, fact_root)
    geo = geography_from_state(state)
    calendar = build_models(spark, raw, start=start, as_of=d.isoformat())["dim_time"]
    root = warehouse_root.rstrip("/")
    stored = {"fact_air_quality": fact}
    materialize_view(fact, prefix + "fact_air_quality")
    for name, model in (("dim_geography", geo), ("dim_time", calendar)):
        materialize_table(model, prefix + name, path=f"{root}/{name}", descriptions=DESCRIPTIONS)
        stored[name] = spark.table(prefix + name)
    mart = air_quality_mart(fact, stored["dim_geography"])
    materialize_table(mart, prefix + "air_quality_mart", path=f"{root}/air_quality_mart", descriptions=DESCRIPTIONS)
    stored["air_quality_mart"] = spark.table(prefix + "air_quality_mart")
    landed = scan_daily_partition(spark, lake_root, d)
    counted = {"landed": landed, "air_quality_raw": raw, "fact_air_quality": fact, "air_quality_mart": stored["air_quality_mart"]}
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows") for n, df in counted.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return {"counts": counts, "report": quality_report(stored), "tables": stored}
