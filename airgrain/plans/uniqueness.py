"""The uniqueness check of the fact, kept up day by day.

Counting every measurement id anew each day reads the whole history. Here each
load day has a Bloom filter of its ids, stored in blocks of 32,768 bits. A new
day's ids are looked up in the filters, and only the days that may hold some of
them are read, for these ids alone. The ids held by more than one row are stored
for each run day, so a day that is run again starts from the day before it.

A filter takes about 40 bits for an id, where the id itself takes 256. It lets
through one foreign id in about a million. These cost a look at a day that
needn't have been read, and never change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrain.operators.quality import check_unique
from airgrain.session import path_exists

BLOCK_BITS = 1 << 15  # the size of Spark's bitmaps
IDS_IN_BLOCK = 800
FILTER_SCHEMA = "blocks bigint, block bigint, bits binary, load_date date"
REPEATED_SCHEMA = "value string, n bigint, as_of date"


def _places(id_: Column) -> list[Column]:
    """The eight bits of an id in its block, from two hashes."""
    hashes = [F.xxhash64(id_, F.lit(seed)) for seed in (1, 2)]
    return [F.shiftrightunsigned(h, 15 * i).bitwiseAND(BLOCK_BITS - 1) for h in hashes for i in range(4)]


def _block(id_: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(id_), blocks)


def _is_set(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1


def _by_day(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def write_filters(facts: DataFrame, path: str) -> None:
    """Store the filter of each load day in ``facts`` (``measurement_id, load_date``) in place of the one that it had.

    A day has blocks enough for its rows, and their number is a power of two,
    so that all days together have few different numbers.
    """
    ids = facts.where("measurement_id IS NOT NULL").select("load_date", "measurement_id")
    size = F.greatest(F.ceil(F.log2(F.count("*") / IDS_IN_BLOCK)), F.lit(0))
    sizes = ids.groupBy("load_date").agg(F.pow(F.lit(2), size).cast("bigint").alias("blocks"))
    ids = ids.join(F.broadcast(sizes), "load_date")  # one row for each day
    places = ids.select("load_date", "blocks", _block(F.col("measurement_id"), F.col("blocks")).alias("block"),
                        F.explode(F.array(*_places(F.col("measurement_id")))).alias("place"))
    _by_day(places.groupBy("load_date", "blocks", "block").agg(F.bitmap_construct_agg("place").alias("bits")), path, "load_date")


def _holders(spark: SparkSession, state_root: str, ids: DataFrame, before: str) -> DataFrame:
    """Each of ``ids`` with every load day earlier than ``before`` that may hold it."""
    filters = spark.read.schema(FILTER_SCHEMA).parquet(f"{state_root}/filters").where(F.col("load_date") < F.lit(before).cast("date"))
    sizes = [r[0] for r in filters.select("blocks").distinct().collect()]  # powers of two
    id_ = F.col("measurement_id")
    looked_up = ids.select(id_).where(id_.isNotNull()).distinct().select(id_, F.explode(F.array(*map(F.lit, sizes)).cast("array<bigint>")).alias("blocks"))
    looked_up = looked_up.withColumn("block", _block(id_, F.col("blocks"))).alias("i")
    held = (F.col("i.blocks") == F.col("f.blocks")) & (F.col("i.block") == F.col("f.block"))
    for place in _places(F.col("i.measurement_id")):
        held = held & _is_set(F.col("f.bits"), place)
    return looked_up.join(filters.alias("f"), held).select("i.measurement_id", "f.load_date")


def days_that_may_hold(spark: SparkSession, state_root: str, facts: DataFrame, before) -> dict[str, int]:
    """The load days earlier than ``before`` that may hold ids of ``facts``, with the number of these."""
    found = _holders(spark, state_root, facts, str(before)).groupBy("load_date").count()
    return {r["load_date"].isoformat(): r["count"] for r in found.orderBy("load_date").collect()}


def _read_repeated(spark: SparkSession, state_root: str, before: str) -> DataFrame:
    states = spark.read.schema(REPEATED_SCHEMA).parquet(f"{state_root}/repeated").where(F.col("as_of") < F.lit(before).cast("date"))
    latest = states.agg(F.max("as_of")).first()[0]
    return states.where(F.col("as_of") == F.lit(latest and latest.isoformat()).cast("date")).select("value", "n")


def _write_repeated(found: DataFrame, state_root: str, as_of: str) -> DataFrame:
    # A row without an id keeps the day's state apart from a day that was never run.
    marked = found.unionByName(found.sparkSession.createDataFrame([(None, 0)], "value string, n bigint"))
    _by_day(marked.withColumn("as_of", F.lit(as_of).cast("date")), f"{state_root}/repeated", "as_of")
    after = (dt.date.fromisoformat(as_of) + dt.timedelta(days=1)).isoformat()
    return _read_repeated(found.sparkSession, state_root, after).where("value IS NOT NULL")


def start(spark: SparkSession, fact_root: str, state_root: str) -> None:
    """Store filters and repeated ids for the whole fact at ``fact_root``, which is stored by ``load_date``."""
    facts = spark.read.parquet(fact_root)
    last = facts.agg(F.max("load_date")).first()[0]
    if last is not None:
        write_filters(facts, f"{state_root}/filters")
        _write_repeated(check_unique(facts, "measurement_id"), state_root, last.isoformat())


def add_day(spark: SparkSession, fact_root: str, state_root: str, day) -> DataFrame:
    """The ids held by more than one row up to ``day``, whose facts are stored already: ``value, n``.

    Equals ``check_unique`` over all days up to this one. ``start`` comes
    first, and days are added in order.
    """
    day = str(day)
    facts = spark.read.parquet(fact_root).select("measurement_id", "load_date")
    new = facts.where(F.col("load_date") == F.lit(day).cast("date"))
    if not path_exists(spark, f"{state_root}/filters"):
        raise ValueError(f"no filters at {state_root}; start with the stored days first")
    write_filters(new, f"{state_root}/filters")
    days = list(days_that_may_hold(spark, state_root, new, day))
    # Literal days prune the folders; the join then takes the ids that were let through and no others.
    earlier = facts.where(F.col("load_date").isin([dt.date.fromisoformat(d) for d in days]))
    earlier = earlier.join(_holders(spark, state_root, new, day), ["measurement_id", "load_date"])
    repeated = check_unique(new.select("measurement_id").unionByName(earlier.select("measurement_id")), "measurement_id")
    before = _read_repeated(spark, state_root, day)
    kept = before.where("value IS NOT NULL").join(new.select(F.col("measurement_id").alias("value")), "value", "left_anti")
    return _write_repeated(kept.unionByName(repeated), state_root, day)
