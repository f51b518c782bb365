"""Put rows into numbered shards by jump consistent hashing, and add shards later.

A row's shard depends on its key and the number of shards alone, so there is
no table of ring positions to keep. With more shards, a row either stays where
it is or goes to one of the new ones.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

# A linear congruential generator of unsigned 64-bit numbers. They are kept as decimals, as products of longs overflow.
MULTIPLIER = Decimal(2862933555777941757)
MODULUS = Decimal(1 << 64)

TASK_BITS = 33  # monotonically_increasing_id has the task above so many bits


def jump_hash(key: Column | str, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key of any type; all null keys have the same one.

    A generator seeded by the key's hash gives, one after another, the numbers
    of shards at which the key would move on; it stays at the last one below
    ``shards``. That takes about ln(shards) steps, so the steps that hardly any
    key needs stand in a branch of their own.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def state(seed: Column, at: Column, following: Column) -> Column:
        kinds = {"seed": "decimal(20,0)", "at": "bigint", "next": "bigint"}
        return F.struct(*[c.cast(kind).alias(name) for c, (name, kind) in zip((seed, at, following), kinds.items())])

    def step(s: Column, _: Column) -> Column:
        seed = (s["seed"] * F.lit(MULTIPLIER) + 1) % F.lit(MODULUS)
        move = lambda new: state(new, s["next"], (s["next"] + 1) * (F.lit(2.0**31) / (F.floor(new / (1 << 33)) + 1)))
        return F.when(s["next"] >= shards, s).otherwise(F.transform(F.array(seed), move)[0])

    hashed = F.xxhash64(key).cast("decimal(20,0)")
    start = state(F.when(hashed < 0, hashed + F.lit(MODULUS)).otherwise(hashed), F.lit(-1), F.lit(0))
    usual = min(shards, 4 + 2 * shards.bit_length())
    found = F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, step)
    if usual < shards:
        more = F.sequence(F.lit(usual + 1), F.lit(shards))
        found = F.transform(F.array(found), lambda s: F.when(s["next"] >= shards, s).otherwise(F.aggregate(more, s, step)))[0]
    return found["at"].cast("int")


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``rows`` with all their columns below ``path``, a folder for each shard.

    A large shard is written by several tasks and small ones share a task, so
    files have an even size however the keys are spread. Repeated rows are all
    kept, and rows with a null key go to the shard of the null key. An empty
    table leaves an empty folder.
    """
    (
        rows.select(F.struct("*").alias("row"), jump_hash(key, shards).alias("shard"))
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .withColumn("place", F.monotonically_increasing_id())
        .write.mode("append").partitionBy("shard").parquet(path)
    )


def read_shards(spark: SparkSession, path: str, schema: StructType, shards: int, key: str = "doc_id") -> DataFrame:
    """The rows (columns of ``schema``) in ``row``, with their ``shard`` and a ``place`` that rises along it.

    Rows that have moved to a later shard also lie in their old folder still,
    and are left out there.
    """
    fields = [StructField("row", schema), StructField("place", LongType()), StructField("shard", IntegerType())]
    return spark.read.schema(StructType(fields)).parquet(path).where(F.col("shard") == jump_hash(f"row.{key}", shards))


def add_shards(spark: SparkSession, path: str, schema: StructType, before: int, after: int, key: str = "doc_id") -> None:
    """Make the ``before`` shards at ``path`` ``after`` shards by writing the rows that move, and no others.

    They are about one in ``after / (after - before)``. No file is changed, so
    readers of the old number of shards still see what they saw.
    """
    moved = read_shards(spark, path, schema, before, key).where(jump_hash(f"row.{key}", after) >= before)
    write_shards(moved.select("row.*"), path, after, key)


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, in order of ``place``, which gives way to ``slot``.

    Rows are numbered within what one task wrote of a shard. Only the sizes of
    these parts are summed up along the shard, so no task sees all of it.
    """
    placed = placed.withColumn("task", F.shiftright("place", TASK_BITS))
    part, earlier = Window.partitionBy("shard", "task"), Window.partitionBy("shard").orderBy("task")
    sizes = placed.groupBy("shard", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("shard", "task", F.coalesce(before, F.lit(0)).alias("start"))
    numbered = placed.withColumn("slot", F.row_number().over(part.orderBy("place")) - 1)
    return numbered.join(starts, ["shard", "task"]).withColumn("slot", F.col("slot") + F.col("start")).drop("task", "place", "start")
