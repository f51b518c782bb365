"""Relational helpers: first per key, ordering with positions, pages, unions.

Top-1 per group is written as an aggregate (``min``/``max``/``max_by``), not
as a window: an aggregate combines map-side, so a group holding a third of
all rows never lands whole in one task, while a window would sort the whole
group in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrain.functions.types import as_type, common_type
from airgrain.plans.models import PLACE
from airgrain.session import checkpoint_root


def first_per_key(df: DataFrame, keys: list[str], value: str, name: str, descending: bool = False) -> DataFrame:
    """The smallest (or largest) ``value`` per ``keys`` in code-point order.

    Ascending puts NULL first: a group holding a NULL value yields NULL.
    Descending skips NULLs and yields NULL only when every value is NULL.
    Both are one partial + final hash aggregate.
    """
    if descending:
        return df.groupBy(*keys).agg(F.max(value).alias(name))
    # Equal names fall together in a hash aggregate, so the one that compares text sorts few rows.
    names = df.select(*keys, value).distinct()
    agg = names.groupBy(*keys).agg(F.min(value).alias("_min"), F.max(F.col(value).isNull()).alias("_has_null"))
    return agg.select(*keys, F.when(~F.col("_has_null"), F.col("_min")).alias(name))


def latest_per_city(raw: DataFrame) -> DataFrame:
    """Greatest pollution timestamp text per city, compared as text."""
    return first_per_key(raw, PLACE, "current__pollution__ts", "latest_pollution_ts", descending=True)


def first_city_per_state(raw: DataFrame) -> DataFrame:
    """Smallest city name per (state, country), NULL before any name."""
    return first_per_key(raw, ["state", "country"], "city", "first_city")


def first_state_per_country(raw: DataFrame) -> DataFrame:
    """Smallest state name per country, NULL before any name."""
    return first_per_key(raw, ["country"], "state", "first_state")


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``position`` column.

    Distributed: a range-partitioned sort, then per-partition row counts (one
    small row per partition), a running sum of those counts, and a broadcast
    join of the offsets back. The sorted rows are checkpointed first so the
    counted rows are exactly the numbered ones, also after a lost executor.
    No step gathers the data in one task. Rows equal in every ``order``
    column take consecutive positions in an unspecified order among
    themselves, so ``order`` should cover every column the caller shows.
    """
    checkpoint_root(df.sparkSession)
    pid, mid, tie = "_pos_partition", "_pos_id", "_pos_tie"
    # A unique last sort key lets the range partitioner split a run of rows
    # whose order keys are all equal (many copies of one reading) over
    # several partitions. Such rows are equal in every ordered column, so the
    # tie-break cannot change what a position shows.
    tied = df.select("*", F.monotonically_increasing_id().alias(tie))
    sorted_df = tied.orderBy(*order, F.col(tie).asc()).drop(tie)
    sorted_df = sorted_df.select("*", F.spark_partition_id().alias(pid), F.monotonically_increasing_id().alias(mid))
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy(pid).agg(F.count(F.lit(1)).alias("_n"), F.min(mid).alias("_first"))
    # One row per partition: bounded by the partition count, not the data.
    offsets = counts.select(
        pid,
        "_first",
        (F.sum("_n").over(_running(pid)) - F.col("_n")).alias("_offset"),
    )
    joined = sorted_df.join(F.broadcast(offsets), pid)
    position = (F.col("_offset") + (F.col(mid) - F.col("_first")) + 1).alias(name)
    return joined.select(position, *[c for c in df.columns])


def _running(col: str):
    return Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


MEASUREMENT_ORDER = ["date_utc", "location_id", "parameter", "ingestion_timestamp"]


def order_by_time(df: DataFrame) -> DataFrame:
    """Measurements in ascending reading time with a fixed tie-break, numbered from 1.

    Ties on all four order columns are broken by value (NULL first), so the
    numbering is the same on every run.
    """
    shown = df.select("location_id", "parameter", "date_utc", "ingestion_timestamp", "value")
    ordered = with_positions(shown, [F.col(c).asc() for c in MEASUREMENT_ORDER] + [F.col("value").asc_nulls_first()])
    return ordered


def page_slice(df: DataFrame, limit: int = 10000, page: int = 1) -> DataFrame:
    """One 1-based page of the time-ordered measurements; ``limit`` is the page size.

    Rows are counted per reading hour, a small table, in the order's own
    sequence (a NULL time comes first). The hours that hold the page are then
    sorted and numbered on from the rows before them, and no others.
    ``sinks.hours`` keeps the counts stored, so that a page needs no scan.
    """
    hour = reading_hour("date_utc")
    held = hours_of_page(df.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")), limit, page)
    span = held.agg(F.min("before"), F.min("hour"), F.max("hour"), F.max(F.col("hour").isNull())).first()
    before, low, high, without_time = span
    within = F.coalesce(hour.between(F.lit(low), F.lit(high)), F.lit(bool(without_time)) & F.col("date_utc").isNull())
    return page_within(df.where(within), before or 0, limit, page)


def reading_hour(time: str) -> Column:
    """Whole hours since 1970, so no time zone enters."""
    return F.floor(F.unix_micros(time) / F.lit(3_600_000_000))


def hours_of_page(hours: DataFrame, limit: int, page: int) -> DataFrame:
    """Those of ``hours`` (``hour``, ``n`` rows) that hold rows of the page, with the number of rows ``before`` each."""
    if limit < 1 or page < 1:
        raise ValueError("limit and page must be positive")
    end = F.sum("n").over(Window.orderBy(F.col("hour").asc_nulls_first()))
    counted = hours.select("hour", (end - F.col("n")).alias("before"), end.alias("end"))
    return counted.where((F.col("end") > (page - 1) * limit) & (F.col("before") < page * limit)).drop("end")


def page_within(rows: DataFrame, before: int, limit: int, page: int) -> DataFrame:
    """The page's rows out of ``rows``, whole hours that follow ``before`` other rows."""
    ordered = order_by_time(rows).withColumn("position", F.col("position") + F.lit(before))
    return ordered.where(F.col("position").between((page - 1) * limit + 1, page * limit))


def union_loads(*dfs: DataFrame) -> DataFrame:
    """Successive loads combined by column name; columns a load lacks are NULL.

    A column whose type changed between loads gets the type that holds the
    values of all (see ``functions.types``), so no load's values are lost or fail.
    """
    if not dfs:
        raise ValueError("union_loads needs at least one DataFrame")
    together = dfs[0].schema
    for d in dfs[1:]:
        together = common_type(together, d.schema)
    types = {f.name: f.dataType for f in together}

    def conformed(df: DataFrame) -> DataFrame:
        return df.select(*[as_type(df[f.name], f.dataType, types[f.name]).alias(f.name) for f in df.schema])

    out = conformed(dfs[0])
    for d in dfs[1:]:
        out = out.unionByName(conformed(d), allowMissingColumns=True)
    return out


# Reference SQL (DuckDB) over views named after the stored tables.
LATEST_PER_CITY_SQL = """
SELECT city, state, country, max(current__pollution__ts) AS latest_pollution_ts
FROM air_quality_raw GROUP BY city, state, country
"""

FIRST_CITY_PER_STATE_SQL = """
SELECT state, country, CASE WHEN bool_or(city IS NULL) THEN NULL ELSE min(city) END AS first_city
FROM air_quality_raw GROUP BY state, country
"""

FIRST_STATE_PER_COUNTRY_SQL = """
SELECT country, CASE WHEN bool_or(state IS NULL) THEN NULL ELSE min(state) END AS first_state
FROM air_quality_raw GROUP BY country
"""

ORDER_BY_TIME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date_utc, location_id, parameter, ingestion_timestamp, value NULLS FIRST) AS BIGINT)
    AS position,
  location_id, parameter, date_utc, ingestion_timestamp, value
FROM measurements
"""

PAGE_SLICE_SQL = f"SELECT * FROM ({ORDER_BY_TIME_SQL}) WHERE position BETWEEN 20001 AND 30000"

UNION_LOADS_SQL = """
SELECT NULL::VARCHAR AS location_id, location, parameter, value, unit, city, country, coordinates, date_utc,
  date_local, ingestion_timestamp
FROM measurements WHERE ingestion_timestamp < TIMESTAMPTZ '2025-02-01 00:00:00+00'
UNION ALL
SELECT * FROM measurements WHERE NOT (ingestion_timestamp < TIMESTAMPTZ '2025-02-01 00:00:00+00')
"""
