"""The measurement feed from stored pages to one lasting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrain import schemas
from airgrain.operators import filters
from airgrain.operators.normalize import measurements_to_stored
from airgrain.session import path_exists, workspace
from airgrain.sinks.writers import write_append
from airgrain.sources.pages import extract_measurements


def load_measurement_feed(spark: SparkSession, pages: DataFrame, target: str, days: int | None = None, parameters=None,
                          countries=None, cities=None, first_page: int = 1) -> dict[str, DataFrame]:
    """Append the measurements of every extract run in ``pages`` to the table at ``target``.

    Kept are readings of ``parameters`` (the six standard pollutants by
    default), ``countries`` and ``cities`` (all by default) on the UTC days from
    the run's ``date_from`` up to but not including its ``date_to``; ``days``
    makes the window that many days before ``date_to`` instead. Nothing is
    deduplicated: rows that recur within a run or between runs stay.

    Returns ``runs`` (per run_id the ``rows`` it appended and ``table_rows``,
    the table's size after it, runs counting in order of their first fetch)
    and ``malformed`` (pages that ended a run, with run and page). All runs are
    decoded and appended together, so their number costs no further jobs.
    """
    before = spark.read.schema(schemas.STORED_MEASUREMENTS_SCHEMA).parquet(target).count() if path_exists(spark, target) else 0
    out = extract_measurements(pages, first_page, keep=("date_from", "date_to"))
    day, end = F.to_date("date_utc"), F.to_date("date_to")
    start = F.to_date("date_from") if days is None else F.date_sub(end, days)
    rows = filters.filter_pollutants(out["rows"].where((day >= start) & (day < end)), parameters)
    rows = filters.filter_cities(filters.filter_countries(rows, countries), cities)
    # The batch is stored with its run ids first, so what is counted is what is appended.
    batch = workspace(spark, "feed-batch")
    measurements_to_stored(rows, keep=("run_id",)).write.parquet(batch)
    loaded = spark.read.parquet(batch)
    write_append(loaded.drop("run_id"), target)
    runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("_first")).join(
        loaded.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows")), "run_id", "left"
    )
    so_far = Window.orderBy("_first", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each run
    counted = runs.select("run_id", "_first", F.coalesce("rows", F.lit(0)).alias("rows"))
    counted = counted.select("run_id", "rows", (F.sum("rows").over(so_far) + before).alias("table_rows"))
    return {"runs": counted, "malformed": out["malformed"]}
