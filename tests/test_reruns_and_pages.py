"""Reruns, late copies and pages on a few rows with expected results written out."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from airgrain import jobs, schemas
from airgrain.functions.timestamps import parse_utc_timestamp
from airgrain.operators import relational
from airgrain.sinks import lake
from airgrain.sources.rest import rest_lookup
from airgrain.streaming import dedup, loads

from .conftest import data_dir

UTC = dt.timezone.utc


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="airgrain-rerun-"), "table")


def _readings(spark, rows):
    """rows: station, time, ingestion time, value; all of pm25 in µg/m³."""
    full = [(s, "S", "pm25", v, "µg/m³", "C", "XA", None, t, dt.datetime(2025, 1, 1), i) for s, t, i, v in rows]
    return spark.createDataFrame(full, schemas.MEASUREMENTS_SCHEMA)


@pytest.mark.parametrize("limit", [1, 3, 5, 50])
def test_pages_are_slices_of_the_order_with_missing_times_first(spark, limit):
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    times = [None] * 3 + [start + dt.timedelta(minutes=17 * i) for i in range(20)]
    readings = _readings(spark, [(f"{i:02}", t, start, float(i)) for i, t in enumerate(times)])
    for page in range(1, 25 // limit + 2):
        got = [(r.position, r.value) for r in relational.page_slice(readings, limit, page).orderBy("position").collect()]
        assert got == [(i + 1, float(i)) for i in range(23)][(page - 1) * limit : page * limit]


@pytest.mark.parametrize("late_first", [True, False])
def test_the_earliest_copy_stays_in_any_order_of_files(spark, late_first):
    reading = dt.datetime(2024, 11, 3, 5, 30, tzinfo=UTC)  # an hour that some time zones have twice
    copies = [_readings(spark, [("a", reading, dt.datetime(2025, 1, day, tzinfo=UTC), float(day))]) for day in (2, 9)]
    source, target, checkpoint = _folder(), _folder(), _folder()
    for part in reversed(copies) if late_first else copies:
        part.coalesce(1).write.mode("append").parquet(source)
        dedup.late_data_reload(spark, source, target, checkpoint, max_files_per_trigger=1)
    dedup.late_data_reload(spark, source, target, _folder())  # everything once more
    assert [r.value for r in dedup.read_deduplicated(spark, target).collect()] == [2.0]


def test_a_day_landed_again_is_loaded_once(spark):
    raw = spark.read.schema(schemas.RAW_SCHEMA).parquet(os.path.join(data_dir(), "air_quality_raw.parquet"))
    day = raw.where(F.col("load_date") == F.lit("2025-01-15").cast("date"))
    root, target, checkpoint = _folder(), _folder(), _folder()
    for _ in range(2):
        lake.land_daily_partitions(day, root)
        loads.incremental_load(spark, root, target, checkpoint)
    assert loads.read_target(spark, target, schemas.RAW_SCHEMA).count() == day.count() > 0


def test_long_fractions_are_cut(spark):
    text = spark.createDataFrame([("2025-01-01T00:00:00.123456789Z",)], "t string")
    assert text.select(F.unix_micros(parse_utc_timestamp("t")) % 1_000_000).first()[0] == 123456


def test_retries_keep_to_the_rate(spark):
    log = _folder()

    def fetch(path, params):
        with open(log, "a") as file:
            file.write(f"{time.monotonic()}\n")
        return (429, "{}") if params["id"] == 0 else (200, "{}")

    rest_lookup(spark.range(3), "x", {"id": "id"}, fetch, rate=4, tasks=1, retries=1, backoff=0.01).collect()
    with open(log) as file:
        times = [float(x) for x in file]
    assert len(times) == 4 and min(b - a for a, b in zip(times, times[1:])) > 0.24


FEED = dt.datetime(2025, 1, 10, 6, tzinfo=UTC)


def _copies(spark, rows):
    """Copies of one reading, ingested together: (location, value, unit, city, country, coordinates, local day)."""
    full = [("7", n, "pm25", v, u, c, k, xy, FEED, dt.datetime(2025, 1, d), FEED) for n, v, u, c, k, xy, d in rows]
    return spark.createDataFrame(full, schemas.MEASUREMENTS_SCHEMA)


@pytest.mark.parametrize("job", [jobs.station_daily_exceedance, jobs.hourly_pollutant_means, jobs.aqi_against_measured_pm25])
def test_what_cannot_decide_about_a_copy_is_not_shuffled(spark, job):
    plan = job(spark, data_dir())._jdf.queryExecution().executedPlan().toString()
    assert "min_by(" not in plan  # it sends a copy's columns beside the key that has them already
    assert "date_local" not in plan


def test_stop_while_days_are_replaced_loses_no_reading(spark, monkeypatch):
    import shutil

    source, target, checkpoint = _folder(), _folder(), _folder()
    day = dt.datetime(2025, 1, 1, tzinfo=UTC)
    hours = [day + dt.timedelta(hours=h) for h in range(30)]
    _readings(spark, [("a", t, t, 1.0) for t in hours]).write.parquet(source)
    dedup.late_data_reload(spark, source, target, checkpoint)
    later = _readings(spark, [("a", hours[3], day, 2.0), ("b", hours[4], hours[5], 3.0), ("b", hours[28], hours[29], 4.0)])
    later.write.mode("append").parquet(source)

    def stop(days, target):
        shutil.rmtree(os.path.join(target, "reading_day=2025-01-01"))
        raise RuntimeError("the run stops here")

    with monkeypatch.context() as patched:
        patched.setattr(dedup, "_replace_days", stop)
        with pytest.raises(Exception, match="stops here"):
            dedup.late_data_reload(spark, source, target, checkpoint)
    assert dedup.read_deduplicated(spark, target).where("location_id = 'a'").count() == 6
    for _ in range(2):
        dedup.late_data_reload(spark, source, target, checkpoint)
        found = {(r.location_id, r.date_utc.hour, r.date_utc.day): r.value for r in dedup.read_deduplicated(spark, target).collect()}
        assert len(found) == 32 and found["a", hours[3].hour, 1] == 2.0
