"""Feed loading, city snapshots and city reports on a few rows with expected results written out."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import tempfile

import pytest

from airgrain import jobs, schemas
from airgrain.operators import proximity
from airgrain.plans.feed import load_measurement_feed
from airgrain.sinks import writers
from airgrain.sources.pages import source_paged_measurements
from airgrain.sources.snapshots import latest_city_snapshots

from .conftest import data_dir, rows_of

UTC = dt.timezone.utc
NOON = dt.datetime(2025, 1, 5, 12, tzinfo=UTC)


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="airgrain-feed-"), "table")


def _record(day: int, parameter: str = "pm25", country: str | None = "XA") -> dict:
    time = f"2025-01-{day:02}T00:00:00Z"
    return {"locationId": 1, "location": "S", "parameter": parameter, "value": 1.0, "unit": "µg/m³", "city": None,
            "country": country, "coordinates": {"latitude": 1.0, "longitude": 2.0}, "date": {"utc": time, "local": time}}


def _page(run: int, page: int, minute: int, body: object) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {"response_id": run * 100 + page, "run_id": run, "page": page, "page_limit": 10, "date_from": "2025-01-01",
            "date_to": "2025-01-08", "fetched_at": NOON + dt.timedelta(minutes=minute), "status": 200, "body": text}


def test_runs_are_appended_to_one_table_in_order_of_fetching(spark):
    inside = [_record(1), _record(1), _record(7, country=None)]
    outside = [_record(8), _record(3, "PM25"), _record(3, "bc")]
    pages = [
        _page(2, 1, 0, {"meta": {"pages": 2}, "results": inside + outside}),
        _page(2, 2, 1, {"meta": None, "results": [_record(2)]}),  # a null meta ends the run after this page
        _page(1, 1, 5, {"meta": {}, "results": [_record(2)]}),
        _page(3, 1, 9, "cut off"),
    ]
    table, target = spark.createDataFrame(pages, schemas.MEASUREMENT_PAGES_SCHEMA), _folder()
    out = load_measurement_feed(spark, table, target)
    assert rows_of(out["runs"]) == [(1, 1, 5), (2, 4, 4), (3, 0, 5)]
    assert [(r.run_id, r.page) for r in out["malformed"].collect()] == [(3, 1)]
    again = load_measurement_feed(spark, table, target, days=1, countries=["XA"])  # the last day's reading has no country
    assert rows_of(again["runs"]) == [(1, 0, 5), (2, 0, 5), (3, 0, 5)]
    assert spark.read.parquet(target).count() == 5


def test_pages_added_while_the_feed_is_read_are_fetched(spark):
    record = _record(3)

    def fetch(path, params):  # page 2 is the first to tell of page 3
        pages = 2 if params["page"] == 1 else 3
        return 200, json.dumps({"meta": {"pages": pages}, "results": [record]})

    out = source_paged_measurements(spark, fetch, as_of="2025-01-08", rate=1000.0)
    assert sorted(r.page for r in out["rows"].collect()) == [1, 2, 3]


def test_each_city_has_its_latest_usable_snapshot(spark):
    def answer(number, city, minute, aqi, status=200):
        body = {"status": "success", "data": {"city": "x", "current": {"pollution": {"aqius": aqi}}}}
        return (number, "XA", "S", city, NOON + dt.timedelta(minutes=minute), status, json.dumps(body))

    rows = [answer(1, "A", 0, 10), answer(2, "A", 5, 20), answer(3, "A", 5, 30), answer(3, "A", 5, 30),
            answer(4, "A", 9, 40, 429), answer(5, "A", 9, 1.5), answer(6, "a", 9, 60), answer(7, "B", 0, 70, 400)]
    names = "response_id bigint, country string, state string, city string, fetched_at timestamp, status bigint, body string"
    cities = spark.createDataFrame([("XA", "S", "A"), ("XA", "S", "B")], "country string, state string, city string")
    found = latest_city_snapshots(cities, spark.createDataFrame(rows, names))
    assert rows_of(found.select("city", "response_id", "current__pollution__aqius")) == [("A", 3, 30), ("B", None, None)]


@pytest.mark.parametrize("lat, lon", [(0.0, 180.0), (89.95, 0.0), (48.0, 11.0)])
def test_positions_nearby_are_those_of_a_full_comparison(spark, lat, lon):
    rng = random.Random(5)
    width = 180.0 if lat > 89 else 0.6

    def place():
        return max(-90.0, min(90.0, lat + rng.uniform(-0.4, 0.4))), (lon + rng.uniform(-width, width) + 180) % 360 - 180

    cities, positions = [(str(i), "S", "XA", *place()) for i in range(40)], [place() for _ in range(60)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        half = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(half)))

    want = {(c[0], *p) for c in cities for p in positions if km(c[3], c[4], *p) <= 25}
    frame = spark.createDataFrame(cities, "city string, state string, country string, latitude double, longitude double")
    found = proximity.positions_near_cities(frame, spark.createDataFrame(positions, "at_latitude double, at_longitude double"), 25.0)
    got = [(r.city, r.at_latitude, r.at_longitude) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 20


def test_city_days_beside_measured_pm25(spark):
    day = NOON.date()
    def reading(station, hour, value, lat=10.1, unit="µg/m³", parameter="pm25", fetched=0):
        time = NOON + dt.timedelta(hours=hour)
        return (station, "S", parameter, value, unit, "C", "XA", (lat, 20.0), time, dt.datetime(2025, 1, 1), time + dt.timedelta(days=1 + fetched))

    readings = [reading("a", 0, 10.0), reading("a", 0, 99.0, fetched=1), reading("a", 1, 20.0), reading("b", 0, 60.0), reading("b", 2, -999.0),
                reading("b", 3, 1.0, unit="ppm"), reading("c", 0, 1.0, lat=10.3), reading("a", 4, 1.0, parameter="PM25")]
    place = "city string, state string, country string"
    daily = spark.createDataFrame([("C", "S", "XA", day, 50.0), ("C", "S", "XA", day + dt.timedelta(days=1), 5.0)],
                                  f"{place}, measurement_date date, avg_aqi_us double")
    geography = spark.createDataFrame([("C", "S", "XA", 10.0, 20.0), ("D", "S", "XA", None, 20.0)], f"{place}, latitude double, longitude double")
    got = proximity.aqi_against_measured_pm25(daily, geography, spark.createDataFrame(readings, schemas.MEASUREMENTS_SCHEMA))
    assert rows_of(got) == [("C", "S", "XA", day, 50.0, 2, 3, 30.0)]


def test_pairs_of_cities_and_stations_are_summed_up_before_they_are_shuffled(spark):
    """Every city is near every station here, and the second station moves within the day."""
    day, place = NOON.date(), "city string, state string, country string"
    readings = [(str(k), "S", "pm25", 1.0 + k, "µg/m³", "C", "XA", (10.0 + h * (k == 1) / 100, 20.0), NOON + dt.timedelta(hours=h),
                 dt.datetime(2025, 1, 1), NOON + dt.timedelta(days=1)) for k in range(30) for h in range(3)]
    names = [(str(c), "S", "XA") for c in range(40)]
    daily = spark.createDataFrame([(*n, day, 50.0) for n in names], f"{place}, measurement_date date, avg_aqi_us double")
    geography = spark.createDataFrame([(*n, 10.0, 20.0) for n in names], f"{place}, latitude double, longitude double")
    got = proximity.aqi_against_measured_pm25(daily, geography, spark.createDataFrame(readings, schemas.MEASUREMENTS_SCHEMA))
    assert rows_of(got) == rows_of(spark.createDataFrame([(*n, day, 50.0, 30, 90, 15.5) for n in names], got.schema))
    # Stations told apart after the join would shuffle a row for each pair of a city and a station.
    assert "count(distinct" not in got._jdf.queryExecution().sparkPlan().toString()


def test_json_keeps_microseconds(spark):
    rows = spark.sql("SELECT timestamp '2025-01-01 00:00:00.123456' AS t, timestamp_ntz '2025-01-01 00:00:00.654321' AS n")
    target = _folder()
    writers.write_replace(rows, target)
    writers.write_append(rows, target, format="json")
    assert rows_of(writers.read_landed(spark, target, rows.schema)) == rows_of(rows) * 2


@pytest.mark.parametrize("job", [jobs.crawl_city_snapshots, jobs.load_measurement_feed, jobs.aqi_against_measured_pm25,
                                 jobs.unhealthy_episodes, jobs.merge_city_spellings])
def test_jobs_give_rows_of_the_stored_tables(spark, job):
    assert job(spark, data_dir()).count() > 0
