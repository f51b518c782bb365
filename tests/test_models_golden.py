"""Golden rows for the models, the keys, the AQI bands and the assertions.

The raw rows below are made up for the test: a small town set with a
duplicate reading, a NULL state, a NULL city and a NULL timestamp.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrain import schemas
from airgrain.functions.aqi import aqi_category_cn, aqi_category_us
from airgrain.functions.timestamps import parse_utc_timestamp
from airgrain.operators.quality import quality_report
from airgrain.plans import models

# (city, state, country, pollution ts, US AQI, CN AQI, lon, lat)
GOLDEN = [
    ("Alder", "North", "Arland", "2025-03-01T10:00:00Z", 50, 51, 10.0, 50.0),
    ("Alder", "North", "Arland", "2025-03-02T10:00:00Z", 101, 150, 11.0, 51.0),
    ("Birch", "North", "Arland", "2025-03-01T10:00:00Z", 200, 151, None, None),
    ("Birch", "North", "Arland", "2025-03-01T10:00:00Z", 200, 151, None, None),
    ("Alder", "North", "Borland", "2025-03-01T23:59:59Z", 300, 201, -70.5, -33.25),
    ("Elm", None, "Arland", "2025-03-01T10:00:00Z", 301, 0, 1.0, 2.0),
    (None, "South", "Arland", "2025-03-01T10:00:00Z", None, -1, 3.0, 4.0),
    ("Fir", "South", "Arland", None, 100, 301, 5.0, 6.0),
]

US = ["Good", "Unhealthy for Sensitive Groups", "Unhealthy", "Unhealthy", "Very Unhealthy", "Hazardous", "Hazardous", "Moderate"]
CN = ["Moderate", "Lightly Polluted", "Moderately Polluted", "Moderately Polluted", "Heavily Polluted", "Good",
      "Severely Polluted", "Severely Polluted"]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for i, (city, state, country, ts, us, cn, lon, lat) in enumerate(GOLDEN):
        rows.append((city, state, country, ts, us, "p2", cn, "p2", ts, 10, 1000, 50, 2.5, 90, "01d", lon, lat,
                     "1735689600.000000", dt.date(2025, 3, 2), f"r{i + 1}"))
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


@pytest.fixture(scope="module")
def built(spark, raw):
    return models.build_models(spark, raw, start="2025-01-01", as_of="2025-03-02")


def test_row_counts(built):
    counts = {name: built[name].count() for name in built}
    assert counts["stg_air_quality"] == 8
    assert counts["stg_cities"] == 6
    assert counts["stg_states"] == 4
    assert counts["stg_countries"] == 2
    assert counts["dim_geography"] == 5
    assert counts["fact_air_quality"] == 8
    assert counts["air_quality_mart"] == 7


def test_geography_means_and_keys(built):
    geo = {(r.city, r.state, r.country): r for r in built["dim_geography"].collect()}
    alder = geo[("Alder", "North", "Arland")]
    assert (alder.longitude, alder.latitude) == (10.5, 50.5)
    assert alder.geography_id == "3c8587d524f6a2282034c2c5424c6d0d"
    assert geo[("Birch", "North", "Arland")].longitude is None
    assert geo[(None, "South", "Arland")].longitude is None
    assert ("Elm", None, "Arland") not in geo


def test_fact_keys_and_categories(built):
    fact = built["fact_air_quality"].collect()
    ids = [r.measurement_id for r in fact]
    assert "951a634b063a58fae411e2a0dc12e0be" in ids
    elm = [r for r in fact if r.geography_id == "827522cbdf33eae4f7bc9370160dec5d"]
    assert len(elm) == 1
    stg = built["stg_air_quality"].collect()
    by_us = sorted(zip([r.aqi_us for r in stg], [r.aqi_cn for r in stg]), key=repr)
    assert len(by_us) == 8
    cats = {(r.aqi_us, r.aqi_cn): (r.air_quality_category_us, r.air_quality_category_cn) for r in fact}
    for (city, state, country, ts, us, cn, lon, lat), want_us, want_cn in zip(GOLDEN, US, CN):
        assert cats[(us, cn)] == (want_us, want_cn)


def test_mart_drops_geography_orphan(built):
    mart = built["air_quality_mart"]
    assert mart.where(F.col("city") == "Elm").count() == 0
    assert mart.where(F.col("city").isNull()).count() == 1
    alder = mart.where((F.col("city") == "Alder") & (F.col("country") == "Arland")).select("longitude").distinct().collect()
    assert [r.longitude for r in alder] == [10.5]


def test_three_assertions_fail(built):
    report = {(r.model, r.column, r.check): r for r in quality_report(built).collect()}
    failing = {k: r.failures for k, r in report.items() if not r.passed}
    assert failing == {
        ("fact_air_quality", "measurement_id", "unique"): 1,
        ("air_quality_mart", "measurement_id", "unique"): 1,
        ("fact_air_quality", "date_id", "not_null"): 1,
    }
    assert len(report) == 10


def test_hyphen_collision_shares_a_key(spark):
    from airgrain.functions.keys import surrogate_key

    df = spark.createDataFrame([("a-b", "c", "d"), ("a", "b-c", "d")], "x string, y string, z string")
    keys = {r.k for r in df.select(surrogate_key("x", "y", "z").alias("k")).collect()}
    assert keys == {"c004a76fff893f75395917313608effd"}


def test_aqi_band_edges(spark):
    values = [0, 50, 51, 100, 101, 150, 151, 200, 201, 300, 301, -1, None]
    df = spark.createDataFrame([(v,) for v in values], "aqi bigint")
    got = df.select("aqi", aqi_category_us("aqi").alias("us"), aqi_category_cn("aqi").alias("cn")).collect()
    us = {r.aqi: r.us for r in got}
    cn = {r.aqi: r.cn for r in got}
    assert [us[v] for v in (0, 50)] == ["Good", "Good"]
    assert [us[v] for v in (51, 100)] == ["Moderate", "Moderate"]
    assert [cn[v] for v in (101, 150)] == ["Lightly Polluted", "Lightly Polluted"]
    assert [cn[v] for v in (151, 200)] == ["Moderately Polluted", "Moderately Polluted"]
    assert [us[v] for v in (201, 300)] == ["Very Unhealthy", "Very Unhealthy"]
    assert {us[v] for v in (301, -1, None)} == {"Hazardous"}
    assert {cn[v] for v in (301, -1, None)} == {"Severely Polluted"}
    opt = df.select(aqi_category_us("aqi", invalid="null").alias("c")).where(F.col("aqi").isNull() | (F.col("aqi") < 0))
    assert {r.c for r in opt.collect()} == {None}


def test_timestamp_parsing(spark):
    texts = ["2025-03-01T10:00:00Z", "2025-03-01T10:00:00.000Z", "2025-03-01T10:00:00+05:30", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_utc_timestamp("t").alias("p")).collect()]
    assert got[0] == got[1] == dt.datetime(2025, 3, 1, 10, 0)
    assert got[2] == dt.datetime(2025, 3, 1, 4, 30)
    assert got[3] is None and got[4] is None
    strict_ok = df.where(F.col("t") == "2025-03-01T10:00:00Z").select(parse_utc_timestamp("t", strict=True).alias("p"))
    assert strict_ok.first().p == dt.datetime(2025, 3, 1, 10, 0)
    with pytest.raises(Exception):
        df.where(F.col("t") == "junk").select(parse_utc_timestamp("t", strict=True)).collect()


def test_calendar(spark):
    cal = models.dim_time(models.dim_time_bounds(spark, "2025-01-01", "2025-03-02"))
    rows = cal.orderBy("date_id").collect()
    assert len(rows) == 425
    assert rows[-1].date_id == dt.date(2026, 3, 1)
    sunday = [r for r in rows if r.date_id == dt.date(2025, 1, 5)][0]
    assert (sunday.day_of_week, sunday.day_name, sunday.is_weekend) == (1, "Sunday", True)
    assert rows[0].month_name == "January"
    empty = models.dim_time(models.dim_time_bounds(spark, "2025-01-01", "2023-12-31"))
    assert empty.count() == 0


def test_leap_day_horizon(spark):
    from airgrain.functions.calendar import calendar_horizon

    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    assert df.select(calendar_horizon("d").alias("h")).first().h == dt.date(2025, 2, 28)


def test_both_geography_forms_agree(spark, raw):
    stg = models.stg_air_quality(raw)
    cities = models.stg_cities(raw)
    states = models.stg_states(cities)
    countries = models.stg_countries(states)
    joined = models.geography_from_places(cities, states, countries, models.city_mean_coordinates(stg))
    aggregated = models.dim_geography(stg)
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, aggregated.collect()), key=repr)
