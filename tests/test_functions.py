"""Column functions and filter options on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airgrain import schemas
from airgrain.functions.calendar import partition_date_parts
from airgrain.operators import filters
from airgrain.plans import models


def test_lookback_bounds_and_end_day_option(spark):
    times = ["2025-02-28 23:59:59", "2025-03-01 00:00:00", "2025-03-07 23:59:59", "2025-03-08 00:00:00", "2025-03-08 12:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp").alias("date_utc"))
    kept = sorted(str(r.date_utc) for r in filters.filter_lookback(df, "2025-03-08", 7).collect())
    assert kept == ["2025-03-01 00:00:00", "2025-03-07 23:59:59"]
    wider = filters.filter_lookback(df, "2025-03-08", 7, include_end_day=True).count()
    assert wider == 4


def test_pollutant_defaults_and_case(spark):
    df = spark.createDataFrame([(p,) for p in ["pm25", "PM25", "bc", "co", None, "o3"]], "parameter string")
    assert sorted(r.parameter for r in filters.filter_pollutants(df).collect()) == ["co", "o3", "pm25"]
    assert filters.filter_pollutants(df, []).count() == 3
    assert [r.parameter for r in filters.filter_pollutants(df, ["bc"]).collect()] == ["bc"]
    assert filters.filter_countries(df.withColumn("country", F.lit("XA")), []).count() == 6


def test_strict_staging_raises_on_fractional_text(spark):
    row = ["A", "S", "C", "2025-03-02T10:00:00.000Z", 1, "p2", 1, "p2", "2025-03-02T10:00:00Z", 1, 1, 1, 1.0, 1, "01d",
           1.0, 2.0, "1", dt.date(2025, 3, 2), "r1"]
    raw = spark.createDataFrame([tuple(row)], schemas.RAW_SCHEMA)
    lenient = models.stg_air_quality(raw).first()
    assert lenient.measurement_time == "10:00:00"
    with pytest.raises(Exception):
        models.stg_air_quality(raw, strict=True).collect()


def test_partition_texts(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),)], "d date")
    r = df.select(*partition_date_parts("d")).first()
    assert (r.year, r.month, r.day, r.stamp, r.path) == ("2025", "01", "05", "20250105", "year=2025/month=01/day=05")
