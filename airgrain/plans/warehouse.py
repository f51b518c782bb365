"""Warehouse rebuild: publish staging views, replace the mart tables, run the assertions.

The rebuild is the daily transform: every model is rebuilt in full over the
whole raw table. Tables are written first and the assertions then read the
stored tables, so the report describes exactly what was published. A failing
assertion is reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrain.operators.quality import quality_report
from airgrain.plans.models import air_quality_mart, build_models
from airgrain.session import prepare
from airgrain.sinks.writers import materialize_table, materialize_view

STAGING_MODELS = ["stg_air_quality", "stg_cities", "stg_states", "stg_countries"]
# In build order: the mart reads the stored fact and geography.
TABLE_MODELS = ["dim_geography", "dim_time", "fact_air_quality", "air_quality_mart"]
JOINED_BY_GEOGRAPHY = ["dim_geography", "fact_air_quality"]

# Column descriptions stored with the published tables.
DESCRIPTIONS = {
    "geography_id": "Surrogate key of the city: MD5 of city, state and country",
    "measurement_id": "Surrogate key of the reading: MD5 of city, state, country, UTC date and time",
    "date_id": "Calendar day of the reading (text in the fact, a date in the calendar)",
    "city": "City name as sent by the feed",
    "state": "State or region name as sent by the feed",
    "country": "Country name as sent by the feed",
    "longitude": "Mean longitude of the city over all readings, degrees",
    "latitude": "Mean latitude of the city over all readings, degrees",
    "full_date": "Calendar day",
    "year": "Calendar year",
    "quarter": "Quarter of the year, 1-4",
    "month": "Month of the year, 1-12",
    "day_of_month": "Day of the month",
    "day_of_week": "Day of the week, 1 = Sunday to 7 = Saturday",
    "day_name": "English day name",
    "month_name": "English month name",
    "is_weekend": "True on Saturday and Sunday",
    "pollution_timestamp": "UTC instant of the pollution reading",
    "weather_timestamp": "UTC instant of the weather reading",
    "measurement_date": "UTC date of the pollution reading",
    "measurement_time": "UTC time of day of the pollution reading, HH:mm:ss",
    "aqi_us": "US air quality index",
    "main_pollutant_us": "Main pollutant under the US index",
    "aqi_cn": "China air quality index",
    "main_pollutant_cn": "Main pollutant under the China index",
    "air_quality_category_us": "US AQI category",
    "air_quality_category_cn": "China AQI category",
    "temperature": "Temperature, degrees Celsius",
    "pressure": "Atmospheric pressure, hPa",
    "humidity": "Relative humidity, percent",
    "wind_speed": "Wind speed, m/s",
    "wind_direction": "Wind direction, degrees",
    "weather_icon": "Weather icon code",
}


def build_warehouse(spark: SparkSession, raw: DataFrame, location_root: str, start: str = "2025-01-01",
                    as_of=None, prefix: str = "", buckets: int = 0) -> dict:
    """Rebuild all models over ``raw`` and run the ten assertions.

    Staging models are published as temporary views; the dimensions, fact
    and mart replace catalog tables stored under ``location_root`` (one
    folder per table) with column descriptions. With ``buckets``, the fact and
    the geography are stored in as many buckets by geography_id, so that they
    join in place where the geography is too large to be broadcast. Returns ``report`` (the
    assertion report, read from the stored tables), ``tables`` (name to the
    stored table's DataFrame) and ``names`` (model to catalog name).
    """
    prepare(spark)
    models = build_models(spark, raw, start=start, as_of=as_of)
    names = {}
    for name in STAGING_MODELS:
        names[name] = materialize_view(models[name], prefix + name)
    stored = {}
    for name in TABLE_MODELS:
        table = prefix + name
        model = models[name]
        if name == "air_quality_mart":
            # Built from the stored fact and geography rather than from raw,
            # so the full history is parsed and hashed once per rebuild.
            model = air_quality_mart(stored["fact_air_quality"], stored["dim_geography"])
        in_buckets = buckets if name in JOINED_BY_GEOGRAPHY else 0
        materialize_table(model, table, f"{location_root.rstrip('/')}/{name}", DESCRIPTIONS, in_buckets, "geography_id")
        names[name] = table
        stored[name] = spark.table(table)
    return {"report": quality_report(stored), "tables": stored, "names": names}
