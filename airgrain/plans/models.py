"""Warehouse models: staging views, dimensions, fact and reporting mart.

Each model is a function from DataFrames to a DataFrame, so Catalyst sees the
whole chain from the raw scan to the mart and prunes, pushes down and
collapses projections across model boundaries.

Physical shape of the chain at scale:

- ``stg_air_quality`` and ``fact_air_quality`` are pure projections of the raw
  table: no shuffle, one whole-stage-codegen span per scan split.
- ``stg_cities`` / ``stg_states`` / ``stg_countries`` and ``dim_geography``
  are hash aggregates with a map-side partial aggregate, so a hot city is
  pre-combined inside every map task before the shuffle.
- ``air_quality_mart`` joins the fact to the geography. The geography has one
  row per city, so adaptive execution measures it and broadcasts it when it is
  under the broadcast threshold; above it the join stays a sort-merge join
  whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrain.functions.aqi import aqi_category_cn, aqi_category_us
from airgrain.functions.calendar import calendar_horizon, calendar_parts, date_spine
from airgrain.functions.keys import date_key, geography_key, measurement_key, surrogate_key
from airgrain.functions.timestamps import parse_utc_timestamp, reading_date, reading_time
from airgrain.session import prepare

PLACE = ["city", "state", "country"]

# Staging names of the raw snapshot columns, in staging order.
STAGING_RENAMES = [
    ("current__pollution__aqius", "aqi_us"),
    ("current__pollution__mainus", "main_pollutant_us"),
    ("current__pollution__aqicn", "aqi_cn"),
    ("current__pollution__maincn", "main_pollutant_cn"),
]
WEATHER_RENAMES = [
    ("current__weather__tp", "temperature"),
    ("current__weather__pr", "pressure"),
    ("current__weather__hu", "humidity"),
    ("current__weather__ws", "wind_speed"),
    ("current__weather__wd", "wind_direction"),
    ("current__weather__ic", "weather_icon"),
    ("geo_longitude", "longitude"),
    ("geo_latitude", "latitude"),
]

READING_COLUMNS = [
    "aqi_us",
    "main_pollutant_us",
    "aqi_cn",
    "main_pollutant_cn",
    "temperature",
    "pressure",
    "humidity",
    "wind_speed",
    "wind_direction",
    "weather_icon",
]


def stg_air_quality(raw: DataFrame, strict: bool = False, keep=()) -> DataFrame:
    """Staging view of the raw snapshots: renamed columns and parsed times.

    One row per raw row. Both timestamps are parsed (lenient by default, see
    ``parse_utc_timestamp``); ``measurement_date`` and ``measurement_time`` are
    the UTC date and ``HH:mm:ss`` time of the pollution reading. The pollution
    timestamp is parsed once and reused. Raw columns named in ``keep`` (such
    as ``load_date``) are carried at the end.
    """
    prepare(raw.sparkSession)
    pollution_ts = parse_utc_timestamp("current__pollution__ts", strict=strict)
    parsed = raw.select(
        *PLACE,
        pollution_ts.alias("pollution_timestamp"),
        *[F.col(src).alias(dst) for src, dst in STAGING_RENAMES],
        parse_utc_timestamp("current__weather__ts", strict=strict).alias("weather_timestamp"),
        *[F.col(src).alias(dst) for src, dst in WEATHER_RENAMES],
        *keep,
    )
    staged = [c for c in parsed.columns if c not in keep]
    return parsed.select(
        *staged,
        reading_date("pollution_timestamp").alias("measurement_date"),
        reading_time("pollution_timestamp").alias("measurement_time"),
        *keep,
    )


def stg_cities(raw: DataFrame) -> DataFrame:
    """Distinct (city, state, country) of the raw table, NULLs included."""
    return raw.select(*PLACE).distinct()


def stg_states(cities: DataFrame) -> DataFrame:
    """Distinct (state, country) of the cities model, NULLs included."""
    return cities.select("state", "country").distinct()


def stg_countries(states: DataFrame) -> DataFrame:
    """Distinct countries of the states model, NULL included."""
    return states.select("country").distinct()


def city_mean_coordinates(stg: DataFrame) -> DataFrame:
    """Plain mean longitude and latitude per (city, state, country).

    ``stg`` has ``longitude`` and ``latitude`` columns (the staging model) or
    the raw ``geo_longitude`` / ``geo_latitude``. NULLs are skipped per column,
    repeated rows count each time, and there is no wrap-around at 180 degrees.
    """
    lon = "longitude" if "longitude" in stg.columns else "geo_longitude"
    lat = "latitude" if "latitude" in stg.columns else "geo_latitude"
    return stg.groupBy(*PLACE).agg(F.avg(lon).alias("longitude"), F.avg(lat).alias("latitude"))


def dim_geography(stg: DataFrame) -> DataFrame:
    """Geography dimension: one row per city with known state and country.

    Equivalent to joining distinct cities to their states, countries and mean
    coordinates: states and countries are projections of the same cities, so
    those joins only drop cities whose state or country is NULL, and the
    coordinate join only fails for a NULL city. The model is therefore one
    filtered aggregate, with coordinates cleared for the NULL-city group.
    """
    means = city_mean_coordinates(stg.where(F.col("state").isNotNull() & F.col("country").isNotNull()))
    known_city = F.col("city").isNotNull()
    return means.select(
        surrogate_key(*PLACE).alias("geography_id"),
        *PLACE,
        F.when(known_city, F.col("longitude")).alias("longitude"),
        F.when(known_city, F.col("latitude")).alias("latitude"),
    )


def join_city_state(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Inner join of cities to their states on (state, country); NULL keys never match."""
    return cities.join(states.select("state", "country"), ["state", "country"], "inner")


def join_state_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Inner join to the countries on country."""
    return df.join(countries.select("country"), ["country"], "inner")


def join_city_coordinates(df: DataFrame, coords: DataFrame) -> DataFrame:
    """Left join of cities to mean coordinates on all three names (not NULL-safe)."""
    return df.join(coords.select(*PLACE, "longitude", "latitude"), PLACE, "left")


def geography_from_places(cities: DataFrame, states: DataFrame, countries: DataFrame, coords: DataFrame) -> DataFrame:
    """Geography dimension built by joining a place hierarchy to mean coordinates."""
    joined = join_city_coordinates(join_state_country(join_city_state(cities, states), countries), coords)
    return joined.select(surrogate_key(*PLACE).alias("geography_id"), *PLACE, "longitude", "latitude")


def dim_time_bounds(spark: SparkSession, start: str, as_of) -> DataFrame:
    """One-row frame with the calendar's start and end dates.

    ``as_of`` is a date text or a Column (for example an aggregate over the
    raw table). The end is one calendar year after ``as_of``.
    """
    as_of_col = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return spark.range(1).select(
        F.to_date(F.lit(start)).alias("start"), calendar_horizon(as_of_col).alias("end")
    )


def dim_time(bounds: DataFrame) -> DataFrame:
    """Calendar with one row per day in ``[start, end)`` of the one-row ``bounds``."""
    days = date_spine(bounds, name="d")
    return days.select(F.col("d").alias("date_id"), F.col("d").alias("full_date"), *calendar_parts("d"))


def fact_air_quality(stg: DataFrame, keep=()) -> DataFrame:
    """Fact table: one row per staging row with keys and AQI categories.

    No filter and no deduplication; repeated loads of a reading give repeated
    fact rows (the uniqueness assertion reports them). Stateless, so it also
    applies to a stream of staging rows. Columns named in ``keep`` are
    carried at the end.
    """
    return stg.select(
        measurement_key().alias("measurement_id"),
        geography_key().alias("geography_id"),
        date_key("measurement_date").alias("date_id"),
        "pollution_timestamp",
        "weather_timestamp",
        "measurement_date",
        "measurement_time",
        *READING_COLUMNS,
        aqi_category_us("aqi_us").alias("air_quality_category_us"),
        aqi_category_cn("aqi_cn").alias("air_quality_category_cn"),
        *keep,
    )


MART_COLUMNS = [
    "measurement_id",
    "city",
    "state",
    "country",
    "longitude",
    "latitude",
    "pollution_timestamp",
    "weather_timestamp",
    "measurement_date",
    "measurement_time",
    "aqi_us",
    "main_pollutant_us",
    "aqi_cn",
    "main_pollutant_cn",
    "air_quality_category_us",
    "air_quality_category_cn",
    "temperature",
    "pressure",
    "humidity",
    "wind_speed",
    "wind_direction",
    "weather_icon",
]


def air_quality_mart(fact: DataFrame, geo: DataFrame) -> DataFrame:
    """Reporting table: fact rows joined to their geography row.

    Names and mean coordinates come from the geography; readings and
    categories from the fact. Fact rows without a geography row (NULL state or
    country) are absent. The join strategy is left to adaptive execution,
    which broadcasts the measured geography when it is small.
    """
    g = geo.select("geography_id", *PLACE, "longitude", "latitude")
    joined = fact.join(g, "geography_id", "inner")
    return joined.select(*MART_COLUMNS)


def build_models(spark: SparkSession, raw: DataFrame, start: str = "2025-01-01", as_of=None) -> dict[str, DataFrame]:
    """All eight models over ``raw`` as lazy DataFrames, keyed by model name.

    ``as_of`` defaults to the largest load date of ``raw`` (the latest run).
    """
    stg = stg_air_quality(raw)
    cities = stg_cities(raw)
    states = stg_states(cities)
    countries = stg_countries(states)
    geo = dim_geography(stg)
    if as_of is None:
        bounds = raw.agg(F.to_date(F.lit(start)).alias("start"), calendar_horizon(F.max("load_date")).alias("end"))
    else:
        bounds = dim_time_bounds(spark, start, as_of)
    fact = fact_air_quality(stg)
    return {
        "stg_air_quality": stg,
        "stg_cities": cities,
        "stg_states": states,
        "stg_countries": countries,
        "dim_geography": geo,
        "dim_time": dim_time(bounds),
        "fact_air_quality": fact,
        "air_quality_mart": air_quality_mart(fact, geo),
    }


# Reference SQL (DuckDB) for the models over a view named air_quality_raw.
# Used by the tests to check the DataFrame plans row for row.
STG_AIR_QUALITY_SQL = r"""
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(current__pollution__ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(current__pollution__ts AS TIMESTAMPTZ) END AS pollution_timestamp,
    CASE WHEN regexp_full_match(current__weather__ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN try_cast(current__weather__ts AS TIMESTAMPTZ) END AS weather_timestamp
  FROM air_quality_raw
)
SELECT city, state, country, pollution_timestamp,
  current__pollution__aqius AS aqi_us, current__pollution__mainus AS main_pollutant_us,
  current__pollution__aqicn AS aqi_cn, current__pollution__maincn AS main_pollutant_cn,
  weather_timestamp,
  current__weather__tp AS temperature, current__weather__pr AS pressure, current__weather__hu AS humidity,
  current__weather__ws AS wind_speed, current__weather__wd AS wind_direction, current__weather__ic AS weather_icon,
  geo_longitude AS longitude, geo_latitude AS latitude,
  CAST(timezone('UTC', pollution_timestamp) AS DATE) AS measurement_date,
  strftime(timezone('UTC', pollution_timestamp), '%H:%M:%S') AS measurement_time
FROM p
"""

_KEY_NULL = "'_dbt_utils_surrogate_key_null_'"


def _sql_key(*exprs: str) -> str:
    parts = ", '-', ".join(f"coalesce(CAST({e} AS VARCHAR), {_KEY_NULL})" for e in exprs)
    return f"md5(concat({parts}))"


_SQL_CATEGORY_US = """CASE WHEN {c} BETWEEN 0 AND 50 THEN 'Good' WHEN {c} BETWEEN 51 AND 100 THEN 'Moderate'
  WHEN {c} BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups' WHEN {c} BETWEEN 151 AND 200 THEN 'Unhealthy'
  WHEN {c} BETWEEN 201 AND 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"""
_SQL_CATEGORY_CN = """CASE WHEN {c} BETWEEN 0 AND 50 THEN 'Good' WHEN {c} BETWEEN 51 AND 100 THEN 'Moderate'
  WHEN {c} BETWEEN 101 AND 150 THEN 'Lightly Polluted' WHEN {c} BETWEEN 151 AND 200 THEN 'Moderately Polluted'
  WHEN {c} BETWEEN 201 AND 300 THEN 'Heavily Polluted' ELSE 'Severely Polluted' END"""

STG_CITIES_SQL = "SELECT DISTINCT city, state, country FROM air_quality_raw"
STG_STATES_SQL = "SELECT DISTINCT state, country FROM air_quality_raw"
STG_COUNTRIES_SQL = "SELECT DISTINCT country FROM air_quality_raw"

CITY_MEAN_COORDINATES_SQL = """
SELECT city, state, country, avg(geo_longitude) AS longitude, avg(geo_latitude) AS latitude
FROM air_quality_raw GROUP BY city, state, country
"""

DIM_GEOGRAPHY_SQL = f"""
SELECT {_sql_key('city', 'state', 'country')} AS geography_id, city, state, country,
  CASE WHEN city IS NOT NULL THEN avg(geo_longitude) END AS longitude,
  CASE WHEN city IS NOT NULL THEN avg(geo_latitude) END AS latitude
FROM air_quality_raw WHERE state IS NOT NULL AND country IS NOT NULL
GROUP BY city, state, country
"""

FACT_AIR_QUALITY_SQL = f"""
WITH stg AS ({STG_AIR_QUALITY_SQL})
SELECT {_sql_key('city', 'state', 'country', 'measurement_date', 'measurement_time')} AS measurement_id,
  {_sql_key('city', 'state', 'country')} AS geography_id,
  CAST(measurement_date AS VARCHAR) AS date_id,
  pollution_timestamp, weather_timestamp, measurement_date, measurement_time,
  aqi_us, main_pollutant_us, aqi_cn, main_pollutant_cn, temperature, pressure, humidity,
  wind_speed, wind_direction, weather_icon,
  {_SQL_CATEGORY_US.format(c='aqi_us')} AS air_quality_category_us,
  {_SQL_CATEGORY_CN.format(c='aqi_cn')} AS air_quality_category_cn
FROM stg
"""

AIR_QUALITY_MART_SQL = f"""
WITH fact AS ({FACT_AIR_QUALITY_SQL}), geo AS ({DIM_GEOGRAPHY_SQL})
SELECT f.measurement_id, g.city, g.state, g.country, g.longitude, g.latitude,
  f.pollution_timestamp, f.weather_timestamp, f.measurement_date, f.measurement_time,
  f.aqi_us, f.main_pollutant_us, f.aqi_cn, f.main_pollutant_cn,
  f.air_quality_category_us, f.air_quality_category_cn,
  f.temperature, f.pressure, f.humidity, f.wind_speed, f.wind_direction, f.weather_icon
FROM fact f JOIN geo g ON f.geography_id = g.geography_id
"""

DIM_TIME_SQL = """
WITH b AS (SELECT DATE '2025-01-01' AS s, CAST(max(load_date) + INTERVAL 12 MONTH AS DATE) AS e FROM air_quality_raw),
d AS (SELECT CAST(unnest(generate_series(s, e - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE e > s)
SELECT d AS date_id, d AS full_date, CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter,
  CAST(month(d) AS BIGINT) AS month, CAST(day(d) AS BIGINT) AS day_of_month,
  CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
  dayofweek(d) IN (0, 6) AS is_weekend
FROM d
"""

MEASUREMENT_KEY_SQL = f"""
WITH stg AS ({STG_AIR_QUALITY_SQL})
SELECT city, state, country, measurement_date, measurement_time,
  {_sql_key('city', 'state', 'country', 'measurement_date', 'measurement_time')} AS measurement_id
FROM (SELECT DISTINCT city, state, country, measurement_date, measurement_time FROM stg)
"""
