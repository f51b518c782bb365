"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``
(air_quality_raw, city_responses, place_responses, measurement_pages,
measurements). Jobs that write (lakes, tables, stream checkpoints) write
under a new folder below the session's shared checkpoint directory and return
what they read back, so the result reflects the written data. Parameters
(days, run dates, lists) are keyword arguments with the production defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from airgrain import schemas
from airgrain.functions.aqi import aqi_category_cn as _aqi_cn
from airgrain.functions.aqi import aqi_category_us as _aqi_us
from airgrain.functions.calendar import calendar_horizon as _horizon
from airgrain.functions.calendar import date_spine as _date_spine
from airgrain.functions.calendar import partition_date_parts as _date_parts
from airgrain.functions.keys import surrogate_key
from airgrain.functions.timestamps import parse_utc_timestamp as _parse_ts
from airgrain.functions.timestamps import strict_utc_text
from airgrain.operators import filters, normalize, proximity, quality, relational, reports
from airgrain.plans import daily, feed, incremental, models, uniqueness, warehouse
from airgrain.session import delete_created_path, workspace
from airgrain.sinks import hours, lake, writers
from airgrain.sources import pages, places, replay, snapshots
from airgrain.sources.tables import read_table
from airgrain.streaming import dedup, loads

WAREHOUSE_START = "2025-01-01"
PLACE = models.PLACE
STREAM_FILES = 1000  # in a micro-batch


def _side_output(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Write a secondary result (rejects, reports, child rows) under a new folder; returns it."""
    path = workspace(spark, name)
    df.write.mode("overwrite").parquet(path)
    return path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "air_quality_raw")


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "measurements")


def _models(spark: SparkSession, tables_dir: str, as_of=None) -> dict[str, DataFrame]:
    built = models.build_models(spark, _raw(spark, tables_dir), start=WAREHOUSE_START, as_of=as_of)
    built["dim_geography"] = _stored_geography(spark, built["dim_geography"])
    return built | {"air_quality_mart": models.air_quality_mart(built["fact_air_quality"], built["dim_geography"])}


def _stored_geography(spark: SparkSession, geography: DataFrame) -> DataFrame:
    """Once stored, the geography's size is known before joins are planned.

    So the fact isn't shuffled only to find that the geography can be broadcast.
    """
    return spark.read.parquet(_side_output(spark, geography, "geography"))


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = models.stg_air_quality(_raw(spark, tables_dir))
    return models.air_quality_mart(models.fact_air_quality(stg), _stored_geography(spark, models.dim_geography(stg)))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fact_air_quality(models.stg_air_quality(_raw(spark, tables_dir)))


# --- models -----------------------------------------------------------------


def stg_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the raw snapshots, published as a temporary view."""
    stg = models.stg_air_quality(_raw(spark, tables_dir))
    writers.materialize_view(stg, "stg_air_quality")
    return stg


def stg_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (city, state, country) of the raw table, published as a view."""
    cities = models.stg_cities(_raw(spark, tables_dir))
    writers.materialize_view(cities, "stg_cities")
    return cities


def stg_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Distinct (state, country) of the cities equals that of the raw rows;
    # planning it straight from the scan needs one aggregate, not two.
    """Distinct (state, country) of the cities, published as a view."""
    states = models.stg_states(_raw(spark, tables_dir))
    writers.materialize_view(states, "stg_states")
    return states


def stg_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct countries of the states, published as a view."""
    countries = models.stg_countries(_raw(spark, tables_dir))
    writers.materialize_view(countries, "stg_countries")
    return countries


def _replace_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = workspace(spark, name)
    writers.materialize_table(df, name, path=path, descriptions=warehouse.DESCRIPTIONS)
    return spark.table(name)


def dim_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography dimension, stored as a table replaced in full."""
    geo = models.dim_geography(models.stg_air_quality(_raw(spark, tables_dir)))
    return _replace_table(spark, geo, "dim_geography")


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar from 2025-01-01 to one year after the latest load day, stored as a table."""
    built = models.build_models(spark, _raw(spark, tables_dir), start=WAREHOUSE_START)
    return _replace_table(spark, built["dim_time"], "dim_time")


def fact_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table over the whole raw table, stored as a table replaced in full."""
    return _replace_table(spark, _fact(spark, tables_dir), "fact_air_quality")


def air_quality_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting mart (fact joined to geography), stored as a table replaced in full."""
    return _replace_table(spark, _mart(spark, tables_dir), "air_quality_mart")


def air_quality_mart_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart as a lazy plan (no table written); the flagship query."""
    return _mart(spark, tables_dir)


def city_mean_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean longitude and latitude per city over the whole snapshot history."""
    return models.city_mean_coordinates(_raw(spark, tables_dir))


def geography_from_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geography of the crawled cities joined to the snapshot history's mean coordinates."""
    crawl = places.crawl_places(read_table(spark, tables_dir, "place_responses"))
    coords = models.city_mean_coordinates(_raw(spark, tables_dir))
    return models.geography_from_places(crawl["cities"], crawl["states"], crawl["countries"], coords)


# --- keys, categories, calendar -----------------------------------------------


def geography_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate key of every distinct city, state and country."""
    cities = models.stg_cities(_raw(spark, tables_dir))
    return cities.select(*PLACE, surrogate_key(*PLACE).alias("geography_id"))


def measurement_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate key of every distinct city and reading second."""
    stg = models.stg_air_quality(_raw(spark, tables_dir))
    cols = [*PLACE, "measurement_date", "measurement_time"]
    keyed = stg.select(*cols).distinct()
    return keyed.select(*cols, surrogate_key(*PLACE, F.col("measurement_date").cast("string"), "measurement_time").alias("measurement_id"))


def aqi_category_us(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US AQI category of every distinct US index value, NULL included."""
    values = _raw(spark, tables_dir).select(F.col("current__pollution__aqius").alias("aqi")).distinct()
    return values.select("aqi", _aqi_us("aqi").alias("category"))


def aqi_category_cn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """China AQI category of every distinct China index value, NULL included."""
    values = _raw(spark, tables_dir).select(F.col("current__pollution__aqicn").alias("aqi")).distinct()
    return values.select("aqi", _aqi_cn("aqi").alias("category"))


def parse_utc_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient parse of every pollution timestamp, with whether the strict form accepts it."""
    text = F.col("current__pollution__ts")
    return _raw(spark, tables_dir).select(
        "row_id", text.alias("ts_text"), _parse_ts(text).alias("parsed"), strict_utc_text(text).alias("strict_ok")
    )


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day from the first load day to the last one."""
    bounds = _raw(spark, tables_dir).agg(F.min("load_date").alias("start"), F.date_add(F.max("load_date"), 1).alias("end"))
    return _date_spine(bounds, "start", "end", "date_day")


def calendar_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each load day, the date one calendar year later."""
    days = _raw(spark, tables_dir).select("load_date").distinct()
    return days.select("load_date", _horizon("load_date").alias("horizon"))


def partition_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-padded year, month, day, stamp and folder path of each load day."""
    days = _raw(spark, tables_dir).select("load_date").distinct()
    return days.select("load_date", *_date_parts("load_date"))


# --- top-1 per group -----------------------------------------------------------


def latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest pollution timestamp text per city, compared as text."""
    return relational.latest_per_city(_raw(spark, tables_dir))


def first_city_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest city name per state and country, NULL before any name."""
    return relational.first_city_per_state(_raw(spark, tables_dir))


def first_state_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest state name per country, NULL before any name."""
    return relational.first_state_per_country(_raw(spark, tables_dir))


# --- quality --------------------------------------------------------------------


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact measurement ids held by more than one row, with their counts."""
    return quality.check_unique(_fact(spark, tables_dir), "measurement_id")


def check_unique_by_day(spark: SparkSession, tables_dir: str, day: str = "2025-03-01") -> DataFrame:
    """Fact measurement ids held by more than one row up to a load day, from the state of the day before and the day's ids."""
    raw, fact_root, state_root = _raw(spark, tables_dir), workspace(spark, "fact-days"), workspace(spark, "uniqueness")
    incremental.write_fact_days(raw.where(F.col("load_date") < F.lit(day).cast("date")), fact_root)
    uniqueness.start(spark, fact_root, state_root)
    incremental.write_fact_days(_raw_on(spark, tables_dir, day), fact_root)
    return uniqueness.add_day(spark, fact_root, state_root, day)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows without a date id."""
    return quality.check_not_null(_fact(spark, tables_dir), "date_id", keep=["measurement_id", "geography_id", "date_id"])


def check_foreign_key(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-31") -> DataFrame:
    """Fact rows whose geography or date id has no dimension row."""
    built = _models(spark, tables_dir, as_of=as_of)
    fact = built["fact_air_quality"]
    geo = quality.check_foreign_key(fact, built["dim_geography"], "geography_id")
    day = quality.check_foreign_key(fact, built["dim_time"], "date_id", cast="date")
    return geo.unionByName(day)


def quality_report(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-31") -> DataFrame:
    """The ten assertions over the models, with failure counts."""
    return quality.quality_report(_models(spark, tables_dir, as_of=as_of))


def build_warehouse(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-31") -> DataFrame:
    """Rebuild every model from the raw table, then report the ten assertions."""
    root = workspace(spark, "warehouse")
    built = warehouse.build_warehouse(spark, _raw(spark, tables_dir), root, start=WAREHOUSE_START, as_of=as_of)
    return built["report"]


# --- reports --------------------------------------------------------------------


def daily_city_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, mean and maximum AQI per city and day of the mart."""
    return reports.daily_city_aqi(_mart(spark, tables_dir))


def country_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows per country, day and US AQI category."""
    return reports.country_category_mix(_mart(spark, tables_dir))


def top_cities_by_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cities with the highest US AQI on each day."""
    return reports.top_cities_by_aqi(_mart(spark, tables_dir), k=5)


def approx_aqi_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of US AQI per city."""
    return reports.approx_aqi_quantiles(_mart(spark, tables_dir))


def approx_distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct reporting cities per load day."""
    return reports.approx_distinct_cities(_raw(spark, tables_dir))


def measurement_value_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, sentinel, negative and valid values per pollutant and unit."""
    return reports.measurement_value_flags(_measurements(spark, tables_dir))


def aqi_by_wind_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US AQI per country and wind-speed band."""
    return reports.aqi_by_wind_band(_mart(spark, tables_dir))


def city_reporting_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last load day, days reported and days missing per city."""
    return reports.city_reporting_coverage(_raw(spark, tables_dir))


def hourly_pollutant_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean concentration per station, pollutant and unit, refetched copies dropped."""
    return reports.hourly_pollutant_means(_measurements(spark, tables_dir))


def latest_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent reading of each station and pollutant."""
    return reports.latest_per_location(_measurements(spark, tables_dir))


# --- measurement filters, order and pages -----------------------------------------


def filter_lookback(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-08", days: int = 7) -> DataFrame:
    """Measurements read in the seven UTC days before the run date."""
    return filters.filter_lookback(_measurements(spark, tables_dir), as_of, days)


def filter_pollutants(spark: SparkSession, tables_dir: str, parameters=None) -> DataFrame:
    """Measurements of the requested pollutants (the six standard ones by default)."""
    return filters.filter_pollutants(_measurements(spark, tables_dir), parameters)


def filter_countries(spark: SparkSession, tables_dir: str, codes=("XA", "XG")) -> DataFrame:
    """Measurements of the requested countries."""
    return filters.filter_countries(_measurements(spark, tables_dir), codes)


def filter_cities(spark: SparkSession, tables_dir: str, names=("Marenhold", "Kessmere")) -> DataFrame:
    """Measurements of the requested cities."""
    return filters.filter_cities(_measurements(spark, tables_dir), names)


def filter_has_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements that carry both coordinates."""
    return filters.filter_has_geo(_measurements(spark, tables_dir))


def order_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements numbered in reading-time order with a fixed tie-break."""
    return relational.order_by_time(_measurements(spark, tables_dir))


def page_slice(spark: SparkSession, tables_dir: str, limit: int = 10000, page: int = 3) -> DataFrame:
    """One page of the time-ordered measurements."""
    return relational.page_slice(_measurements(spark, tables_dir), limit=limit, page=page)


def stored_page(spark: SparkSession, tables_dir: str, limit: int = 10000, page: int = 3) -> DataFrame:
    """One page of the measurements from a store by reading hour, loaded month by month."""
    rows, path = _measurements(spark, tables_dir), workspace(spark, "measurements-by-hour")
    month = F.date_format("ingestion_timestamp", "yyyy-MM")
    for (load,) in rows.select(month).distinct().collect():  # one row a month
        hours.add_load(rows.where(month.eqNullSafe(load)), path, load or "undated")
    return hours.stored_page(spark, path, limit=limit, page=page)


def union_loads(spark: SparkSession, tables_dir: str, cutoff: str = "2025-02-01 00:00:00") -> DataFrame:
    """An older load without ``location_id`` and a newer load with it, combined by name."""
    m = _measurements(spark, tables_dir)
    before = F.col("ingestion_timestamp") < F.lit(cutoff).cast("timestamp")
    older = m.where(before).drop("location_id")
    newer = m.where(~before)
    return relational.union_loads(older, newer).select(*schemas.MEASUREMENT_COLUMNS)


def flatten_structs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements with nested columns flattened to parent__child names."""
    return normalize.flatten_structs(_measurements(spark, tables_dir))


# --- city documents -------------------------------------------------------------


def _city_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.city_documents(read_table(spark, tables_dir, "city_responses"))


def flatten_geo_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point flattening of each city document's location."""
    docs = _city_docs(spark, tables_dir)
    marked = docs.select(
        "response_id",
        "location",
        F.col("location.type").alias("location_type"),
        normalize.usable_point(F.col("location")).alias("location_removed"),
    )
    flat = normalize.flatten_geo_point(marked, "location")
    return flat.select("response_id", "location_type", "geo_longitude", "geo_latitude", "location_removed")


def drop_columns(spark: SparkSession, tables_dir: str, names=("forecasts",)) -> DataFrame:
    """Top-level field names of each city document without the removed ones."""
    docs = _city_docs(spark, tables_dir)
    return docs.select("response_id", normalize.drop_keys(F.col("data_keys"), names).alias("kept_fields"))


def primitives_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the normalised city documents with scalar columns first; the order of the stored table's columns."""
    docs = _city_docs(spark, tables_dir).select("city", "state", "country", "location", "current")
    normalised = normalize.flatten_geo_point(docs, "location")
    ordered = spark.read.parquet(_side_output(spark, normalize.primitives_first(normalised), "city-documents"))
    rows = [(i + 1, c) for i, c in enumerate(ordered.columns)]
    schema = StructType([StructField("position", LongType(), False), StructField("column_name", StringType(), False)])
    return spark.createDataFrame(rows, schema)


def split_child_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of non-point locations as a child table."""
    docs = _city_docs(spark, tables_dir).select("response_id", "location")
    kept = normalize.flatten_geo_point(docs, "location").where(F.col("location").isNotNull())
    return normalize.child_tables(kept, "response_id")["location__coordinates"].drop("parent")


def extract_city_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat snapshot rows of the stored city responses.

    Rejected responses and documents go to a quarantine folder with their
    reason, kept non-point locations to a child table, and the rows are landed
    in the lake under the UTC day they were fetched.
    """
    out = snapshots.extract_city_snapshots(read_table(spark, tables_dir, "city_responses"), reuse=True)
    _side_output(spark, out["rejects"], "quarantine")
    _side_output(spark, out["locations"], "locations")
    rows = out["rows"]
    lake.land_daily_partitions(daily.as_raw_rows(rows), workspace(spark, "lake"))
    return rows.drop("fetched_at")


def crawl_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities of the stored crawl; unusable responses are written to a report folder."""
    crawl = places.crawl_places(read_table(spark, tables_dir, "place_responses"))
    _side_output(spark, crawl["rejects"], "place-rejects")
    return crawl["cities"].select("country", "state", "city")


def rest_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup of every crawled state's cities, sent again to the stored responses."""
    return replay.replay_city_lookups(read_table(spark, tables_dir, "place_responses"))


def crawl_city_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest snapshot of every city of the stored crawl; cities without one are written to a report folder.

    Stored responses answer every request. ``sources.crawl.crawl`` sends the
    requests to the live service and stores responses of the same shape.
    """
    cities = places.crawl_places(read_table(spark, tables_dir, "place_responses"))["cities"]
    found = snapshots.latest_city_snapshots(cities, read_table(spark, tables_dir, "city_responses"))
    found = spark.read.parquet(_side_output(spark, found, "city-snapshots"))
    _side_output(spark, found.where(F.col("response_id").isNull()).select(*PLACE), "cities-without-snapshot")
    return found


# --- measurement feed -------------------------------------------------------------


def unwrap_page_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per result of every stored page; pages without the envelope go to a rejects folder."""
    out = pages.unwrap_page_envelope(read_table(spark, tables_dir, "measurement_pages"))
    _side_output(spark, out["rejects"], "page-rejects")
    return out["rows"].select("response_id", "position", "location_id", "parameter", "value", "date_utc_text")


def extract_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of the stored feed pages, walked run by run.

    Malformed stopping pages are written to a report folder, and the rows are
    appended to a stored measurement table in the declared ten-column shape.
    """
    out = pages.extract_measurements(read_table(spark, tables_dir, "measurement_pages"))
    _side_output(spark, out["malformed"], "malformed-pages")
    writers.write_append(normalize.measurements_to_stored(out["rows"]), workspace(spark, "measurements"))
    return out["rows"]


def load_measurement_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every stored extract run to one measurement table; rows loaded and table size per run.

    Malformed pages that ended a run are written to a report folder.
    """
    pages_table = read_table(spark, tables_dir, "measurement_pages")
    out = feed.load_measurement_feed(spark, pages_table, workspace(spark, "measurement-feed"))
    _side_output(spark, out["malformed"], "malformed-pages")
    return out["runs"]


def store_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted measurements written as the declared stored table and read back."""
    rows = pages.extract_measurements(read_table(spark, tables_dir, "measurement_pages"))["rows"]
    stored = normalize.measurements_to_stored(rows)
    descriptions = {
        "location": "Station name",
        "parameter": "Pollutant code",
        "value": "Concentration in unit",
        "unit": "Unit of value",
        "city": "City of the station",
        "country": "Country code of the station",
        "coordinates": "Station position (latitude, longitude)",
        "date_utc": "Reading instant, UTC",
        "date_local": "Station wall-clock time of the reading",
        "ingestion_timestamp": "When the page was fetched, UTC",
    }
    name = "stored_measurements"
    writers.write_declared_table(stored, name, schemas.STORED_MEASUREMENTS_SCHEMA, path=workspace(spark, name),
                                 descriptions=descriptions)
    return spark.table(name)


def late_data_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored measurement table and keep each reading's first arrival."""
    from airgrain.session import table_path
    from airgrain.sources.tables import stream_path

    source = stream_path(spark, table_path(tables_dir, "measurements"))
    target, checkpoint = workspace(spark, "measurements-dedup"), workspace(spark, "measurements-dedup-checkpoint")
    dedup.late_data_reload(spark, source, target, checkpoint, max_files_per_trigger=STREAM_FILES)
    dedup.late_data_reload(spark, source, target, checkpoint)  # a restart finds nothing new
    return dedup.read_deduplicated(spark, target)


def aqi_against_measured_pm25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city day's mean US AQI beside the PM2.5 measured within 25 km of the city."""
    geography = models.dim_geography(models.stg_air_quality(_raw(spark, tables_dir)))
    return proximity.aqi_against_measured_pm25(daily_city_aqi(spark, tables_dir), geography, _measurements(spark, tables_dir))


def unhealthy_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's unbroken runs of days with an unhealthy US AQI or worse."""
    return reports.unhealthy_episodes(daily_city_aqi(spark, tables_dir))


def merge_city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a city's name in the raw table with the city's main spelling."""
    return reports.merge_city_spellings(_raw(spark, tables_dir))


def station_daily_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings per station, pollutant and UTC day, and how many were above the pollutant's threshold."""
    return reports.station_daily_exceedance(_measurements(spark, tables_dir))


# --- lake and loads ----------------------------------------------------------------


def _landed_lake(spark: SparkSession, tables_dir: str) -> str:
    return lake.land_daily_partitions(_raw(spark, tables_dir), workspace(spark, "lake"))


def land_daily_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows landed in the lake by load day (twice, to show replacement), read back."""
    root = workspace(spark, "lake")
    raw = _raw(spark, tables_dir)
    lake.land_daily_partitions(raw, root)
    lake.land_daily_partitions(raw, root)  # writing the same days again replaces them
    return lake.read_lake(spark, root)


def scan_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table read with its declared schema."""
    from airgrain.session import table_path
    from airgrain.sources.tables import scan_raw as _scan

    return _scan(spark, table_path(tables_dir, "air_quality_raw"))


def scan_daily_partition(spark: SparkSession, tables_dir: str, day: str = "2025-02-10", lake_root: str | None = None) -> DataFrame:
    """One load day read from its folder only, in the lake at ``lake_root``; without one, the raw rows are landed first."""
    return lake.scan_daily_partition(spark, lake_root or _landed_lake(spark, tables_dir), day)


def load_daily_append(
    spark: SparkSession, tables_dir: str, days=("2025-02-10", "2025-02-11"), lake_root: str | None = None
) -> DataFrame:
    """Lake days appended to an empty raw table, read back; without a lake at ``lake_root``, the raw rows are landed first."""
    root = lake_root or _landed_lake(spark, tables_dir)
    target = workspace(spark, "raw-table")
    loaded = [(day, lake.load_daily_append(spark, root, day, target)) for day in days]
    _side_output(spark, spark.createDataFrame(loaded, "load_day string, rows bigint"), "loaded-days")
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(target)


def _raw_on(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    return _raw(spark, tables_dir).where(F.col("load_date") == F.lit(day).cast("date"))


def write_replace(spark: SparkSession, tables_dir: str, format: str = "json") -> DataFrame:
    """A day written and then replaced by the next day, read back."""
    target = workspace(spark, "landed")
    writers.write_replace(_raw_on(spark, tables_dir, "2025-01-15"), target, format)
    writers.write_replace(_raw_on(spark, tables_dir, "2025-01-16"), target, format)
    return writers.read_landed(spark, target, schemas.RAW_SCHEMA, format)


def write_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A day written and the next day appended twice, read back."""
    target = workspace(spark, "appended")
    writers.write_append(_raw_on(spark, tables_dir, "2025-01-15"), target)
    writers.write_append(_raw_on(spark, tables_dir, "2025-01-16"), target)
    writers.write_append(_raw_on(spark, tables_dir, "2025-01-16"), target)
    return spark.read.schema(schemas.RAW_SCHEMA).parquet(target)


def write_destination(spark: SparkSession, tables_dir: str, kind: str = "TaBlE") -> DataFrame:
    """Rows of one country sent to a destination chosen by a case-insensitive kind."""
    rows = _measurements(spark, tables_dir).where(F.col("country") == "XN")
    path = workspace(spark, "measurements_xn")
    name = path.rsplit("/", 1)[1].replace("-", "_")  # a table of this run's own
    writers.write_destination(rows, kind, name if kind.lower() == "table" else path, table_path=path)
    if kind.lower() == "table":
        return spark.table(name)
    return spark.read.schema(schemas.MEASUREMENTS_SCHEMA).parquet(path)


def write_run_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs written side by side; the first run read back."""
    root = workspace(spark, "runs")
    raw = _raw(spark, tables_dir)
    writers.write_run_snapshot(raw.where(F.col("load_date") <= F.lit("2025-01-31").cast("date")), root, "r1")
    writers.write_run_snapshot(raw.where(F.col("load_date") <= F.lit("2025-02-28").cast("date")), root, "r2")
    return writers.read_run_snapshot(spark, root, schemas.RAW_SCHEMA, "r1")


def apply_retention(spark: SparkSession, tables_dir: str, as_of: str = "2025-03-31", days: int = 30) -> DataFrame:
    """Land the raw rows, expire day folders 30 days old or more, and return what is kept.

    The expired days (with row counts) are reported; their folders are
    removed because this run created the lake.
    """
    root = _landed_lake(spark, tables_dir)
    split = writers.apply_retention(lake.read_lake(spark, root), as_of, days)
    report = spark.read.parquet(_side_output(spark, split["expired"], "expired-days"))  # before the folders go
    expired_days = [r["load_date"] for r in report.select("load_date").collect()]
    for d in expired_days:
        delete_created_path(spark, f"{root}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}", created_by_this_run=True)
    return lake.read_lake(spark, root).select(*schemas.RAW_COLUMNS)


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written to the lake and to the measurement table, counted by the writes."""
    from pyspark.sql import Observation

    lake_obs = Observation("lake_rows")
    lake.land_daily_partitions(_raw(spark, tables_dir), workspace(spark, "lake"), observation=lake_obs)
    path = workspace(spark, "measurements-table")

    def to_table(d: DataFrame) -> None:
        d.write.mode("overwrite").format("parquet").option("path", path).saveAsTable("loaded_measurements")

    measured = writers.counted_write(_measurements(spark, tables_dir), to_table, "measurement_rows")
    rows = [("air_quality_raw", int(lake_obs.get["rows"])), ("measurements", measured)]
    schema = StructType([StructField("table", StringType(), False), StructField("rows", LongType(), False)])
    return spark.createDataFrame(rows, schema)


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the raw table from the lake as a restartable stream, days arriving in order."""
    raw = _raw(spark, tables_dir)
    root, target, checkpoint = workspace(spark, "lake"), workspace(spark, "raw-stream"), workspace(spark, "raw-stream-checkpoint")
    for wave in _arrival_waves(raw):
        lake.land_daily_partitions(wave, root)
        loads.incremental_load(spark, root, target, checkpoint)
    loads.incremental_load(spark, root, target, checkpoint)  # nothing new: adds nothing
    return loads.read_target(spark, target, schemas.RAW_SCHEMA)


def streaming_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table built incrementally from the lake stream, over several runs."""
    raw = _raw(spark, tables_dir)
    root, target, checkpoint = workspace(spark, "lake"), workspace(spark, "fact-stream"), workspace(spark, "fact-stream-checkpoint")
    for wave in _arrival_waves(raw):
        lake.land_daily_partitions(wave, root)
        loads.streaming_fact(spark, root, target, checkpoint)
    loads.streaming_fact(spark, root, target, checkpoint)
    fact_schema = _fact(spark, tables_dir).schema
    return loads.read_target(spark, target, fact_schema)


def _arrival_waves(raw: DataFrame, waves: int = 2) -> list[DataFrame]:
    """The raw rows split by load day into ``waves`` consecutive, disjoint spans.

    Landing the spans one after another makes the lake grow the way daily
    loads do: each landing adds new day folders and never rewrites a day a
    stream has already consumed.
    """
    b = raw.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi")).first()
    if b["lo"] is None:
        return []
    span = (b["hi"] - b["lo"]).days
    cuts = [b["lo"] + dt.timedelta(days=span * (i + 1) // waves) for i in range(waves)]
    out, prev = [], None
    for cut in cuts:
        day = F.col("load_date")
        cond = day <= F.lit(cut.isoformat()).cast("date")
        if prev is not None:
            cond = cond & (day > F.lit(prev.isoformat()).cast("date"))
        out.append(raw.where(cond))
        prev = cut
    return out


def daily_run(spark: SparkSession, tables_dir: str, day: str = "2025-03-01") -> DataFrame:
    """Run one day end to end, starting from the raw rows loaded before it; the assertion report is stored."""
    d = dt.date.fromisoformat(day)
    # The raw table before the run: the stored rows loaded before the day,
    # read in place; the run appends its day under a new folder.
    history = _raw(spark, tables_dir).where(F.col("load_date") < F.lit(day).cast("date"))
    raw_root, lake_root, wh_root = workspace(spark, "raw-days"), workspace(spark, "lake"), workspace(spark, "warehouse")
    responses = read_table(spark, tables_dir, "city_responses")
    out = daily.daily_run(spark, responses, d, lake_root, raw_root, wh_root, start=WAREHOUSE_START, prefix="daily_",
                          history=history)
    _side_output(spark, out["report"], "assertions")
    return out["counts"]


def daily_run_incremental(spark: SparkSession, tables_dir: str, day: str = "2025-03-01") -> DataFrame:
    """Run one day end to end, changing only that day's part of the stored tables; the assertion report is stored."""
    history = _raw(spark, tables_dir).where(F.col("load_date") < F.lit(day).cast("date"))
    fact_root, state_root = workspace(spark, "fact-days"), workspace(spark, "geography-sums")
    incremental.backfill(spark, history, fact_root, state_root)
    out = incremental.daily_run_incremental(
        spark, read_table(spark, tables_dir, "city_responses"), day, workspace(spark, "lake"), workspace(spark, "raw-days"),
        fact_root, state_root, workspace(spark, "warehouse"), start=WAREHOUSE_START, prefix="incremental_", history=history,
    )
    _side_output(spark, out["report"], "assertions")
    return out["counts"]
