"""City air quality beside what stations nearby measured.

Positions are matched through a grid of cubes around the globe's centre. Two
points at most ``max_km`` apart along the surface are no further apart in a
straight line, so a cube's cities meet the positions in it and close around it.
The grid needs no special case at the poles or at ±180 degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrain.operators.reports import first_arrivals
from airgrain.plans.models import PLACE

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface of a sphere between two positions in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _axes(lat: str, lon: str) -> list[Column]:
    """A position in km from the globe's centre."""
    a, o = F.radians(lat), F.radians(lon)
    return [EARTH_KM * axis for axis in (F.cos(a) * F.cos(o), F.cos(a) * F.sin(o), F.sin(a))]


def positions_near_cities(cities: DataFrame, positions: DataFrame, max_km: float) -> DataFrame:
    """Pairs of a city and a position (``at_latitude``, ``at_longitude``) at most ``max_km`` apart, with all columns.

    A city lies in one cube, and a position goes to every cube it may reach.
    """
    edge, reach = 2 * max_km, 1.001 * max_km  # no pair may be lost to rounding
    names = ["_x", "_y", "_z"]
    around = positions
    for name, axis in zip(names, _axes("at_latitude", "at_longitude"), strict=True):
        around = around.withColumn(name, F.explode(F.sequence(F.floor((axis - reach) / edge), F.floor((axis + reach) / edge))))
    placed = cities.select("*", *[F.floor(axis / edge).alias(n) for n, axis in zip(names, _axes("latitude", "longitude"), strict=True)])
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("at_latitude"), F.col("at_longitude"))
    return placed.join(around, names).where(distance <= max_km).drop(*names)


def aqi_against_measured_pm25(daily: DataFrame, geography: DataFrame, measurements: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Each city day's mean US AQI with the PM2.5 that stations within ``max_km`` measured on that UTC day.

    ``daily`` are the rows of ``reports.daily_city_aqi``. Of a reading that was
    fetched again the first arrival counts, if its value is not negative. City
    days without a reading nearby give no row. Readings are summed up per
    station, position and day, and a position meets a city once with all its
    days of a year. As a city meets all positions in one cube, its days are
    summed up where they are joined, and what is shuffled grows with the cities
    and the stations, not with their pairs. A station that moved within a day
    counts at the first of its positions near the city.
    """
    wanted = ["value", "unit", "latitude", "longitude"]
    readings = first_arrivals(measurements.where(F.col("parameter") == "pm25"), columns=wanted).where(
        (F.col("unit") == "µg/m³") & (F.col("value") >= 0) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    by_day = readings.groupBy(
        "location_id",
        F.col("latitude").alias("at_latitude"),
        F.col("longitude").alias("at_longitude"),
        F.to_date("date_utc").alias("measurement_date"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    position = ["at_latitude", "at_longitude"]
    earlier = Window.partitionBy("location_id", "measurement_date").orderBy(*position).rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.withColumn("earlier", F.collect_list(F.struct(*position)).over(earlier))
    by_position = by_day.groupBy("location_id", *position, F.year("measurement_date")).agg(
        F.collect_list(F.struct("measurement_date", "n", "total", "earlier")).alias("days")
    )
    placed = geography.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    near = positions_near_cities(placed.select(*PLACE, "latitude", "longitude"), by_position.select(*position, "days"), max_km)
    near = near.select(*PLACE, "latitude", "longitude", F.inline("days"))
    counted = F.exists("earlier", lambda at: great_circle_km(
        F.col("latitude"), F.col("longitude"), at["at_latitude"], at["at_longitude"]) <= max_km)
    measured = near.groupBy(*PLACE, "measurement_date").agg(
        F.count_if(~counted).alias("stations"),
        F.sum("n").alias("readings"),
        (F.sum("total") / F.sum("n")).alias("avg_pm25"),
    )
    rated = daily.where(F.col("avg_aqi_us").isNotNull()).select(*PLACE, "measurement_date", "avg_aqi_us")
    return rated.join(measured, [*PLACE, "measurement_date"]).select(
        *PLACE, "measurement_date", "avg_aqi_us", "stations", "readings", "avg_pm25"
    )
