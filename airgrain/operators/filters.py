"""Measurement filters.

The feed applies these as request parameters; here they are DataFrame
predicates, which Catalyst pushes into the Parquet scan (row-group skipping on
statistics) when the input is a stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The six standard pollutants requested when no parameter list is given.
DEFAULT_POLLUTANTS = ["pm25", "pm10", "o3", "no2", "so2", "co"]


def filter_lookback(df: DataFrame, as_of, days: int = 7, ts: str = "date_utc", include_end_day: bool = False) -> DataFrame:
    """Rows whose ``ts`` lies in the ``days`` whole UTC days before ``as_of``.

    Half-open: from ``as_of - days`` 00:00 UTC (included) to ``as_of`` 00:00
    UTC (excluded). ``include_end_day=True`` also keeps the day of ``as_of``.
    """
    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = end - dt.timedelta(days=days)
    if include_end_day:
        end = end + dt.timedelta(days=1)
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp")
    hi = F.lit(f"{end.isoformat()} 00:00:00").cast("timestamp")
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def filter_pollutants(df: DataFrame, parameters=None) -> DataFrame:
    """Rows whose ``parameter`` is one of ``parameters`` (exact, case sensitive).

    ``None`` or an empty list means the six standard pollutants.
    """
    wanted = list(parameters) if parameters else DEFAULT_POLLUTANTS
    return df.where(F.col("parameter").isin(wanted))


def filter_countries(df: DataFrame, codes=None) -> DataFrame:
    """Rows of the given country codes; ``None`` or empty keeps every row."""
    if not codes:
        return df
    return df.where(F.col("country").isin(list(codes)))


def filter_cities(df: DataFrame, names=None) -> DataFrame:
    """Rows of the given city names (exact); ``None`` or empty keeps every row."""
    if not names:
        return df
    return df.where(F.col("city").isin(list(names)))


def filter_has_geo(df: DataFrame, coordinates: str = "coordinates") -> DataFrame:
    """Rows whose coordinates struct has both latitude and longitude."""
    c = F.col(coordinates)
    return df.where(c.isNotNull() & c["latitude"].isNotNull() & c["longitude"].isNotNull())


# Reference SQL (DuckDB) for the filters with their production parameters.
FILTER_LOOKBACK_SQL = """
SELECT * FROM measurements
WHERE date_utc >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND date_utc < TIMESTAMPTZ '2025-03-08 00:00:00+00'
"""
FILTER_POLLUTANTS_SQL = "SELECT * FROM measurements WHERE parameter IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co')"
FILTER_COUNTRIES_SQL = "SELECT * FROM measurements WHERE country IN ('XA', 'XG')"
FILTER_CITIES_SQL = "SELECT * FROM measurements WHERE city IN ('Marenhold', 'Kessmere')"
FILTER_HAS_GEO_SQL = """
SELECT * FROM measurements
WHERE coordinates IS NOT NULL AND coordinates.latitude IS NOT NULL AND coordinates.longitude IS NOT NULL
"""
