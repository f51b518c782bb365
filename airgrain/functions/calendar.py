"""Calendar expressions: day spines, calendar parts and lake partition text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_spine(bounds: DataFrame, start: str = "start", end: str = "end", name: str = "date_day") -> DataFrame:
    """One row per day ``d`` with ``start <= d < end`` for each row of ``bounds``.

    ``bounds`` holds date columns ``start`` and ``end`` (usually one row
    computed by an aggregate, so nothing passes through the driver). An end on
    or before the start gives no rows.
    """
    s, e = _col(start), _col(end)
    days = F.when(e > s, F.sequence(s, F.date_sub(e, 1)))
    return bounds.select(F.explode(days).alias(name))


def calendar_horizon(as_of, months: int = 12) -> Column:
    """The date ``months`` calendar months after ``as_of`` (29 Feb gives 28 Feb)."""
    return F.add_months(_col(as_of), months)


def day_of_week(d) -> Column:
    """Day of week, 1 = Sunday through 7 = Saturday."""
    return F.dayofweek(_col(d)).cast("bigint")


def is_weekend(d) -> Column:
    """True on Saturday and Sunday, false otherwise; never NULL for a date."""
    return F.coalesce(F.dayofweek(_col(d)).isin(1, 7), F.lit(False))


def calendar_parts(d) -> list[Column]:
    """Year, quarter, month, day of month, day of week and English names."""
    c = _col(d)
    return [
        F.year(c).cast("bigint").alias("year"),
        F.quarter(c).cast("bigint").alias("quarter"),
        F.month(c).cast("bigint").alias("month"),
        F.dayofmonth(c).cast("bigint").alias("day_of_month"),
        day_of_week(c).alias("day_of_week"),
        F.date_format(c, "EEEE").alias("day_name"),
        F.date_format(c, "MMMM").alias("month_name"),
        is_weekend(c).alias("is_weekend"),
    ]


def partition_date_parts(d) -> list[Column]:
    """Zero-padded year, month and day text, the yyyyMMdd stamp and the folder path."""
    c = _col(d)
    year = F.date_format(c, "yyyy")
    month = F.date_format(c, "MM")
    day = F.date_format(c, "dd")
    return [
        year.alias("year"),
        month.alias("month"),
        day.alias("day"),
        F.date_format(c, "yyyyMMdd").alias("stamp"),
        F.concat(F.lit("year="), year, F.lit("/month="), month, F.lit("/day="), day).alias("path"),
    ]


# Reference SQL (DuckDB) for the calendar jobs over the air_quality_raw view.
DATE_SPINE_SQL = """
SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS date_day
FROM air_quality_raw
"""
CALENDAR_HORIZON_SQL = """
SELECT load_date, CAST(load_date + INTERVAL 12 MONTH AS DATE) AS horizon
FROM (SELECT DISTINCT load_date FROM air_quality_raw)
"""
PARTITION_DATE_PARTS_SQL = """
SELECT load_date, strftime(load_date, '%Y') AS year, strftime(load_date, '%m') AS month, strftime(load_date, '%d') AS day,
  strftime(load_date, '%Y%m%d') AS stamp, strftime(load_date, 'year=%Y/month=%m/day=%d') AS path
FROM (SELECT DISTINCT load_date FROM air_quality_raw)
"""
