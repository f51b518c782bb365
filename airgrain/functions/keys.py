"""Surrogate keys: MD5 of the dash-joined text of several fields.

Each field is rendered as text and a NULL is written as a fixed sentinel, so
the key itself is never NULL. Dates render as ``yyyy-MM-dd``. Because the
separator may also occur inside names, ``(a-b, c)`` and ``(a, b-c)`` share a
key; the quality checks report such collisions rather than hiding them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside the hashed string.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*cols) -> Column:
    """Lowercase hex MD5 of the fields joined with ``-``, NULLs as the sentinel."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws(SEPARATOR, *parts))



def geography_key(city="city", state="state", country="country") -> Column:
    """Surrogate key of a city: MD5 over city, state and country."""
    return surrogate_key(city, state, country)


def measurement_key(city="city", state="state", country="country", date="measurement_date",
                    time="measurement_time") -> Column:
    """Surrogate key of a reading: MD5 over the place, the UTC date as text and the time."""
    d = F.col(date) if isinstance(date, str) else date
    return surrogate_key(city, state, country, d.cast("string"), time)


def date_key(date="measurement_date") -> Column:
    """The date as ``yyyy-MM-dd`` text (NULL stays NULL)."""
    d = F.col(date) if isinstance(date, str) else date
    return d.cast("string")


# Reference SQL (DuckDB) for the key jobs over the air_quality_raw view.
_NULL_TEXT = f"'{NULL_SENTINEL}'"
GEOGRAPHY_KEY_SQL = f"""
SELECT city, state, country,
  md5(concat_ws('-', coalesce(city, {_NULL_TEXT}), coalesce(state, {_NULL_TEXT}), coalesce(country, {_NULL_TEXT}))) AS geography_id
FROM (SELECT DISTINCT city, state, country FROM air_quality_raw)
"""
