"""The place hierarchy (countries, states, cities) from stored list responses.

A crawl stores every list response before decoding it, so a stopped crawl
resumes from what is stored and never fetches a level again. Decoding is
native Spark over the ``body`` column: ``from_json`` with a declared schema,
then ``inline`` of the ``data`` array. Each level keeps only children of
parents listed by the level above (left semi joins; the parent sides are one
row per place and adaptive execution broadcasts them when measured small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.schemas import PLACE_LIST_BODY
from airgrain.session import prepare


def usable_place_responses(responses: DataFrame) -> DataFrame:
    """Responses with HTTP 200 whose JSON body reports success, with parsed ``data``."""
    prepare(responses.sparkSession)
    parsed = responses.select("*", F.from_json(F.col("body"), PLACE_LIST_BODY).alias("_doc"))
    ok = (F.col("status") == 200) & F.coalesce(F.col("_doc.status") == F.lit("success"), F.lit(False))
    return parsed.where(ok)


def place_response_rejects(responses: DataFrame) -> DataFrame:
    """Unusable responses with their level, parameters, status and a reason."""
    parsed = responses.select("*", F.from_json(F.col("body"), PLACE_LIST_BODY).alias("_doc"))
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(F.col("_doc").isNull() | F.col("_doc.status").isNull(), F.lit("invalid_body"))
        .when(F.col("_doc.status") != F.lit("success"), F.lit("api_status"))
    )
    return parsed.select("response_id", "level", "country", "state", "status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def inherit_parent_keys(df: DataFrame, children: str, fields: list[str], prefix: str | None = None) -> DataFrame:
    """One row per element of the array of structs ``children``, carrying the parent's ``fields``.

    With ``prefix`` the carried fields are named ``_<prefix>_<field>``; by
    default they keep their names.
    """
    carried = [F.col(f).alias(f"_{prefix}_{f}" if prefix else f) for f in fields]
    return df.select(*carried, F.inline(children))


def source_countries(responses: DataFrame) -> DataFrame:
    """Country names listed by countries-level responses (one row per element)."""
    ok = usable_place_responses(responses.where(F.col("level") == "countries"))
    return ok.select(F.inline("_doc.data")).select("country")


def source_states(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """(country, state) of states-level responses whose country is listed."""
    ok = usable_place_responses(responses.where(F.col("level") == "states"))
    listed = countries.select("country").distinct()
    rows = inherit_parent_keys(ok, "_doc.data", ["country"], prefix="p").select(
        F.col("_p_country").alias("country"), "state"
    )
    return rows.join(listed, "country", "left_semi")


def source_cities(responses: DataFrame, states: DataFrame) -> DataFrame:
    """(country, state, city) of cities-level responses whose parameters name a listed state."""
    ok = usable_place_responses(responses.where(F.col("level") == "cities"))
    listed = states.select("country", "state").distinct()
    rows = inherit_parent_keys(ok, "_doc.data", ["country", "state"], prefix="p").select(
        F.col("_p_country").alias("country"), F.col("_p_state").alias("state"), "city"
    )
    return rows.join(listed, ["country", "state"], "left_semi")


def crawl_places(responses: DataFrame) -> dict[str, DataFrame]:
    """Decode a stored crawl into its levels.

    Returns ``countries``, ``states`` and ``cities`` (each distinct, names
    exactly as sent; every child row carries its country and state) and
    ``rejects``. A response stored twice or a state's cities split over
    several responses adds no rows.
    """
    countries = source_countries(responses).distinct()
    states = source_states(responses, countries).distinct()
    cities = source_cities(responses, states).distinct()
    return {
        "countries": countries,
        "states": states,
        "cities": cities,
        "rejects": place_response_rejects(responses),
    }


# Reference SQL (DuckDB) over the place_responses view: the crawled cities.
CRAWL_PLACES_SQL = """
WITH ok AS (
  SELECT level, country, state, body FROM place_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') = 'success' ELSE false END
),
countries AS (
  SELECT DISTINCT unnest(json_extract_string(body, '$.data[*].country')) AS country FROM ok WHERE level = 'countries'
),
states AS (
  SELECT DISTINCT country, unnest(json_extract_string(body, '$.data[*].state')) AS state FROM ok
  WHERE level = 'states' AND country IN (SELECT country FROM countries)
),
cities AS (
  SELECT DISTINCT country, state, unnest(json_extract_string(body, '$.data[*].city')) AS city FROM ok o
  WHERE level = 'cities' AND EXISTS (SELECT 1 FROM states s WHERE s.country = o.country AND s.state = o.state)
)
SELECT country, state, city FROM cities
"""

# The crawled cities joined to the mean coordinates of the snapshot history.
GEOGRAPHY_FROM_HIERARCHY_SQL = f"""
WITH crawl AS ({CRAWL_PLACES_SQL}),
coords AS (
  SELECT city, state, country, avg(geo_longitude) AS longitude, avg(geo_latitude) AS latitude
  FROM air_quality_raw GROUP BY city, state, country
)
SELECT md5(concat_ws('-', coalesce(c.city, '_dbt_utils_surrogate_key_null_'), coalesce(c.state, '_dbt_utils_surrogate_key_null_'),
    coalesce(c.country, '_dbt_utils_surrogate_key_null_'))) AS geography_id,
  c.city, c.state, c.country, m.longitude, m.latitude
FROM crawl c LEFT JOIN coords m ON c.city = m.city AND c.state = m.state AND c.country = m.country
"""
