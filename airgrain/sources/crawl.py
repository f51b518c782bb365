"""Live crawl of the place hierarchy and the city snapshots through an injected fetch.

Levels run in order: countries, states of each country, cities of each state,
then one snapshot per city. Every level's responses are written to
``root/<level>`` before the next level decodes them, so:

- no request is sent twice by later actions (a lazy plan would fetch again on
  every action);
- responses are stored in groups of ``REQUESTS_AT_ONCE`` requests, about; a
  crawl that stops at any point loses one group at most and resumes from the stored responses: a request
  with a final stored response (anything but a retryable failure) is never
  sent again, and only missing or failed requests are fetched and appended;
- the stored responses have the same shape as the place and city response
  tables, so the batch decoders read both alike.

Requests run on executors through ``rest_lookup`` with a global rate cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrain import schemas
from airgrain.session import path_exists, prepare
from airgrain.sources.places import source_cities, source_countries, source_states
from airgrain.sources.rest import RETRYABLE, rest_lookup

REQUESTS_AT_ONCE = 1000

LEVELS = ["countries", "states", "cities", "city"]

# Request path and the parameters bound from parent columns, per level.
REQUESTS = {
    "countries": ("countries", {}),
    "states": ("states", {"country": "country"}),
    "cities": ("cities", {"country": "country", "state": "state"}),
    "city": ("city", {"country": "country", "state": "state", "city": "city"}),
}


def _final(stored: DataFrame) -> DataFrame:
    """Stored responses that need no new request: any status except retryable ones."""
    return stored.where(F.col("status").isNotNull() & ~F.col("status").isin(sorted(RETRYABLE)))


def _store_level(spark: SparkSession, root: str, level: str, parents: DataFrame, fetch, rate: float, tasks: int,
                 retries: int, backoff: float) -> DataFrame:
    """Fetch and append the responses of ``level`` that are not stored yet; return all stored ones.

    Parents whose request already has a final stored response (anything but
    a retryable failure) are not requested again, so a resumed crawl only
    fetches what is missing, including children of responses that failed
    before.
    """
    path = f"{root.rstrip('/')}/{level}"
    schema = schemas.CITY_RESPONSES_SCHEMA if level == "city" else schemas.PLACE_RESPONSES_SCHEMA
    request_path, params = REQUESTS[level]
    cols = list(params.values())
    todo = parents
    if path_exists(spark, path):
        done = _final(spark.read.schema(schema).parquet(path))
        if cols:
            todo = parents.join(done.select(*cols).distinct(), cols, "left_anti")
        elif done.limit(1).count() > 0:
            todo = parents.limit(0)
    groups = -(-todo.count() // REQUESTS_AT_ONCE)
    for group in range(groups):
        some = todo.where(F.pmod(F.xxhash64(*todo.columns), F.lit(groups)) == group)
        fetched = rest_lookup(some, request_path, params, fetch, rate=rate, tasks=tasks, retries=retries,
                              backoff=backoff)
        key = F.concat_ws("|", F.lit(level), *[F.coalesce(F.col(c), F.lit("")) for c in cols],
                          F.col("fetched_at").cast("string"))
        values = {
            "response_id": F.xxhash64(key),
            "level": F.lit(level),
            "country": F.col("country") if "country" in params else F.lit(None).cast("string"),
            "state": F.col("state") if "state" in params else F.lit(None).cast("string"),
            "city": F.col("city") if "city" in params else F.lit(None).cast("string"),
            "fetched_at": F.col("fetched_at"),
            "status": F.col("status"),
            "body": F.col("body"),
        }
        fetched.select(*[values[f.name].alias(f.name) for f in schema.fields]).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def crawl(spark: SparkSession, fetch, root: str, rate: float = 5.0, tasks: int = 4, retries: int = 3,
          backoff: float = 5.0, countries=None) -> dict[str, DataFrame]:
    """Crawl the hierarchy and the city snapshots, storing each level under ``root``.

    ``countries`` optionally limits the crawl to the listed country names.
    Returns the stored responses of each level (``countries``, ``states``,
    ``cities``, ``city``) and the decoded ``places`` (one row per city with
    its state and country).
    """
    prepare(spark)
    seed = spark.range(1).select(F.lit(1).alias("_seed"))
    level_countries = _store_level(spark, root, "countries", seed, fetch, rate, 1, retries, backoff)
    country_rows = source_countries(level_countries).distinct()
    if countries:
        country_rows = country_rows.where(F.col("country").isin(list(countries)))
    level_states = _store_level(spark, root, "states", country_rows, fetch, rate, tasks, retries, backoff)
    state_rows = source_states(level_states, country_rows).distinct()
    level_cities = _store_level(spark, root, "cities", state_rows, fetch, rate, tasks, retries, backoff)
    city_rows = source_cities(level_cities, state_rows).distinct()
    level_city = _store_level(spark, root, "city", city_rows, fetch, rate, tasks, retries, backoff)
    return {
        "countries": level_countries,
        "states": level_states,
        "cities": level_cities,
        "city": level_city,
        "places": city_rows,
    }
