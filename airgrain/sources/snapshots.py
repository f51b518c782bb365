"""City snapshot documents from stored city responses.

A usable response has HTTP status 200, a body whose ``status`` is
``success``, and a non-empty ``data`` object. Bodies are parsed once with the
declared document schema; ``forecasts`` is not in the parse schema, so the
parser skips it without building it. Values that do not fit their declared
types (such as a fractional AQI) mark the document corrupt and it is
quarantined with a reason instead of loading a NULL reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.operators.normalize import apply_steps, drop_columns, flatten_geo_point
from airgrain.session import checkpoint_root, prepare
from airgrain.schemas import CITY_BODY_PARSE_SCHEMA, CORRUPT_COLUMN, POLLUTION_TYPE, WEATHER_TYPE


def parse_city_responses(responses: DataFrame) -> DataFrame:
    """Every response with its parsed body ``_doc``, the data keys and a reject reason.

    ``data_keys`` are the top-level field names of ``data`` in body order.
    ``reason`` is NULL for a usable document.
    """
    prepare(responses.sparkSession)
    doc = F.from_json(F.col("body"), CITY_BODY_PARSE_SCHEMA)
    keys = F.json_object_keys(F.get_json_object(F.col("body"), "$.data"))
    parsed = responses.select("*", doc.alias("_doc"), keys.alias("data_keys"))
    reason = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(F.col("_doc").isNull() | F.col("_doc.status").isNull(), F.lit("invalid_body"))
        .when(F.col("_doc.status") != F.lit("success"), F.lit("api_status"))
        .when(F.coalesce(F.size("data_keys"), F.lit(-1)) < 1, F.lit("empty_data"))
        .when(F.col(f"_doc.{CORRUPT_COLUMN}").isNotNull(), F.lit("type_mismatch"))
    )
    return parsed.withColumn("reason", reason)


def city_documents(responses: DataFrame, include_corrupt: bool = True, parsed: DataFrame | None = None,
                   keep=()) -> DataFrame:
    """Usable city documents: ``response_id``, ``fetched_at``, ``data_keys`` and the data fields.

    ``include_corrupt=False`` also drops documents whose values do not fit
    their types. ``parsed`` reuses an existing ``parse_city_responses`` result.
    ``keep`` names further columns of the responses to carry along.
    """
    parsed = parse_city_responses(responses) if parsed is None else parsed
    ok = F.col("reason").isNull() | (F.col("reason") == "type_mismatch") if include_corrupt else F.col("reason").isNull()
    return parsed.where(ok).select("response_id", "fetched_at", "data_keys", *keep, "_doc.data.*")


def city_response_rejects(responses: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Quarantined responses and documents with the reason they were rejected.

    The body stays in the response store; the quarantine names the response.
    """
    parsed = parse_city_responses(responses) if parsed is None else parsed
    return parsed.where(F.col("reason").isNotNull()).select(
        "response_id", "country", "state", "city", "fetched_at", "status", "reason"
    )


def snapshot_rows(docs: DataFrame, keep=()) -> DataFrame:
    """Flat snapshot rows of city documents with a flattened point location.

    Fields of ``current.pollution`` and ``current.weather`` become
    ``current__pollution__X`` / ``current__weather__X``; a missing object gives
    NULLs. Columns named in ``keep`` follow unchanged.
    """
    flat = apply_steps(docs, [lambda d: flatten_geo_point(d, "location"), lambda d: drop_columns(d, ["forecasts"])])
    pollution = [F.col("current.pollution")[f.name].alias(f"current__pollution__{f.name}") for f in POLLUTION_TYPE.fields]
    weather = [F.col("current.weather")[f.name].alias(f"current__weather__{f.name}") for f in WEATHER_TYPE.fields]
    return flat.select(
        "response_id", "city", "state", "country", *pollution, *weather, "geo_longitude", "geo_latitude", "fetched_at", *keep
    )


def latest_city_snapshots(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Each of ``cities`` (country, state, city) with its latest usable snapshot among ``responses``.

    A response belongs to the city that its request parameters name exactly.
    The one fetched last counts, ties going to the greatest response id. A city
    without a usable response keeps a row of NULLs.
    """
    names = ["country", "state", "city"]
    asked = F.struct(*names).alias("asked")
    parsed = parse_city_responses(responses).drop("body").select("*", asked)
    rows = snapshot_rows(city_documents(responses, include_corrupt=False, parsed=parsed, keep=("asked",)), keep=("asked",))
    readings = [c for c in rows.columns if c not in ("response_id", "fetched_at", "asked", *names)]
    latest = rows.groupBy(*[F.col(f"asked.{n}").alias(n) for n in names]).agg(
        F.max(F.struct("fetched_at", "response_id", *readings)).alias("s")
    )
    columns = [F.col(f"s.{c}").alias(c) for c in ["response_id", "fetched_at", *readings]]
    return cities.join(latest, names, "left").select(*names, *columns)


def extract_city_snapshots(responses: DataFrame, reuse: bool = False) -> dict[str, DataFrame]:
    """Decode stored city responses into flat snapshot rows.

    Returns ``rows`` (one per usable document; a document stored twice gives
    two rows), ``locations`` (child rows of a location kept because it is not a
    usable point: response_id, type and coordinates, which may be missing) and ``rejects`` (responses and
    documents with a reason). With ``reuse=True`` the parsed responses
    (without their bodies) are checkpointed once, so several outputs of the
    same call parse each body only once.
    """
    parsed = parse_city_responses(responses).drop("body")
    if reuse:
        checkpoint_root(responses.sparkSession)
        parsed = parsed.checkpoint(eager=True)
    docs = city_documents(responses, include_corrupt=False, parsed=parsed)
    flat = snapshot_rows(docs)
    kept = flatten_geo_point(docs, "location")
    locations = kept.where(F.col("location").isNotNull()).select("response_id", F.col("location.type").alias("type"), "location.coordinates")
    return {"rows": flat, "locations": locations, "rejects": city_response_rejects(responses, parsed=parsed)}


# Reference SQL (DuckDB) over the city_responses view.
_DOCS = """
WITH docs AS (
  SELECT response_id, json_extract(body, '$.data') AS d FROM city_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') = 'success'
    AND json_type(body, '$.data') = 'OBJECT' AND len(json_keys(body, '$.data')) > 0 ELSE false END
)"""
_LONG_FIELDS = ["pollution.aqius", "pollution.aqicn", "weather.tp", "weather.pr", "weather.hu", "weather.wd"]
_FITS = " AND ".join(
    f"coalesce(json_type(d, '$.current.{f}') IN ('UBIGINT', 'BIGINT', 'NULL'), true)" for f in _LONG_FIELDS
) + " AND coalesce(json_type(d, '$.current.weather.ws') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)"
_POINT = "coalesce(json_extract_string(d, '$.location.type') = 'Point' AND json_type(d, '$.location.coordinates') = 'ARRAY', false)"

EXTRACT_CITY_SNAPSHOTS_SQL = f"""{_DOCS}
SELECT response_id, json_extract_string(d, '$.city') AS city, json_extract_string(d, '$.state') AS state,
  json_extract_string(d, '$.country') AS country,
  json_extract_string(d, '$.current.pollution.ts') AS current__pollution__ts,
  CAST(json_extract_string(d, '$.current.pollution.aqius') AS BIGINT) AS current__pollution__aqius,
  json_extract_string(d, '$.current.pollution.mainus') AS current__pollution__mainus,
  CAST(json_extract_string(d, '$.current.pollution.aqicn') AS BIGINT) AS current__pollution__aqicn,
  json_extract_string(d, '$.current.pollution.maincn') AS current__pollution__maincn,
  json_extract_string(d, '$.current.weather.ts') AS current__weather__ts,
  CAST(json_extract_string(d, '$.current.weather.tp') AS BIGINT) AS current__weather__tp,
  CAST(json_extract_string(d, '$.current.weather.pr') AS BIGINT) AS current__weather__pr,
  CAST(json_extract_string(d, '$.current.weather.hu') AS BIGINT) AS current__weather__hu,
  CAST(json_extract_string(d, '$.current.weather.ws') AS DOUBLE) AS current__weather__ws,
  CAST(json_extract_string(d, '$.current.weather.wd') AS BIGINT) AS current__weather__wd,
  json_extract_string(d, '$.current.weather.ic') AS current__weather__ic,
  CASE WHEN {_POINT} THEN CAST(json_extract_string(d, '$.location.coordinates[0]') AS DOUBLE) END AS geo_longitude,
  CASE WHEN {_POINT} THEN CAST(json_extract_string(d, '$.location.coordinates[1]') AS DOUBLE) END AS geo_latitude
FROM docs WHERE {_FITS}
"""

FLATTEN_GEO_POINT_SQL = f"""{_DOCS}
SELECT response_id, json_extract_string(d, '$.location.type') AS location_type,
  CASE WHEN {_POINT} THEN CAST(json_extract_string(d, '$.location.coordinates[0]') AS DOUBLE) END AS geo_longitude,
  CASE WHEN {_POINT} THEN CAST(json_extract_string(d, '$.location.coordinates[1]') AS DOUBLE) END AS geo_latitude,
  {_POINT} AS location_removed
FROM docs
"""

DROP_COLUMNS_SQL = f"""{_DOCS}
SELECT response_id, list_filter(json_keys(d), lambda k: k <> 'forecasts') AS kept_fields FROM docs
"""

SPLIT_CHILD_TABLES_SQL = f"""{_DOCS},
kept AS (SELECT response_id, json_extract(d, '$.location.coordinates[*]') AS cs FROM docs
  WHERE NOT {_POINT} AND json_type(d, '$.location.coordinates') = 'ARRAY')
SELECT response_id, CAST(generate_subscripts(cs, 1) - 1 AS BIGINT) AS position, CAST(unnest(cs) AS DOUBLE) AS value FROM kept
"""
