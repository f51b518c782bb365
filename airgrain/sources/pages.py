"""The paged measurement feed from stored page responses.

Pages are decoded natively: ``json_object_keys`` checks the envelope,
``from_json`` with the declared record schema parses it and ``posexplode``
emits one row per result. The feed's paging rule (walk pages 1, 2, ... of a
run and stop at the first missing, malformed or empty page, or after the page
whose ``meta.pages`` says it is the last) is evaluated on a small per-page
metadata table, never on the bodies, and the bodies of the pages it keeps are
then selected with a join on their response id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.operators.normalize import conform_measurements, station_id
from airgrain.schemas import PAGE_BODY_TYPE
from airgrain.session import checkpoint_root, prepare, workspace


def _envelope_ok(body) -> F.Column:
    keys = F.json_object_keys(body)
    return F.coalesce(F.array_contains(keys, "results") & F.array_contains(keys, "meta"), F.lit(False))


def unwrap_page_envelope(pages: DataFrame) -> dict[str, DataFrame]:
    """One row per result of every page whose body is an object with ``results`` and ``meta``.

    Returns ``rows`` (response_id, 0-based position, location_id, parameter,
    value, date_utc_text and the whole record ``r``) and ``rejects`` (pages
    that are not JSON objects or lack either key). An empty results array
    gives no rows and is not a reject. No paging rule applies here.
    """
    prepare(pages.sparkSession)
    ok = _envelope_ok(F.col("body"))
    good = pages.where(ok).select(
        "response_id", "run_id", "page", "fetched_at", F.from_json(F.col("body"), PAGE_BODY_TYPE).alias("_doc")
    )
    rows = good.select("response_id", "run_id", "page", "fetched_at", F.posexplode("_doc.results").alias("position", "r"))
    rows = rows.select(
        "response_id",
        F.col("position").cast("bigint").alias("position"),
        station_id(F.col("r.locationId")).alias("location_id"),
        F.col("r.parameter").alias("parameter"),
        F.col("r.value").alias("value"),
        F.col("r.date.utc").alias("date_utc_text"),
        "run_id",
        "page",
        "fetched_at",
        "r",
    )
    rejects = pages.where(~ok).select(
        "response_id", "run_id", "page", "status", F.lit("missing_results_or_meta").alias("reason")
    )
    return {"rows": rows, "rejects": rejects}


def page_metadata(pages: DataFrame) -> DataFrame:
    """Per stored page: run, page, response id, fetch time, validity and ``meta.pages``.

    A page is valid when its body is a JSON object with the keys ``results``
    and ``meta`` and at least one result; a null ``meta`` announces no next page. Only the body's envelope is
    scanned; records are not built.
    """
    body = F.col("body")
    n_results = F.json_array_length(F.get_json_object(body, "$.results"))
    valid = (
        _envelope_ok(body)
        & F.coalesce(n_results > 0, F.lit(False))
    )
    last = F.get_json_object(body, "$.meta.pages").try_cast("bigint")
    return pages.select("run_id", "page", "response_id", "fetched_at", "status", valid.alias("valid"), last.alias("pages"))


def walk_pages(pages: DataFrame, first_page: int = 1) -> dict[str, DataFrame]:
    """Apply the feed's paging rule to the stored pages of each run.

    For each (run_id, page) the earliest stored response with status 200 is
    used (429 and other errors were retried, so a later 200 replaces them).
    Page ``p`` is emitted when pages ``first_page..p`` all have such a
    response and are valid, and every page before ``p`` announced a next page
    (``q + 1 <= meta.pages``). Returns ``emitted`` (run_id, page,
    response_id, fetched_at) and ``malformed`` (the stopping page of a run
    when it is present but not valid).

    The walk needs no ordering within a run. Each run stops at its first
    break: an invalid page ``q`` breaks at ``q``; a valid page that announces
    no next page breaks at ``q + 1``; a missing page breaks where it is
    missing, found by an anti join of each page's successor against the
    stored pages. The first break is a ``min`` per run (partial aggregate),
    and a page is emitted when it lies before it. So a run with millions of
    pages never has to sit in one task, as it would under a running window.
    """
    meta = page_metadata(pages.where((F.col("status") == 200) & (F.col("page") >= first_page)))
    chosen = meta.groupBy("run_id", "page").agg(
        F.min_by(F.struct("response_id", "fetched_at", "valid", "pages"), F.struct("fetched_at", "response_id")).alias("_p")
    ).select("run_id", "page", "_p.*")
    # One small row per page feeds five branches below; checkpointing it
    # (to the shared checkpoint folder) parses the page bodies once instead
    # of once per branch.
    checkpoint_root(pages.sparkSession)
    chosen = chosen.checkpoint(eager=True)
    cont = F.coalesce(F.col("page") + 1 <= F.col("pages"), F.lit(False))
    breaks_invalid = chosen.where(~F.col("valid")).select("run_id", F.col("page").alias("at"))
    breaks_last = chosen.where(F.col("valid") & ~cont).select("run_id", (F.col("page") + 1).alias("at"))
    present = chosen.select("run_id", F.col("page").alias("at"))
    before_first = present.select("run_id").distinct().select("run_id", F.lit(first_page - 1).cast("bigint").alias("page"))
    successors = chosen.select("run_id", "page").unionByName(before_first).select(
        "run_id", (F.col("page") + 1).alias("at")
    )
    breaks_gap = successors.join(present, ["run_id", "at"], "left_anti")
    first_break = (
        breaks_invalid.unionByName(breaks_last).unionByName(breaks_gap)
        .groupBy("run_id").agg(F.min("at").alias("_break"))
    )
    walked = chosen.join(first_break, "run_id")
    emitted = walked.where(F.col("page") < F.col("_break")).select("run_id", "page", "response_id", "fetched_at")
    malformed = walked.where((F.col("page") == F.col("_break")) & ~F.col("valid")).select(
        "run_id", "page", "response_id", F.lit("malformed_page").alias("reason")
    )
    return {"emitted": emitted, "malformed": malformed}


def extract_measurements(pages: DataFrame, first_page: int = 1, keep=()) -> dict[str, DataFrame]:
    """Conformed measurements with coordinates from the stored pages of each run.

    Returns ``rows`` (run_id, page and the conformed measurement columns; a
    record repeated across pages stays repeated) and ``malformed``. Columns of
    the pages named in ``keep`` follow run_id and page. The pages to decode are
    selected by a left semi join on response id. The ids are stored before it:
    their size is then known when the join is planned, so they are broadcast
    where they are small enough and the page bodies stay where they are.
    """
    spark = pages.sparkSession
    prepare(spark)
    walked = walk_pages(pages, first_page)
    chosen = workspace(spark, "chosen-pages")
    walked["emitted"].select("response_id").write.parquet(chosen)
    ids = spark.read.schema("response_id bigint").parquet(chosen)
    bodies = pages.where(F.col("status") == 200).join(ids, "response_id", "left_semi")
    decoded = bodies.select(
        "run_id", "page", *keep, "fetched_at", F.explode(F.from_json(F.col("body"), PAGE_BODY_TYPE)["results"]).alias("r")
    )
    rows = conform_measurements(decoded, "r", "fetched_at", keep=("run_id", "page", *keep))
    rows = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return {"rows": rows, "malformed": walked["malformed"]}


def source_paged_measurements(spark, fetch, limit: int = 10000, page: int = 1, days: int = 7,
                               parameters=None, countries=None, cities=None, as_of=None, run_id: int = 0,
                               rate: float = 5.0, tasks: int = 4, retries: int = 3, backoff: float = 5.0) -> dict:
    """Fetch the paged measurement feed with ``fetch`` and decode it.

    Requests carry the lookback window (``days`` whole UTC days before
    ``as_of``), the pollutant, country and city lists, ``limit`` as the page
    size, ascending time order and the coordinates requirement. The first
    page is fetched alone to learn ``meta.pages``; the pages up to there are
    then fetched in parallel as one keyed lookup per page number. If they
    announce more pages, because the feed grew meanwhile, those follow in the
    same way. The stored responses are walked with the feed's paging rule
    starting at ``page``. The same filters are also applied to the decoded rows.

    Returns ``responses`` (the fetched pages in the stored page shape; write
    them out before reuse, since every action would fetch again), ``rows``
    and ``malformed``.
    """
    import datetime as dt

    from airgrain.operators import filters as _filters
    from airgrain.sources.rest import rest_lookup

    end = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else (as_of or dt.datetime.now(dt.timezone.utc).date())
    start = end - dt.timedelta(days=days)
    wanted = list(parameters) if parameters else _filters.DEFAULT_POLLUTANTS
    fixed = {
        "limit": limit,
        "date_from": start.isoformat(),
        "date_to": end.isoformat(),
        "parameter": ",".join(wanted),
        "country": ",".join(countries or []),
        "city": ",".join(cities or []),
        "has_geo": "true",
        "order_by": "datetime",
        "sort": "asc",
    }

    def requests(page_numbers: DataFrame) -> DataFrame:
        return page_numbers.select(
            F.col("id").alias("page"), *[F.lit(v).alias(k) for k, v in fixed.items()]
        )

    names = {k: k for k in fixed} | {"page": "page"}
    checkpoint_root(spark)
    # Responses are checkpointed (written to the shared checkpoint folder)
    # before they are read again, so no page is requested twice.
    fetched, done, last = None, page - 1, page
    while last > done:
        part = rest_lookup(requests(spark.range(done + 1, last + 1)), "measurements", names, fetch,
                           rate=rate, tasks=1 if fetched is None else tasks, retries=retries, backoff=backoff)
        part = part.checkpoint(eager=True)
        fetched, done = part if fetched is None else fetched.unionByName(part), last
        last = part.select(F.max(F.get_json_object("body", "$.meta.pages").try_cast("bigint"))).first()[0] or done
    responses = fetched.select(
        (F.lit(run_id).cast("bigint") * 1_000_000 + F.col("page")).alias("response_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("page").cast("bigint").alias("page"),
        F.lit(limit).cast("bigint").alias("page_limit"),
        F.lit(fixed["date_from"]).alias("date_from"),
        F.lit(fixed["date_to"]).alias("date_to"),
        "fetched_at",
        "status",
        "body",
    ).checkpoint(eager=True)
    out = extract_measurements(responses, first_page=page)
    rows = out["rows"]
    rows = _filters.filter_pollutants(rows, wanted)
    rows = _filters.filter_countries(rows, countries)
    rows = _filters.filter_cities(rows, cities)
    rows = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return {"responses": responses, "rows": rows, "malformed": out["malformed"]}


# Reference SQL (DuckDB) over the measurement_pages view.
_ENVELOPE_OK = """CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
  THEN list_contains(json_keys(body), 'results') AND list_contains(json_keys(body), 'meta') ELSE false END"""

UNWRAP_PAGE_ENVELOPE_SQL = f"""
WITH ok AS (SELECT response_id, json_extract(body, '$.results[*]') AS rs FROM measurement_pages WHERE {_ENVELOPE_OK}),
x AS (SELECT response_id, unnest(rs) AS r, generate_subscripts(rs, 1) - 1 AS position FROM ok)
SELECT response_id, CAST(position AS BIGINT) AS position, json_extract_string(r, '$.locationId') AS location_id,
  json_extract_string(r, '$.parameter') AS parameter, TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value,
  json_extract_string(r, '$.date.utc') AS date_utc_text
FROM x
"""

EXTRACT_MEASUREMENTS_SQL = rf"""
WITH m AS (
  SELECT run_id, page, response_id, fetched_at,
    CASE WHEN {_ENVELOPE_OK} THEN coalesce(json_array_length(body, '$.results'), 0) > 0
      ELSE false END AS valid,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.meta.pages') AS BIGINT) END AS pages
  FROM measurement_pages WHERE status = 200
),
c AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at, response_id) = 1),
w AS (
  SELECT *,
    count(*) OVER (PARTITION BY run_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS seen,
    sum(CASE WHEN valid THEN 0 ELSE 1 END) OVER (PARTITION BY run_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS bad,
    coalesce(sum(CASE WHEN valid AND page + 1 <= pages THEN 0 ELSE 1 END)
      OVER (PARTITION BY run_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stopped
  FROM c
),
e AS (SELECT response_id FROM w WHERE seen = page AND bad = 0 AND stopped = 0),
x AS (
  SELECT run_id, page, fetched_at, unnest(json_extract(body, '$.results[*]')) AS r FROM measurement_pages
  WHERE response_id IN (SELECT response_id FROM e)
),
y AS (
  SELECT run_id, page, json_extract_string(r, '$.locationId') AS location_id, json_extract_string(r, '$.location') AS location,
    json_extract_string(r, '$.parameter') AS parameter, TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value,
    json_extract_string(r, '$.unit') AS unit, json_extract_string(r, '$.city') AS city,
    json_extract_string(r, '$.country') AS country,
    TRY_CAST(json_extract_string(r, '$.coordinates.latitude') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract_string(r, '$.coordinates.longitude') AS DOUBLE) AS longitude,
    json_extract_string(r, '$.date.utc') AS u, json_extract_string(r, '$.date.local') AS l, fetched_at
  FROM x
)
SELECT run_id, page, location_id, location, parameter, value, unit, city, country, latitude, longitude,
  CASE WHEN regexp_full_match(u, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})')
    THEN TRY_CAST(u AS TIMESTAMPTZ) END AS date_utc,
  CASE WHEN regexp_full_match(l, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?')
    THEN TRY_CAST(regexp_extract(l, '^(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?)', 1) AS TIMESTAMP) END AS date_local,
  fetched_at AS ingestion_timestamp
FROM y WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

STORE_MEASUREMENTS_SQL = f"""
SELECT location, parameter, value, unit, city, country, {{'latitude': latitude, 'longitude': longitude}} AS coordinates,
  date_utc, date_local, ingestion_timestamp
FROM ({EXTRACT_MEASUREMENTS_SQL})
"""
