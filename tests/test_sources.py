"""Decoding stored responses: paging rules, envelopes, point flattening, the REST lookup.

Response bodies here are made up for the tests; they follow the feeds' shapes.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airgrain import schemas
from airgrain.operators import normalize
from airgrain.sources import pages, places, snapshots
from airgrain.sources.rest import rest_lookup
from tests.conftest import rows_of

T0 = dt.datetime(2025, 1, 10, 0, 0)


def _record(i: int) -> dict:
    return {
        "locationId": i if i % 2 else str(i),
        "location": f"Station {i}",
        "parameter": "pm25",
        "value": float(i),
        "unit": "µg/m³",
        "city": "Town",
        "country": "XA",
        "coordinates": {"latitude": 1.0, "longitude": 2.0},
        "date": {"utc": f"2025-01-0{i}T00:00:00+00:00", "local": f"2025-01-0{i}T02:00:00+02:00"},
    }


def _page(run: int, page: int, body, status: int = 200, minute: int = 0, rid=None):
    text = body if isinstance(body, str) else json.dumps(body)
    return (rid or run * 100 + page * 10 + minute, run, page, 2, "2025-01-01", "2025-01-08",
            T0 + dt.timedelta(minutes=minute), status, text)


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.MEASUREMENT_PAGES_SCHEMA)


def _run_pages(meta1=True, page2=None):
    first = {"meta": {"pages": 3}, "results": [_record(1), _record(2)]}
    if not meta1:
        first = {"meta": {"found": 5}, "results": [_record(1), _record(2)]}
    second = page2 if page2 is not None else {"meta": {"pages": 3}, "results": [_record(3), _record(4)]}
    third = {"meta": {"pages": 3}, "results": [_record(5)]}
    return [_page(1, 1, first), _page(1, 2, second), _page(1, 3, third)]


def test_paging_reads_all_announced_pages(spark):
    rows = pages.extract_measurements(_pages(spark, _run_pages()))["rows"]
    assert rows.count() == 5
    got = {r.location_id for r in rows.collect()}
    assert got == {"1", "2", "3", "4", "5"}


def test_paging_starting_at_page_two(spark):
    rows = _run_pages()
    # Pages 1 is missing from the store: the walk stops before it emits anything.
    assert pages.extract_measurements(_pages(spark, rows[1:]))["rows"].count() == 0
    # The walk starting at page 2: renumber so that page 2 is the first stored page of its own run.
    shifted = [(r[0], 2, r[2] - 1, *r[3:]) for r in rows[1:]]
    assert pages.extract_measurements(_pages(spark, shifted))["rows"].count() == 3


def test_paging_without_meta_pages_stops_after_page_one(spark):
    assert pages.extract_measurements(_pages(spark, _run_pages(meta1=False)))["rows"].count() == 2


@pytest.mark.parametrize("page2", [{"meta": {"pages": 3}, "results": []}, {"results": [_record(3)]}, '{"results": [1, 2'])
def test_paging_stops_at_bad_page(spark, page2):
    out = pages.extract_measurements(_pages(spark, _run_pages(page2=page2)))
    assert out["rows"].count() == 2
    assert [(r.run_id, r.page) for r in out["malformed"].collect()] == [(1, 2)]


def test_paging_uses_retried_page_once(spark):
    rows = _run_pages()
    rows.insert(1, _page(1, 2, {"detail": "Too Many Requests"}, status=429, minute=0, rid=999))
    rows.append(_page(1, 2, json.loads(rows[2][-1]), minute=5, rid=998))  # stored twice
    assert pages.extract_measurements(_pages(spark, rows))["rows"].count() == 5


def test_measurement_conforming(spark):
    rows = pages.extract_measurements(_pages(spark, _run_pages()))["rows"].where(F.col("location_id") == "1").first()
    assert rows.date_utc == dt.datetime(2025, 1, 1, 0, 0)
    assert rows.date_local == dt.datetime(2025, 1, 1, 2, 0)
    assert rows.ingestion_timestamp == T0
    assert (rows.latitude, rows.longitude) == (1.0, 2.0)


def test_envelope_rejects(spark):
    rows = [
        _page(1, 1, {"meta": {}, "results": [_record(1)]}),
        _page(1, 2, {"results": [_record(2)]}),
        _page(1, 3, {"meta": {}, "results": []}),
        _page(1, 4, '{"meta": {}, "results": [{"locationId": 1'),
    ]
    out = pages.unwrap_page_envelope(_pages(spark, rows))
    assert out["rows"].count() == 1
    assert sorted(r.page for r in out["rejects"].collect()) == [2, 4]


def _docs(spark, locations):
    rows = []
    for i, loc in enumerate(locations):
        data = {"city": f"C{i}", "state": "S", "country": "X", "forecasts": [{"ts": "x", "aqius": 1}],
                "current": {"pollution": {"ts": "2025-01-01T00:00:00Z", "aqius": 5, "mainus": "p2", "aqicn": 4, "maincn": "p2"}}}
        if loc is not None:
            data["location"] = loc
        rows.append((i, "X", "S", f"C{i}", T0, 200, json.dumps({"status": "success", "data": data})))
    return spark.createDataFrame(rows, schemas.CITY_RESPONSES_SCHEMA)


def test_flatten_geo_point_cases(spark):
    locations = [
        {"type": "Point", "coordinates": [10, 50]},
        {"type": "Point", "coordinates": [10, 50, 7]},
        {"type": "point", "coordinates": [10, 50]},
        {"type": "Point"},
        None,
        {"type": "Point", "coordinates": [10]},
    ]
    docs = snapshots.city_documents(_docs(spark, locations))
    flat = {r.response_id: r for r in normalize.flatten_geo_point(docs, "location").collect()}
    assert (flat[0].geo_longitude, flat[0].geo_latitude, flat[0].location) == (10.0, 50.0, None)
    assert (flat[1].geo_longitude, flat[1].geo_latitude) == (10.0, 50.0)
    assert flat[2].geo_longitude is None and flat[2].location is not None
    assert flat[3].geo_longitude is None and flat[3].location is not None
    assert flat[4].geo_longitude is None and flat[4].location is None
    assert (flat[5].geo_longitude, flat[5].geo_latitude) == (10.0, None)
    children = snapshots.extract_city_snapshots(_docs(spark, locations))["locations"]
    assert sorted(map(tuple, children.collect())) == [(2, "point", [10.0, 50.0]), (3, "Point", None)]


def test_snapshot_rejects(spark):
    bodies = [
        (200, {"status": "success", "data": {"city": "A", "current": {"pollution": {"aqius": 12.5}}}}),
        (200, {"status": "success", "data": {}}),
        (429, {"status": "fail", "data": {"message": "too_many_requests"}}),
        (200, {"status": "success", "data": {"city": "B", "current": {"pollution": {"aqius": 12}}}}),
    ]
    rows = [(i, "X", "S", "C", T0, st, json.dumps(b)) for i, (st, b) in enumerate(bodies)]
    out = snapshots.extract_city_snapshots(spark.createDataFrame(rows, schemas.CITY_RESPONSES_SCHEMA))
    assert [r.city for r in out["rows"].collect()] == ["B"]
    reasons = {r.response_id: r.reason for r in out["rejects"].collect()}
    assert reasons == {0: "type_mismatch", 1: "empty_data", 2: "http_status"}


def test_drop_and_reorder(spark):
    docs = snapshots.city_documents(_docs(spark, [{"type": "Point", "coordinates": [1, 2]}]))
    kept = docs.select(normalize.drop_keys(F.col("data_keys"), ["forecasts", "Missing"]).alias("k")).first().k
    assert kept == ["city", "state", "country", "current", "location"]
    assert docs.select(normalize.drop_keys(F.col("data_keys"), []).alias("k")).first().k[-1] == "location"
    flat = normalize.flatten_geo_point(docs.select("city", "state", "country", "location", "current"), "location")
    assert normalize.primitives_first(flat).columns == [
        "city", "state", "country", "geo_longitude", "geo_latitude", "location", "current"]
    assert normalize.drop_columns(flat, None).columns == flat.columns
    assert "location" not in normalize.drop_columns(flat, ["location", "absent"]).columns


def test_flatten_structs_collision(spark):
    df = spark.createDataFrame([((1, 2), 3)], "a struct<b:int,c:int>, a__b int")
    with pytest.raises(ValueError):
        normalize.flatten_structs(df)


def test_crawl_keeps_only_listed_parents(spark):
    rows = [
        (1, "countries", None, None, T0, 200, json.dumps({"status": "success", "data": [{"country": "A"}]})),
        (2, "states", "A", None, T0, 200, json.dumps({"status": "success", "data": [{"state": "S1"}, {"state": "S2"}]})),
        (3, "states", "Z", None, T0, 200, json.dumps({"status": "success", "data": [{"state": "S9"}]})),
        (4, "cities", "A", "S1", T0, 200, json.dumps({"status": "success", "data": [{"city": "c1"}]})),
        (5, "cities", "A", "S1", T0, 200, json.dumps({"status": "success", "data": [{"city": "c2"}, {"city": "c1"}]})),
        (6, "cities", "Z", "S9", T0, 200, json.dumps({"status": "success", "data": [{"city": "zz"}]})),
        (7, "cities", "A", "S2", T0, 429, json.dumps({"status": "fail", "data": {"message": "too_many_requests"}})),
    ]
    crawl = places.crawl_places(spark.createDataFrame(rows, schemas.PLACE_RESPONSES_SCHEMA))
    assert sorted(map(tuple, crawl["cities"].collect())) == [("A", "S1", "c1"), ("A", "S1", "c2")]
    assert [r.response_id for r in crawl["rejects"].collect()] == [7]


def fake_fetch(path, params):
    # Made up for the test: 429 on the first call for state S1, then 200; S2 is permanently 404.
    key = params["state"]
    fake_fetch.calls[key] = fake_fetch.calls.get(key, 0) + 1
    if key == "S1" and fake_fetch.calls[key] == 1:
        return 429, '{"status":"fail"}'
    if key == "S2":
        return 404, '{"status":"fail"}'
    return 200, json.dumps({"status": "success", "data": [{"city": path}]})


fake_fetch.calls = {}


def test_rest_lookup_retries_and_reports(spark):
    parents = spark.createDataFrame([("A", "S1"), ("A", "S2")], "country string, state string")
    out = {r.state: r for r in rest_lookup(parents, "cities", {"country": "country", "state": "state"}, fake_fetch,
                                          rate=100.0, retries=2, backoff=0.0).collect()}
    assert out["S1"].status == 200 and out["S1"].error is None
    assert out["S2"].status == 404 and out["S2"].error == "http 404"


def make_feed(pages_meta, counts):
    """A made-up paged feed: page p returns counts[p-1] records and meta.pages from pages_meta(p)."""

    def fetch(path, params):
        p = int(params["page"])
        if p > len(counts):
            return 200, json.dumps({"meta": {"pages": len(counts)}, "results": []})
        start = sum(counts[: p - 1])
        records = [_record(start + i + 1) for i in range(counts[p - 1])]
        meta = {"found": sum(counts)}
        if pages_meta(p) is not None:
            meta["pages"] = pages_meta(p)
        return 200, json.dumps({"meta": meta, "results": records})

    return fetch


@pytest.mark.parametrize(
    "pages_meta,start,expected",
    [(lambda p: 3, 1, 5), (lambda p: 3, 2, 3), (lambda p: None if p == 1 else 3, 1, 2)],
)
def test_live_paged_source(spark, pages_meta, start, expected):
    out = pages.source_paged_measurements(spark, make_feed(pages_meta, [2, 2, 1]), limit=2, page=start,
                                          as_of="2025-01-10", parameters=["pm25"], rate=1000.0, backoff=0.0)
    assert out["rows"].count() == expected
    assert out["responses"].where(F.col("status") == 200).count() >= 1


# A made-up place hierarchy served by a fake API for the crawl tests.
HIERARCHY = {"A": {"S1": ["c1", "c2"], "S2": ["c3"]}, "B": {"S3": ["c4"]}}


def hierarchy_fetch(path, params):
    if path == "countries":
        return 200, json.dumps({"status": "success", "data": [{"country": c} for c in HIERARCHY]})
    if path == "states":
        states = HIERARCHY.get(params["country"], {})
        return 200, json.dumps({"status": "success", "data": [{"state": s} for s in states]})
    if path == "cities":
        key = (params["country"], params["state"])
        hierarchy_fetch.calls[key] = hierarchy_fetch.calls.get(key, 0) + 1
        if key == ("B", "S3") and hierarchy_fetch.calls[key] == 1:
            return 429, json.dumps({"status": "fail", "data": {"message": "too_many_requests"}})
        cities = HIERARCHY[params["country"]][params["state"]]
        return 200, json.dumps({"status": "success", "data": [{"city": c} for c in cities]})
    doc = {"city": params["city"], "state": params["state"], "country": params["country"],
           "location": {"type": "Point", "coordinates": [1.5, 2.5]},
           "current": {"pollution": {"ts": "2025-01-01T00:00:00Z", "aqius": 10, "mainus": "p2", "aqicn": 8, "maincn": "p2"}}}
    return 200, json.dumps({"status": "success", "data": doc})


hierarchy_fetch.calls = {}


def failing_fetch(path, params):
    raise AssertionError("a stored level was fetched again")


def test_live_crawl_stores_levels_and_resumes(spark, tmp_path):
    from airgrain.sources import crawl

    root = str(tmp_path / "crawl")
    out = crawl.crawl(spark, hierarchy_fetch, root, rate=1000.0, backoff=0.0)
    assert sorted(map(tuple, out["places"].collect())) == [("A", "S1", "c1"), ("A", "S1", "c2"), ("A", "S2", "c3"), ("B", "S3", "c4")]
    rows = snapshots.extract_city_snapshots(out["city"])["rows"].collect()
    assert sorted(r.city for r in rows) == ["c1", "c2", "c3", "c4"]
    assert {(r.geo_longitude, r.geo_latitude) for r in rows} == {(1.5, 2.5)}
    again = crawl.crawl(spark, failing_fetch, root, rate=1000.0, backoff=0.0)
    assert again["city"].count() == 4


def test_crawl_resume_fetches_only_what_failed(spark, tmp_path):
    from airgrain.sources import crawl

    def flaky(path, params):
        # Made up for the test: the cities of B/S3 stay unavailable during the first crawl.
        if path == "cities" and params["state"] == "S3":
            return 503, json.dumps({"status": "fail", "data": {"message": "unavailable"}})
        return hierarchy_fetch(path, params)

    def only_missing(path, params):
        if (path == "cities" and params["state"] == "S3") or (path == "city" and params["city"] == "c4"):
            return hierarchy_fetch(path, params)
        raise AssertionError(f"request sent again: {path} {params}")

    root = str(tmp_path / "crawl")
    first = crawl.crawl(spark, flaky, root, rate=1000.0, retries=1, backoff=0.0)
    assert first["places"].count() == 3
    second = crawl.crawl(spark, only_missing, root, rate=1000.0, retries=1, backoff=0.0)
    assert sorted(r.city for r in second["places"].collect()) == ["c1", "c2", "c3", "c4"]
    rows = snapshots.extract_city_snapshots(second["city"])["rows"]
    assert sorted(r.city for r in rows.collect()) == ["c1", "c2", "c3", "c4"]


def test_arrays_inside_arrays_become_linked_tables(spark):
    schema = (
        "id int, name string, place struct<at:struct<x:double>, tags:array<string>>, "
        "days array<struct<day:int, hours:array<struct<h:int, values:array<double>>>>>, grid array<array<int>>"
    )
    rows = [
        (1, "a", ((1.5,), ["p", None]), [(1, [(0, [0.5, 0.6]), (1, [])]), (2, None), (3, [(7, [0.7])])], [[1, 2], [], [3]]),
        (2, "b", None, [], None),
    ]
    tables = {name: rows_of(df) for name, df in normalize.child_tables(spark.createDataFrame(rows, schema), "id").items()}
    assert tables == {
        "": [(1, "a", 1.5), (2, "b", None)],
        "place__tags": [(1, (), 0, "p"), (1, (), 1, None)],
        "days": [(1, (), 0, 1), (1, (), 1, 2), (1, (), 2, 3)],
        "days__hours": [(1, (0,), 0, 0), (1, (0,), 1, 1), (1, (2,), 0, 7)],
        "days__hours__values": [(1, (0, 0), 0, 0.5), (1, (0, 0), 1, 0.6), (1, (2, 0), 0, 0.7)],
        "grid": [(1, (), 0), (1, (), 1), (1, (), 2)],
        "grid__value": [(1, (0,), 0, 1), (1, (0,), 1, 2), (1, (2,), 0, 3)],
    }
    clash = spark.createDataFrame([(1, [(2,)])], "id int, a array<struct<position:int>>")
    with pytest.raises(ValueError, match="position"):
        normalize.child_tables(clash, "id")
