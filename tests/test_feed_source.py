"""Filters on the measurement feed's DataFrame reach the requests. The feed and its readings are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from airgrain.sources.feed_source import read_feed
from tests.conftest import rows_of

READINGS = [
    {"locationId": n, "location": f"L{n}", "parameter": ("pm25", "o3")[n % 2], "value": None if n == 5 else n / 2, "unit": "ppm",
     "city": ("Ard", "Bel, Upper")[n % 3 == 0], "country": ("XA", "XB", "XC")[n % 3],
     "coordinates": {"latitude": 1.5, "longitude": n} if n % 7 else None,
     "date": {"utc": f"2025-03-{1 + n % 4:02d}T{n % 24:02d}:00:00Z", "local": "2025-03-01T07:30:00+05:30"}}
    for n in range(40)
]


def feed(log: str, refuse: str = ""):
    """A feed over READINGS that notes its requests in ``log`` and refuses day ``refuse``."""

    def fetch(path, params):
        with open(log, "a") as out:
            out.write(json.dumps(params) + "\n")
        if params["date_from"] == refuse:
            return 503, None
        found = [r for r in READINGS if params["date_from"] <= r["date"]["utc"][:10] < params["date_to"]]
        for name in ("parameter", "country", "city"):
            if name in params:
                found = [r for r in found if r[name] in params[name].split(",")]
        start, size = (params["page"] - 1) * params["limit"], params["limit"]
        return 200, json.dumps({"meta": {"pages": -(-len(found) // size)}, "results": found[start : start + size]})

    return fetch


def requests(log: str) -> list[dict]:
    with open(log) as lines:
        return [json.loads(line) for line in lines]


@pytest.fixture
def log():
    return os.path.join(tempfile.mkdtemp(prefix="airgrain-requests-"), "requests")


def read(spark, log, **options):
    return read_feed(spark, feed(log, **options), "2025-03-01", "2025-03-05", limit=4, rate=10000.0, backoff=0.0, retries=1)


def test_all_pages_of_all_days_are_read(spark, log):
    got = rows_of(read(spark, log).select("location_id", "value", "longitude", "date_local"))
    local = dt.datetime(2025, 3, 1, 7, 30)
    placed = [r for r in READINGS if r["coordinates"]]
    assert got == sorted(((str(r["locationId"]), r["value"], float(r["locationId"]), local) for r in placed), key=repr)
    assert len(requests(log)) == 12  # ten readings a day, four on a page


@pytest.mark.parametrize("condition,days,lists", [
    ("country = 'XA' AND parameter IN ('o3', 'no2')", 4, {"country": "XA", "parameter": "no2,o3"}),
    ("date_utc >= '2025-03-02 12:00:00' AND date_utc < '2025-03-04'", 2, {}),
    ("date_utc = '2025-03-02 01:00:00'", 1, {}),
    ("city = 'Bel, Upper' AND country <> 'XB'", 4, {}),
    ("country = 'XA' AND country IN ('XB', 'XC')", 0, {}),
    ("date_utc > '2026-01-01'", 0, {}),
    ("country = 'XA' OR value > 15", 4, {}),
])
def test_filters_reach_the_requests_and_hold_for_the_rows(spark, log, condition, days, lists):
    whole = read(spark, log + "-whole").drop("ingestion_timestamp")
    stored = spark.createDataFrame(whole.collect(), whole.schema)
    assert rows_of(read(spark, log).where(condition).drop("ingestion_timestamp")) == rows_of(stored.where(condition))
    sent = requests(log) if os.path.exists(log) else []
    assert len({r["date_from"] for r in sent}) == days
    assert all({k: r[k] for k in ("parameter", "country", "city") if k in r} == lists for r in sent)


def test_a_page_that_stays_refused_fails_the_read(spark, log):
    with pytest.raises(Exception, match="page 1 of 2025-03-03 could not be fetched: http 503"):
        read(spark, log, refuse="2025-03-03").collect()
