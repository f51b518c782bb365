"""The paged measurement feed as a Spark data source: filters on the DataFrame become request parameters.

``read_feed(...).where("country = 'IN' AND date_utc >= '2025-03-01'")`` asks the
service for that country and those days only. Spark applies every filter again
to the rows that arrive, so a service that filters by whole days, or that takes
no notice of a parameter, doesn't change the result.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from airgrain.session import prepare
from airgrain.sources.rest import _call, _rate_capped, _ship_by_value

FEED_SCHEMA = (
    "location_id string, location string, parameter string, value double, unit string, city string, country string, "
    "latitude double, longitude double, date_utc timestamp, date_local timestamp_ntz, ingestion_timestamp timestamp"
)
LISTS = ("parameter", "country", "city")  # requests name the wanted values, joined by commas


class Days(InputPartition):
    """The days that one task requests."""

    def __init__(self, days: list[dt.date]):
        self.days = days


def _utc(moment: dt.datetime) -> dt.datetime:
    return moment.astimezone(dt.timezone.utc) if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def _time(text) -> dt.datetime | None:
    try:
        return dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def _number(value) -> float | None:
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def _text(value) -> str | None:
    return None if value is None else str(value)


def _reading(record: dict, fetched_at: dt.datetime) -> tuple:
    place, date = record.get("coordinates") or {}, record.get("date") or {}
    utc, local = _time(date.get("utc")), _time(date.get("local"))
    return (
        _text(record.get("locationId")), record.get("location"), record.get("parameter"), _number(record.get("value")),
        record.get("unit"), record.get("city"), record.get("country"), _number(place.get("latitude")),
        _number(place.get("longitude")), utc and _utc(utc), local and local.replace(tzinfo=None), fetched_at,
    )


class FeedReader(DataSourceReader):
    """Requests each day page by page; the days are dealt to a fixed number of tasks, which share the rate."""

    def __init__(self, fetch, first: dt.date, end: dt.date, limit: int, rate: float, tasks: int, retries: int, backoff: float):
        self.fetch, self.first, self.end, self.limit = fetch, first, end, limit
        self.rate, self.tasks, self.retries, self.backoff = rate, tasks, retries, backoff
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list) -> Iterator:
        for each in filters:
            column = ".".join(getattr(each, "attribute", ()))  # a negated filter has none
            if column in LISTS and isinstance(each, (EqualTo, In)):
                values = set(each.value if isinstance(each, In) else [each.value])
                self.wanted[column] = self.wanted.get(column, values) & values
            elif column == "date_utc" and isinstance(each, (GreaterThan, GreaterThanOrEqual)):
                self.first = max(self.first, _utc(each.value).date())
            elif column == "date_utc" and isinstance(each, (LessThan, LessThanOrEqual, EqualTo)):
                last = _utc(each.value) - dt.timedelta(microseconds=isinstance(each, LessThan))
                self.end = min(self.end, last.date() + dt.timedelta(days=1))
                if isinstance(each, EqualTo):
                    self.first = max(self.first, last.date())
            yield each

    def partitions(self) -> list[Days]:
        days = [self.first + dt.timedelta(days=i) for i in range((self.end - self.first).days)]
        if not all(self.wanted.values()):  # filters that exclude each other
            days = []
        return [Days(days[i :: self.tasks]) for i in range(min(self.tasks, len(days)))] or [Days([])]

    def read(self, partition: Days) -> Iterator[tuple]:
        fetch = _rate_capped(self.fetch, self.tasks / self.rate, time.sleep)
        # A value with a comma can't be told from two in a request, so Spark alone filters by such a list.
        lists = {k: ",".join(sorted(v)) for k, v in self.wanted.items() if not any("," in value for value in v)}
        for day in partition.days:
            window = {"date_from": day.isoformat(), "date_to": (day + dt.timedelta(days=1)).isoformat()}
            page, last = 1, 1
            while page <= last:
                params = {**window, **lists, "has_geo": "true", "order_by": "datetime", "sort": "asc", "limit": self.limit, "page": page}
                status, body, error = _call(fetch, "measurements", params, self.retries, self.backoff, time.sleep)
                if error or status != 200:
                    raise RuntimeError(f"page {page} of {day} could not be fetched: {error or status}")
                answer = json.loads(body)
                fetched_at = dt.datetime.now(dt.timezone.utc)
                for record in answer["results"]:
                    yield _reading(record, fetched_at)
                # Readings that arrive meanwhile may add pages.
                page, last = page + 1, int(answer["meta"].get("pages") or page)


def read_feed(spark: SparkSession, fetch: Callable[[str, dict], tuple], date_from: str, date_to: str, limit: int = 10000,
              rate: float = 5.0, tasks: int = 4, retries: int = 3, backoff: float = 5.0) -> DataFrame:
    """The feed's readings that have coordinates, from day ``date_from`` up to but not including ``date_to``.

    ``fetch(path, params) -> (status, body)`` sends a request, as in
    ``rest.rest_lookup``. Filters on parameter, country, city and date_utc
    reach it. Each action requests the pages again, so write the rows out
    before using them twice. A page that stays refused, or isn't a page of the
    feed, fails the job: no reading is left out in silence.
    """
    if rate <= 0 or tasks < 1:
        raise ValueError("rate must be positive and tasks at least 1")
    prepare(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    first, end = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)

    class MeasurementFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return "measurement_feed"

        def schema(self) -> str:
            return FEED_SCHEMA

        def reader(self, schema) -> FeedReader:
            return FeedReader(fetch, first, end, limit, rate, tasks, retries, backoff)

    _ship_by_value(_call, _reading, fetch)
    spark.dataSource.register(MeasurementFeed)
    return spark.read.format("measurement_feed").load().where("latitude IS NOT NULL AND longitude IS NOT NULL")
