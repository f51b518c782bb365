"""Loads whose column types changed, and pages from the store by reading hour."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from airgrain.operators import relational
from airgrain.sinks import hours
from airgrain.sources.tables import read_loads, read_table
from tests.conftest import data_dir, rows_of


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="airgrain-loads-")


def test_stored_loads_with_changed_types_read_back_whole(spark):
    root = new_folder()
    loads = {
        "a": ([(1, 7, "2025-01-01", None)], "id int, value bigint, day string, note void"),
        "b": ([(2, 7.5, "x", "n")], "id bigint, value double, day string, note string"),
        "c": ([(3, 8, "y", None)], "id int, value bigint, day string, note string"),
        "d": ([(4, None)], "id int, value bigint"),
    }
    for name, (rows, schema) in loads.items():
        spark.createDataFrame(rows, schema).drop(*(["note"] if name == "a" else [])).write.parquet(f"{root}/{name}")
    got = read_loads(spark, [f"{root}/{n}" for n in loads])
    assert dict(got.dtypes) == {"id": "bigint", "value": "double", "day": "string", "note": "string"}
    assert rows_of(got.select("id", "value", "day", "note")) == [
        (1, 7.0, "2025-01-01", None), (2, 7.5, "x", "n"), (3, 8.0, "y", None), (4, None, None, None)
    ]


@pytest.mark.parametrize("older,newer,kind,values", [
    ("CAST(5 AS BIGINT)", "'n/a'", "string", ["5", "n/a"]),
    ("CAST(1.25 AS DECIMAL(5,2))", "9223372036854775807", "decimal(21,2)", [decimal.Decimal("1.25"), decimal.Decimal(2**63 - 1)]),
    ("DATE '2025-01-02'", "TIMESTAMP_NTZ '2025-01-02 03:00:00'", "timestamp_ntz",
     [dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 2, 3)]),
    ("named_struct('a', 1)", "named_struct('b', 'x', 'a', 2.5D)", "struct<a:double,b:string>", [(1.0, None), (2.5, "x")]),
    ("CAST(NULL AS STRUCT<a: INT>)", "named_struct('a', 2.5D)", "struct<a:double>", [None, (2.5,)]),
    ("array(1, NULL)", "array(1.5D)", "array<double>", [[1.0, None], [1.5]]),
    ("array(1, 2)", "'x'", "string", ["[1,2]", "x"]),
])
def test_a_changed_column_gets_a_type_for_all_values(spark, older, newer, kind, values):
    got = relational.union_loads(spark.sql(f"SELECT 1 AS load, {older} AS v"), spark.sql(f"SELECT 2 AS load, {newer} AS v"))
    assert dict(got.dtypes)["v"] == kind
    assert [tuple(r.v) if hasattr(r.v, "asDict") else r.v for r in got.orderBy("load").collect()] == values


@pytest.fixture(scope="module")
def store(spark):
    """The odd table (repeated rows, readings without a time) in three loads, one of them written twice."""
    rows = read_table(spark, data_dir("odd"), "measurements")
    path, part = new_folder(), F.pmod(F.xxhash64("location_id", "parameter"), F.lit(3))
    hours.add_load(rows, path, "1")
    for load in range(3):
        hours.add_load(rows.where(part == load), path, str(load))
    hours.add_load(rows.limit(0), path, "nothing")
    return rows, path


@pytest.mark.parametrize("limit,page", [(50, 1), (50, 3), (997, 2), (20000, 1), (20000, 3)])
def test_stored_page_equals_the_page_of_all_rows(spark, store, limit, page):
    rows, path = store
    assert rows_of(hours.stored_page(spark, path, limit, page)) == rows_of(relational.page_slice(rows, limit, page))


def test_a_page_reads_only_the_files_of_its_hours(spark):
    path, start = new_folder(), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    for day in range(3):  # ten hours a day with three readings each
        times = [(start + dt.timedelta(days=day, minutes=20 * i),) for i in range(30)]
        rows = spark.createDataFrame(times, "date_utc timestamp")
        for name, kind in [("location_id", "string"), ("parameter", "string"), ("ingestion_timestamp", "timestamp"), ("value", "double")]:
            rows = rows.withColumn(name, F.lit(None).cast(kind))
        hours.add_load(rows, path, str(day))
    index = hours.load_index(spark, path)
    assert index.agg(F.sum("n"), F.count_distinct("hour")).first() == (90, 30)
    second_day = (start + dt.timedelta(days=1)).timestamp() // 3600
    own = {r.file for r in index.where(F.col("hour").between(second_day, second_day + 23)).collect()}
    for file in {r.file for r in index.collect()} - own:  # the other days can't be read any more
        with open(f"{path}/{file}", "wb") as out:
            out.write(b"not a table")
    page = hours.stored_page(spark, path, limit=10, page=5).orderBy("position").collect()
    assert [r.position for r in page] == list(range(41, 51))


def test_an_empty_store_has_empty_pages(spark):
    assert hours.stored_page(spark, new_folder(), 10, 1).count() == 0
    with pytest.raises(ValueError):
        hours.stored_page(spark, new_folder(), 10, 0)
