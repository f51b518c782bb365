"""Top-1 per group, positions and pages against brute-force versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airgrain.operators import relational
from airgrain.sources.tables import read_table
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def measurements(spark):
    return read_table(spark, data_dir("odd"), "measurements")


@pytest.mark.parametrize("limit,page", [(50, 1), (50, 3), (997, 2), (4000, 1), (20000, 3)])
def test_page_slice_equals_slice_of_full_numbering(spark, measurements, limit, page):
    full = relational.order_by_time(measurements)
    first, last = (page - 1) * limit + 1, page * limit
    want = rows_of(full.where(F.col("position").between(first, last)))
    got = rows_of(relational.page_slice(measurements, limit=limit, page=page))
    assert got == want


def test_first_per_key_null_first_and_last_skips_null(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", None), ("b", "y"), ("b", "x"), ("c", None)], "k string, v string"
    )
    first = {r.k: r.f for r in relational.first_per_key(df, ["k"], "v", "f").collect()}
    assert first == {"a": None, "b": "x", "c": None}
    latest = {r.k: r.f for r in relational.first_per_key(df, ["k"], "v", "f", descending=True).collect()}
    assert latest == {"a": "x", "b": "y", "c": None}


def test_union_loads_fills_missing_columns(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "n")], "x int, y string")
    rows = sorted(map(tuple, relational.union_loads(a, b).collect()))
    assert rows == [(1, None), (2, "n")]
