"""Properties: results do not depend on partitioning; keys equal a plain MD5 of the joined text."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airgrain.functions.keys import NULL_SENTINEL, surrogate_key
from airgrain.plans import models
from airgrain.sources.tables import read_table
from tests.conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, data_dir("odd"), "air_quality_raw")


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_models_do_not_depend_on_partitioning(spark, raw, parts):
    base = models.build_models(spark, raw, as_of="2025-03-31")
    shuffled = models.build_models(spark, raw.repartition(parts), as_of="2025-03-31")
    for name in ("dim_geography", "fact_air_quality", "air_quality_mart", "stg_cities"):
        assert rows_of(base[name]) == rows_of(shuffled[name]), name


names = st.one_of(st.none(), st.text(alphabet=st.sampled_from("ab-é ÇZ_1"), max_size=6))


def python_key(*fields) -> str:
    text = "-".join(NULL_SENTINEL if f is None else f for f in fields)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(names, names, names), min_size=1, max_size=8))
def test_surrogate_key_equals_python_md5(spark, triples):
    df = spark.createDataFrame(triples, "a string, b string, c string")
    got = [r.k for r in df.select(surrogate_key("a", "b", "c").alias("k")).collect()]
    assert got == [python_key(*t) for t in triples]
