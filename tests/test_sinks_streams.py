"""Writers, the lake, incremental streams, the daily run and the plans they produce."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from airgrain import jobs, schemas
from airgrain.plans import daily, models, uniqueness, warehouse
from airgrain.sinks import lake, writers
from airgrain.sources.tables import read_table
from airgrain.streaming import dedup, loads
from tests.conftest import data_dir, rows_of


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"airgrain-{name}-"), name)


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, data_dir("sf0.001"), "air_quality_raw")


def test_replace_append_and_stream_rerun(spark, raw):
    day = raw.where(F.col("load_date") == F.lit("2025-01-15").cast("date"))
    n = day.count()
    replaced = _scratch("replace")
    writers.write_replace(day, replaced)
    writers.write_replace(day, replaced)
    assert writers.read_landed(spark, replaced, schemas.RAW_SCHEMA).count() == n
    appended = _scratch("append")
    writers.write_append(day, appended)
    writers.write_append(day, appended)
    assert spark.read.parquet(appended).count() == 2 * n
    root, target, ckpt = _scratch("lake"), _scratch("target"), _scratch("ckpt")
    lake.land_daily_partitions(day, root)
    assert loads.incremental_load(spark, root, target, ckpt) == n
    assert loads.incremental_load(spark, root, target, ckpt) == 0
    assert spark.read.parquet(target).count() == n


def test_json_round_trip_keeps_values(spark, raw):
    day = raw.where(F.col("load_date") == F.lit("2025-01-16").cast("date"))
    target = _scratch("json")
    writers.write_replace(day, target, "json")
    assert rows_of(writers.read_landed(spark, target, schemas.RAW_SCHEMA)) == rows_of(day)


def test_unknown_destination_raises_before_writing(spark, raw):
    target = _scratch("dest")
    with pytest.raises(ValueError):
        writers.write_destination(raw, "warehouse", target)
    assert not os.path.exists(target)


def test_retention_ages(spark):
    rows = [(dt.date(2025, 3, 31) - dt.timedelta(days=age),) for age in (29, 30, 31)]
    df = spark.createDataFrame(rows, "load_date date")
    split = writers.apply_retention(df, "2025-03-31", 30)
    assert [r.load_date for r in split["kept"].collect()] == [dt.date(2025, 3, 2)]
    assert sorted(r.load_date for r in split["expired"].collect()) == [dt.date(2025, 3, 1), dt.date(2025, 2, 28)][::-1]


def test_lake_layout_and_day_scan_prunes(spark, raw):
    root = _scratch("lake")
    lake.land_daily_partitions(raw, root)
    assert os.path.isdir(os.path.join(root, "year=2025", "month=02", "day=10"))
    scan = lake.scan_daily_partition(spark, root, "2025-02-10")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day#" in plan
    assert scan.count() == raw.where(F.col("load_date") == F.lit("2025-02-10").cast("date")).count()
    lake.land_daily_partitions(raw.where(F.col("load_date") == F.lit("2025-02-10").cast("date")), root)
    assert lake.read_lake(spark, root).count() == raw.count()


def test_stream_in_waves_equals_batch(spark, raw):
    root, target, ckpt = _scratch("lake"), _scratch("fact"), _scratch("ckpt")
    for wave in jobs._arrival_waves(raw, waves=3):
        lake.land_daily_partitions(wave, root)
        loads.streaming_fact(spark, root, target, ckpt)
    loads.streaming_fact(spark, root, target, ckpt)
    batch = models.fact_air_quality(models.stg_air_quality(raw))
    streamed = loads.read_target(spark, target, batch.schema)
    assert rows_of(streamed) == rows_of(batch)


def test_dedup_stream_keeps_first_arrival_across_batches(spark):
    m = read_table(spark, data_dir("sf0.001"), "measurements")
    source, target, ckpt = _scratch("src"), _scratch("dedup"), _scratch("ckpt")
    cut = F.lit("2025-02-15 00:00:00").cast("timestamp")
    loads.land_measurements(m.where(F.col("ingestion_timestamp") < cut), source)
    dedup.late_data_reload(spark, source, target, ckpt)
    loads.land_measurements(m.where(F.col("ingestion_timestamp") >= cut), source)
    dedup.late_data_reload(spark, source, target, ckpt)
    dedup.late_data_reload(spark, source, target, ckpt)
    got = dedup.read_deduplicated(spark, target)
    assert rows_of(got) == rows_of(dedup.drop_refetched(m))


def test_daily_run_rerun_is_idempotent(spark):
    tables = data_dir("sf0.001")
    raw = read_table(spark, tables, "air_quality_raw")
    responses = read_table(spark, tables, "city_responses")
    day = dt.date(2025, 3, 1)
    raw_root, lake_root, wh = _scratch("raw"), _scratch("lake"), _scratch("wh")
    raw.where(F.col("load_date") < F.lit(day.isoformat()).cast("date")).write.partitionBy("load_date").parquet(raw_root)
    first = {r.table: r.rows for r in daily.daily_run(spark, responses, day, lake_root, raw_root, wh, prefix="t_")["counts"].collect()}
    second = daily.daily_run(spark, responses, day, lake_root, raw_root, wh, prefix="t_")
    again = {r.table: r.rows for r in second["counts"].collect()}
    assert first == again
    landed = daily.day_snapshots(responses, day).count()
    assert first["landed"] == landed > 0
    before = raw.where(F.col("load_date") < F.lit(day.isoformat()).cast("date")).count()
    assert first["air_quality_raw"] == before + landed
    assert first["fact_air_quality"] == first["air_quality_raw"]
    assert second["report"].count() == 10


def test_approximate_reports_are_close(spark):
    tables = data_dir("sf0.01")
    q = jobs.approx_aqi_quantiles(spark, tables).collect()
    mart = jobs.air_quality_mart_view(spark, tables).where(F.col("aqi_us").isNotNull())
    exact = {}
    for r in mart.groupBy("city", "state", "country").agg(F.sort_array(F.collect_list("aqi_us")).alias("v")).collect():
        exact[(r.city, r.state, r.country)] = r.v
    import math

    for r in q:
        values = exact[(r.city, r.state, r.country)]
        assert r.n == len(values)
        slack = max(1, math.ceil(0.01 * r.n))
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * r.n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
    approx = {r.load_date: r.cities for r in jobs.approx_distinct_cities(spark, tables).collect()}
    raw = read_table(spark, tables, "air_quality_raw").where(F.col("city").isNotNull())
    exact_days = {r.load_date: r.n for r in raw.groupBy("load_date").agg(F.count_distinct(F.struct("city", "state", "country")).alias("n")).collect()}
    assert approx.keys() == exact_days.keys()
    assert all(abs(approx[d] - exact_days[d]) <= 0.05 * exact_days[d] for d in exact_days)


def test_positions_do_not_depend_on_partitioning(spark):
    m = read_table(spark, data_dir("sf0.001"), "measurements")
    a = rows_of(jobs.relational.order_by_time(m))
    b = rows_of(jobs.relational.order_by_time(m.repartition(7)))
    assert a == b
    assert sorted(r[0] for r in a) == list(range(1, len(a) + 1))


def test_fact_plan_has_no_shuffle_and_mart_broadcasts(spark, raw):
    fact = models.fact_air_quality(models.stg_air_quality(raw))
    assert "Exchange" not in fact._jdf.queryExecution().executedPlan().toString()
    mart = jobs.air_quality_mart_view(spark, data_dir("sf0.001"))
    mart.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in mart._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in mart._jdf.queryExecution().executedPlan().toString()


def test_dedup_with_one_file_per_batch(spark):
    m = read_table(spark, data_dir("sf0.001"), "measurements")
    source, target, ckpt = _scratch("src"), _scratch("dedup"), _scratch("ckpt")
    for lo, hi in (("2025-01-01", "2025-02-01"), ("2025-02-01", "2025-03-01"), ("2025-03-01", "2025-05-01")):
        part = m.where(F.col("ingestion_timestamp").between(F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp"))
                       & (F.col("ingestion_timestamp") < F.lit(hi).cast("timestamp")))
        part.coalesce(1).write.mode("append").parquet(source)
    dedup.late_data_reload(spark, source, target, ckpt, max_files_per_trigger=1)
    assert rows_of(dedup.read_deduplicated(spark, target)) == rows_of(dedup.drop_refetched(m))


def test_filters_reach_the_scan(spark):
    m = read_table(spark, data_dir("sf0.001"), "measurements")
    from airgrain.operators import filters

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = filters.filter_countries(filters.filter_lookback(m, "2025-03-08"), ["XA"])._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "EqualTo(country,XA)" in pushed or "In(country" in pushed
    assert "GreaterThanOrEqual(date_utc" in pushed and "LessThan(date_utc" in pushed
    assert "ReadSchema" in plan


def test_daily_run_over_history_matches_copied_table(spark):
    tables = data_dir("sf0.001")
    raw = read_table(spark, tables, "air_quality_raw")
    responses = read_table(spark, tables, "city_responses")
    day = dt.date(2025, 3, 1)
    history = raw.where(F.col("load_date") < F.lit(day.isoformat()).cast("date"))
    copied = _scratch("raw")
    history.write.partitionBy("load_date").parquet(copied)
    a = daily.daily_run(spark, responses, day, _scratch("lake"), copied, _scratch("wh"), prefix="c_")
    b_root = _scratch("days")
    first_counts, first_report = rows_of(a["counts"]), rows_of(a["report"])
    b = daily.daily_run(spark, responses, day, _scratch("lake"), b_root, _scratch("wh"), prefix="h_", history=history)
    b_counts, b_report = rows_of(b["counts"]), rows_of(b["report"])
    b2 = daily.daily_run(spark, responses, day, _scratch("lake"), b_root, _scratch("wh"), prefix="h_", history=history)
    assert first_counts == b_counts == rows_of(b2["counts"])
    assert first_report == b_report


def test_warehouse_tables_keep_descriptions(spark, raw):
    from airgrain.plans import warehouse

    built = warehouse.build_warehouse(spark, raw, _scratch("wh"), as_of="2025-03-31", prefix="d_")
    fields = {f.name: f.metadata.get("comment") for f in spark.table("d_air_quality_mart").schema.fields}
    assert fields["aqi_us"] == warehouse.DESCRIPTIONS["aqi_us"]
    assert spark.table("d_dim_time").count() == 454
    assert {r.model for r in built["report"].collect()} == {"dim_geography", "dim_time", "fact_air_quality", "air_quality_mart"}
    assert spark.table("d_stg_air_quality").count() == raw.count()


def test_incremental_day_equals_full_rebuild(spark):
    from airgrain.plans import incremental

    tables = data_dir("sf0.001")
    raw = read_table(spark, tables, "air_quality_raw")
    responses = read_table(spark, tables, "city_responses")
    day = dt.date(2025, 3, 1)
    history = raw.where(F.col("load_date") < F.lit(day.isoformat()).cast("date"))
    full = daily.daily_run(spark, responses, day, _scratch("lake"), _scratch("days"), _scratch("wh"), prefix="f_",
                           history=history)
    want_counts, want_report = rows_of(full["counts"]), rows_of(full["report"])
    want_geo = rows_of(spark.table("f_dim_geography"))
    want_mart = rows_of(spark.table("f_air_quality_mart"))
    fact_root, state_root = _scratch("fact"), _scratch("state")
    incremental.backfill(spark, history, fact_root, state_root)
    roots = dict(lake_root=_scratch("lake"), raw_root=_scratch("days"), fact_root=fact_root, state_root=state_root,
                 warehouse_root=_scratch("wh"))
    for _ in range(2):  # a rerun of the day leaves the same tables
        inc = incremental.daily_run_incremental(spark, responses, day, prefix="i_", history=history, **roots)
        assert rows_of(inc["counts"]) == want_counts
        assert rows_of(inc["report"]) == want_report
        assert rows_of(spark.table("i_dim_geography")) == want_geo
        assert rows_of(spark.table("i_air_quality_mart")) == want_mart


def test_declared_table_needs_every_declared_column(spark, raw):
    with pytest.raises(ValueError):
        writers.write_declared_table(raw.drop("row_id"), "declared_raw", schemas.RAW_SCHEMA, path=_scratch("declared"))
    writers.write_declared_table(raw, "declared_raw", schemas.RAW_SCHEMA, path=_scratch("declared"),
                                 descriptions={"row_id": "Row id assigned at landing"})
    field = [f for f in spark.table("declared_raw").schema.fields if f.name == "row_id"][0]
    assert field.metadata.get("comment") == "Row id assigned at landing"


def test_only_paths_made_by_the_run_are_deleted(spark):
    from airgrain.session import delete_created_path

    kept, made = _scratch("kept"), _scratch("made")
    os.makedirs(kept)
    os.makedirs(made)
    assert delete_created_path(spark, kept, created_by_this_run=False) is False
    assert os.path.isdir(kept)
    assert delete_created_path(spark, made, created_by_this_run=True) is True
    assert not os.path.exists(made)


def test_bucketed_fact_and_geography_join_in_place(spark, tmp_path):
    raw = read_table(spark, data_dir("odd"), "air_quality_raw")
    plain = warehouse.build_warehouse(spark, raw, str(tmp_path / "plain"), as_of="2025-03-31", prefix="plain_")["tables"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        built = warehouse.build_warehouse(spark, raw, str(tmp_path / "buckets"), as_of="2025-03-31", prefix="bucketed_", buckets=4)
        tables = built["tables"]
        mart = models.air_quality_mart(tables["fact_air_quality"], tables["dim_geography"])
        plan = mart._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert rows_of(mart) == rows_of(tables["air_quality_mart"]) == rows_of(plain["air_quality_mart"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_day_of_an_existing_lake_is_read_without_writing(spark, tmp_path):
    raw, root = read_table(spark, data_dir("odd"), "air_quality_raw"), str(tmp_path / "lake")
    lake.land_daily_partitions(raw, root)
    day = jobs.scan_daily_partition(spark, str(tmp_path / "no tables here"), "2025-02-10", lake_root=root)
    assert rows_of(day) == rows_of(raw.where("load_date = DATE '2025-02-10'"))


def _fact_days(spark, days):
    """days: load day -> measurement ids."""
    rows = [(i, day) for day, ids in days.items() for i in ids]
    return spark.createDataFrame(rows, "measurement_id string, load_date string").withColumn("load_date", F.to_date("load_date"))


def test_repeated_ids_are_kept_up_day_by_day(spark, tmp_path):
    days = {
        "2025-01-01": ["a", "b", "b", None, *map(str, range(3000))],
        "2025-01-02": ["c", None, None],
        "2025-01-03": ["a", "b", "d", "d", "17", "2999", "new"],
        "2025-01-05": ["a", "c", "e"],
    }
    fact, state = str(tmp_path / "fact"), str(tmp_path / "unique")
    write = lambda part: part.write.mode("append").partitionBy("load_date").parquet(fact)
    first = dict(list(days.items())[:2])
    write(_fact_days(spark, first))
    uniqueness.start(spark, fact, state)
    for day in ("2025-01-03", "2025-01-05"):
        write(_fact_days(spark, {day: days[day]}))
        for _ in range(2):  # a day that is run again gives the same
            found = uniqueness.add_day(spark, fact, state, day)
            expected = uniqueness.check_unique(spark.read.parquet(fact), "measurement_id")
            assert rows_of(found) == rows_of(expected)
    assert uniqueness.days_that_may_hold(spark, state, _fact_days(spark, {"2025-01-05": ["a", "c", "e"]}), "2025-01-05").keys() == {
        "2025-01-01", "2025-01-02", "2025-01-03"
    }
    assert list(uniqueness.days_that_may_hold(spark, state, _fact_days(spark, {"2025-01-05": ["c", "e"]}), "2025-01-05")) == ["2025-01-02"]


def test_tables_are_published_by_a_switch_of_location(spark, tmp_path):
    path = str(tmp_path / "switched")
    write = lambda df: writers.materialize_table(df, "switched", path, {"id": "Row number"})
    write(spark.range(5))
    before = spark.table("switched")
    broken = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("no more"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="no more"):
        write(broken)
    assert spark.table("switched").count() == 5
    write(spark.table("switched").union(spark.range(5, 8)))  # built from the rows that it replaces
    assert (before.count(), spark.table("switched").count()) == (5, 8)
    assert spark.table("switched").schema["id"].metadata["comment"] == "Row number"
    write(spark.range(3).select("id", F.lit("x").alias("more")))
    assert spark.table("switched").columns == ["id", "more"] and spark.table("switched").count() == 3
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("switched")] == ["switched"]
