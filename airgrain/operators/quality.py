"""Data-quality assertions over the models.

Each check returns its failing rows as a DataFrame; ``quality_report``
evaluates a list of assertions to one small table of failure counts. Checks
report and never raise, so a failing assertion cannot stop a rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrain.schemas import QUALITY_REPORT_SCHEMA


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` held by more than one row, with their counts.

    A partial + final count aggregate: a value held by millions of rows is
    counted map-side before the shuffle.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1).select(F.col(col).alias("value"), "n")


def check_not_null(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """Rows whose ``col`` is NULL, with the ``keep`` columns (default all)."""
    failing = df.where(F.col(col).isNull())
    return failing.select(*keep) if keep else failing


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None,
                      cast: str | None = None, report_id: str = "measurement_id") -> DataFrame:
    """Child rows whose non-NULL ``key`` has no match in ``parent``.

    ``cast`` converts the child's key before matching (the fact's text date id
    against the calendar's date). Output: foreign_key, the child's
    ``report_id`` and the unmatched value as text. A left anti join; adaptive
    execution broadcasts the parent when its measured size is small.
    """
    parent_key = parent_key or key
    probe = F.col(key).cast(cast) if cast else F.col(key)
    keyed = child.where(F.col(key).isNotNull()).select(
        F.col(report_id).alias("_report_id"), F.col(key).cast("string").alias("_value"), probe.alias("_probe")
    )
    parents = parent.select(F.col(parent_key).alias("_probe")).where(F.col("_probe").isNotNull()).distinct()
    missing = keyed.join(parents, "_probe", "left_anti")
    return missing.select(
        F.lit(key).alias("foreign_key"), F.col("_report_id").alias(report_id), F.col("_value").alias("value")
    )


@dataclass(frozen=True)
class Assertion:
    model: str
    column: str
    check: str  # "unique" or "not_null"


# The ten assertions run after every warehouse rebuild.
WAREHOUSE_ASSERTIONS = [
    Assertion("dim_geography", "geography_id", "unique"),
    Assertion("dim_geography", "geography_id", "not_null"),
    Assertion("dim_time", "date_id", "unique"),
    Assertion("dim_time", "date_id", "not_null"),
    Assertion("fact_air_quality", "measurement_id", "unique"),
    Assertion("fact_air_quality", "measurement_id", "not_null"),
    Assertion("fact_air_quality", "geography_id", "not_null"),
    Assertion("fact_air_quality", "date_id", "not_null"),
    Assertion("air_quality_mart", "measurement_id", "unique"),
    Assertion("air_quality_mart", "measurement_id", "not_null"),
]


def _model_checks(df: DataFrame, model: str, items: list[Assertion]) -> DataFrame:
    """Failure counts of one model's assertions in a single pass.

    With a uniqueness check on column ``c``, the model is grouped once by
    ``c`` (partial + final aggregate); the group counts give both the
    duplicated values and the NULL count of ``c``, and the NULL counts of the
    model's other not-null columns ride along as group sums. Without one, a
    single global aggregate counts the NULLs.
    """
    uniques = [a for a in items if a.check == "unique"]
    key = uniques[0].column if uniques else None
    others = [a.column for a in items if a.check == "not_null" and a.column != key]
    others = list(dict.fromkeys(others))
    if key is None:
        totals = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in others])
    else:
        groups = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in others]
        )
        totals = groups.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias(f"unique_{key}"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias(f"null_{key}"),
            *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"null_{c}") for c in others],
        )
    extra = [a for a in uniques[1:]]
    picked = []
    for a in items:
        if a in extra:
            continue
        name = f"unique_{a.column}" if a.check == "unique" else f"null_{a.column}"
        picked.append((a, name))
    stack = ", ".join(f"'{a.column}', '{a.check}', CAST({name} AS BIGINT)" for a, name in picked)
    rows = totals.selectExpr(f"stack({len(picked)}, {stack}) AS (column, check, failures)")
    parts = [rows.select(F.lit(model).alias("model"), "column", "check", "failures")]
    for a in extra:
        failures = check_unique(df, a.column).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(failures.select(F.lit(model).alias("model"), F.lit(a.column).alias("column"),
                                     F.lit("unique").alias("check"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(tables: dict[str, DataFrame], assertions=WAREHOUSE_ASSERTIONS) -> DataFrame:
    """One row per assertion: model, column, check, failures and passed.

    For ``unique`` the failures are the distinct non-NULL values held by more
    than one row; for ``not_null`` the NULL rows. Each model is read once for
    all of its assertions (see ``_model_checks``).
    """
    by_model: dict[str, list[Assertion]] = {}
    for a in assertions:
        if a.check not in ("unique", "not_null"):
            raise ValueError(f"unknown check {a.check!r}")
        by_model.setdefault(a.model, []).append(a)
    parts = [_model_checks(tables[model], model, items) for model, items in by_model.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.withColumn("passed", F.col("failures") == 0)
    return report.select(*[F.col(f.name).cast(f.dataType) for f in QUALITY_REPORT_SCHEMA.fields])


def _over_models(select: str) -> str:
    from airgrain.plans.models import AIR_QUALITY_MART_SQL, DIM_GEOGRAPHY_SQL, FACT_AIR_QUALITY_SQL

    dim_time = """SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-03-30', INTERVAL 1 DAY)) AS DATE) AS date_id"""
    return (
        f"WITH fact AS ({FACT_AIR_QUALITY_SQL}), geo AS ({DIM_GEOGRAPHY_SQL}), mart AS ({AIR_QUALITY_MART_SQL}),\n"
        f"dim_time AS ({dim_time})\n{select}"
    )


# Reference SQL (DuckDB) over the models of the air_quality_raw view; the
# calendar runs from 2025-01-01 to one year after 2025-03-31.
CHECK_UNIQUE_SQL = _over_models("""
SELECT measurement_id AS value, count(*) AS n FROM fact WHERE measurement_id IS NOT NULL
GROUP BY measurement_id HAVING count(*) > 1
""")

CHECK_UNIQUE_BY_DAY_SQL = CHECK_UNIQUE_SQL.replace(
    "FROM air_quality_raw", "FROM (SELECT * FROM air_quality_raw WHERE load_date <= DATE '2025-03-01')"
)

CHECK_NOT_NULL_SQL = _over_models("SELECT measurement_id, geography_id, date_id FROM fact WHERE date_id IS NULL")

CHECK_FOREIGN_KEY_SQL = _over_models("""
SELECT 'geography_id' AS foreign_key, measurement_id, geography_id AS value FROM fact
WHERE geography_id IS NOT NULL AND geography_id NOT IN (SELECT geography_id FROM geo)
UNION ALL
SELECT 'date_id', measurement_id, date_id FROM fact
WHERE date_id IS NOT NULL AND CAST(date_id AS DATE) NOT IN (SELECT date_id FROM dim_time)
""")

QUALITY_REPORT_SQL = _over_models("""
, r AS (
  SELECT 'dim_geography' AS model, 'geography_id' AS "column", 'unique' AS "check",
    (SELECT count(*) FROM (SELECT geography_id FROM geo WHERE geography_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'dim_geography', 'geography_id', 'not_null', (SELECT count(*) FROM geo WHERE geography_id IS NULL)
  UNION ALL SELECT 'dim_time', 'date_id', 'unique',
    (SELECT count(*) FROM (SELECT date_id FROM dim_time WHERE date_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_time', 'date_id', 'not_null', (SELECT count(*) FROM dim_time WHERE date_id IS NULL)
  UNION ALL SELECT 'fact_air_quality', 'measurement_id', 'unique',
    (SELECT count(*) FROM (SELECT measurement_id FROM fact WHERE measurement_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_air_quality', 'measurement_id', 'not_null', (SELECT count(*) FROM fact WHERE measurement_id IS NULL)
  UNION ALL SELECT 'fact_air_quality', 'geography_id', 'not_null', (SELECT count(*) FROM fact WHERE geography_id IS NULL)
  UNION ALL SELECT 'fact_air_quality', 'date_id', 'not_null', (SELECT count(*) FROM fact WHERE date_id IS NULL)
  UNION ALL SELECT 'air_quality_mart', 'measurement_id', 'unique',
    (SELECT count(*) FROM (SELECT measurement_id FROM mart WHERE measurement_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'air_quality_mart', 'measurement_id', 'not_null', (SELECT count(*) FROM mart WHERE measurement_id IS NULL)
)
SELECT model, "column", "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
""")
