"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrain import schemas
from airgrain.operators.relational import union_loads
from airgrain.session import prepare, table_path

DECLARED = {
    "air_quality_raw": schemas.RAW_SCHEMA,
    "measurements": schemas.MEASUREMENTS_SCHEMA,
    "place_responses": schemas.PLACE_RESPONSES_SCHEMA,
    "city_responses": schemas.CITY_RESPONSES_SCHEMA,
    "measurement_pages": schemas.MEASUREMENT_PAGES_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    prepare(spark)
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def scan_raw(spark: SparkSession, table_or_path: str) -> DataFrame:
    """Full scan of the raw snapshot table with the declared column types.

    ``table_or_path`` is a catalog table name or a Parquet path. The declared
    schema is imposed on read (never inferred) and the columns come out in
    table order.
    """
    prepare(spark)
    if "/" in table_or_path or table_or_path.endswith(".parquet"):
        df = spark.read.schema(schemas.RAW_SCHEMA).parquet(table_or_path)
    else:
        df = spark.table(table_or_path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RAW_SCHEMA.fields])


def read_loads(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Loads of one dataset, each stored in a folder of its own with the column types of its day.

    One read of all folders fails as soon as a column changed its type. Here
    folders with the same columns are read together, so the plan grows with
    the number of changes, not of loads, and their types are reconciled.
    """
    prepare(spark)
    alike: dict[str, list[str]] = {}
    schemas_found = {}
    for folder in folders:
        schema = spark.read.parquet(folder).schema
        alike.setdefault(schema.json(), []).append(folder)
        schemas_found[schema.json()] = schema
    return union_loads(*[spark.read.schema(schemas_found[key]).parquet(*paths) for key, paths in alike.items()])


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can read for a stored table.

    A table stored as a folder streams as is: every file added to it later is
    a new input. A table stored as a single file is given as a one-file glob,
    since a file stream needs a folder or a pattern.
    """
    from airgrain.session import path_exists

    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, path) and fs.getFileStatus(hpath).isDirectory():
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"
