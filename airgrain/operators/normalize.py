"""Reshaping of decoded documents and measurement records.

These replace the per-record Python mutations of a loader with projections:
each step is a ``select`` over typed columns, so they compose inside one
whole-stage-codegen span and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from airgrain.functions.timestamps import parse_utc_timestamp, parse_wall_clock


def usable_point(location: Column) -> Column:
    """True when a GeoJSON location is exactly of type ``Point`` with coordinates."""
    return F.coalesce((location["type"] == F.lit("Point")) & location["coordinates"].isNotNull(), F.lit(False))


def flatten_geo_point(df: DataFrame, col: str = "location") -> DataFrame:
    """Replace a usable GeoJSON point with ``geo_longitude`` and ``geo_latitude``.

    For a location of type exactly ``Point`` with coordinates, element 0 is the
    longitude and element 1 the latitude (NULL when the array is shorter;
    further elements are ignored) and the location becomes NULL. Other rows
    keep their location and get NULL coordinates.
    """
    loc = F.col(col)
    point = usable_point(loc)
    coords = loc["coordinates"]
    return df.select(
        *[F.when(~point, loc).alias(col) if c == col else F.col(c) for c in df.columns],
        F.when(point, F.get(coords, 0)).alias("geo_longitude"),
        F.when(point, F.get(coords, 1)).alias("geo_latitude"),
    )


def drop_columns(df: DataFrame, names=None) -> DataFrame:
    """Remove top-level columns named exactly (case sensitive); absent names are ignored."""
    if not names:
        return df
    drop = set(names)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def drop_keys(keys: Column, names=None) -> Column:
    """A key list without the given names, order kept (exact match)."""
    if not names:
        return keys
    return F.filter(keys, lambda k: ~k.isin(list(names)))


def _is_nested(dtype) -> bool:
    return isinstance(dtype, (StructType, ArrayType, MapType))


def primitives_first(df: DataFrame) -> DataFrame:
    """Stable reorder of the columns: scalar types first, then nested ones.

    The column type decides, not whether values are NULL.
    """
    scalars = [f.name for f in df.schema.fields if not _is_nested(f.dataType)]
    nested = [f.name for f in df.schema.fields if _is_nested(f.dataType)]
    return df.select(*[F.col(f"`{c}`") for c in scalars + nested])


def flatten_structs(df: DataFrame, sep: str = "__") -> DataFrame:
    """Flatten struct columns at any depth into ``parent__child`` columns.

    A NULL struct gives NULL in all its columns. Raises ``ValueError`` if two
    flattened names collide.
    """
    out: list[Column] = []
    names: list[str] = []

    def walk(expr: Column, name: str, dtype) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(expr[f.name], f"{name}{sep}{f.name}", f.dataType)
        else:
            out.append(expr.alias(name))
            names.append(name)

    for f in df.schema.fields:
        walk(F.col(f"`{f.name}`"), f.name, f.dataType)
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"flattened column names collide: {sorted(dupes)}")
    return df.select(*out)


def child_tables(df: DataFrame, key: str, sep: str = "__") -> dict[str, DataFrame]:
    """``df`` without its arrays, under the name "", and a table for each array at any depth, named by its path.

    Structs become ``parent__child`` columns. A row of a child table has the
    ``key`` of its document, its 0-based ``position`` in the array, and in
    ``parent`` the positions of the elements that the array lies in, from the
    outermost (none for an array of the document itself). Elements that are
    structs give their fields as columns, others the column ``value``. NULL and
    empty arrays have no rows; NULL elements have one. Raises ``ValueError`` if
    two columns of a table would have one name.
    """
    tables: dict[str, DataFrame] = {}

    def walk(rows: DataFrame, name: str, links: list[str], columns: list[tuple[str, Column, DataType]]) -> None:
        flat: dict[str, Column] = {}
        arrays: list[tuple[str, Column, DataType]] = []
        while columns:
            path, value, kind = columns.pop(0)
            if isinstance(kind, StructType):
                inner = [(f"{path}{sep}{f.name}" if path else f.name, value.getField(f.name), f.dataType) for f in kind.fields]
                columns = inner + columns
            elif isinstance(kind, ArrayType):
                arrays.append((path or "value", value, kind.elementType))
            elif (path or "value") in (*flat, *links):
                raise ValueError(f"two columns named {path!r} in table {name!r}")
            else:
                flat[path or "value"] = value
        tables[name] = rows.select(*links, *[value.alias(column) for column, value in flat.items()])
        for path, value, element in arrays:
            above = F.concat("parent", F.array("position")) if "parent" in links else F.array().cast("array<bigint>")
            inner = rows.select(F.col(key), above.alias("parent"), F.posexplode(value).alias("position", "_element"))
            inner = inner.withColumn("position", F.col("position").cast("bigint"))
            walk(inner, f"{name}{sep}{path}" if name else path, [key, "parent", "position"], [("", F.col("_element"), element)])

    walk(df, "", [key], [(f.name, F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields if f.name != key])
    return tables


def station_id(value: Column) -> Column:
    """A station id as text; a number sent with zero decimals (``2178.0``) is the whole number."""
    return F.regexp_replace(value, r"^(\d+)\.0+$", "$1")


def conform_measurements(records: DataFrame, record: str = "r", fetched_at: str = "fetched_at", keep=()) -> DataFrame:
    """Typed measurement columns from a decoded feed record struct.

    ``location_id`` is the station id as text; ``date_utc`` the instant of
    ``date.utc``; ``date_local`` the wall clock of ``date.local`` without its
    offset; ``ingestion_timestamp`` the fetch time of the page. Columns named
    in ``keep`` lead the output unchanged.
    """
    r = F.col(record)
    return stamp_ingestion(records, F.col(fetched_at)).select(
        *keep,
        station_id(r["locationId"]).alias("location_id"),
        r["location"].alias("location"),
        r["parameter"].alias("parameter"),
        r["value"].alias("value"),
        r["unit"].alias("unit"),
        r["city"].alias("city"),
        r["country"].alias("country"),
        r["coordinates"]["latitude"].alias("latitude"),
        r["coordinates"]["longitude"].alias("longitude"),
        parse_utc_timestamp(r["date"]["utc"]).alias("date_utc"),
        parse_wall_clock(r["date"]["local"]).alias("date_local"),
        "ingestion_timestamp",
    )


def measurements_to_stored(df: DataFrame, keep=()) -> DataFrame:
    """The declared ten-column stored shape: nested coordinates, flat dates, no station id.

    Columns named in ``keep`` lead the output unchanged.
    """
    return df.select(
        *keep,
        "location",
        "parameter",
        "value",
        "unit",
        "city",
        "country",
        F.struct(F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude")).alias("coordinates"),
        "date_utc",
        F.col("date_local").cast("timestamp_ntz").alias("date_local"),
        "ingestion_timestamp",
    )


def stamp_ingestion(df: DataFrame, at=None, name: str = "ingestion_timestamp") -> DataFrame:
    """Add a UTC ingestion time: a given instant, a column, or the query's current time."""
    if at is None:
        value = F.current_timestamp()
    elif isinstance(at, Column):
        value = at
    else:
        value = F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def apply_steps(df: DataFrame, steps) -> DataFrame:
    """Apply ordered user steps: a callable transforms the frame, a Column filters it."""
    for step in steps:
        df = df.where(step) if isinstance(step, Column) else df.transform(step)
    return df


# Reference SQL (DuckDB): the measurements with their coordinates flattened.
FLATTEN_STRUCTS_SQL = """
SELECT location_id, location, parameter, value, unit, city, country, coordinates.latitude AS coordinates__latitude,
  coordinates.longitude AS coordinates__longitude, date_utc, date_local, ingestion_timestamp
FROM measurements
"""
