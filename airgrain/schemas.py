"""Declared schemas of the stored tables and of the JSON response bodies.

Bodies are always parsed with these declared types, never by inference, so a
value that does not fit (such as a fractional AQI) is detected instead of
silently widening a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _fields(*pairs) -> list[StructField]:
    return [StructField(name, dtype, True) for name, dtype in pairs]


# Flat snapshot columns shared by the lake and the raw table, in table order.
SNAPSHOT_FIELDS = _fields(
    ("city", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("current__pollution__ts", StringType()),
    ("current__pollution__aqius", LongType()),
    ("current__pollution__mainus", StringType()),
    ("current__pollution__aqicn", LongType()),
    ("current__pollution__maincn", StringType()),
    ("current__weather__ts", StringType()),
    ("current__weather__tp", LongType()),
    ("current__weather__pr", LongType()),
    ("current__weather__hu", LongType()),
    ("current__weather__ws", DoubleType()),
    ("current__weather__wd", LongType()),
    ("current__weather__ic", StringType()),
    ("geo_longitude", DoubleType()),
    ("geo_latitude", DoubleType()),
)

# Columns added to each snapshot row when it is landed.
LOAD_FIELDS = _fields(
    ("load_id", StringType()),
    ("load_date", DateType()),
    ("row_id", StringType()),
)

RAW_SCHEMA = StructType(SNAPSHOT_FIELDS + LOAD_FIELDS)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_FIELDS]

# Zero-padded text partition columns of the lake.
PARTITION_COLUMNS = ["year", "month", "day"]
LAKE_SCHEMA = StructType(RAW_SCHEMA.fields + _fields(*[(c, StringType()) for c in PARTITION_COLUMNS]))

COORDINATES_TYPE = StructType(_fields(("latitude", DoubleType()), ("longitude", DoubleType())))

# The measurement table as it is stored by the extract (long form).
MEASUREMENTS_SCHEMA = StructType(
    _fields(
        ("location_id", StringType()),
        ("location", StringType()),
        ("parameter", StringType()),
        ("value", DoubleType()),
        ("unit", StringType()),
        ("city", StringType()),
        ("country", StringType()),
        ("coordinates", COORDINATES_TYPE),
        ("date_utc", TimestampType()),
        ("date_local", TimestampNTZType()),
        ("ingestion_timestamp", TimestampType()),
    )
)
MEASUREMENT_COLUMNS = [f.name for f in MEASUREMENTS_SCHEMA.fields]

# The declared ten-column stored measurement shape (no station id).
STORED_MEASUREMENTS_SCHEMA = StructType([f for f in MEASUREMENTS_SCHEMA.fields if f.name != "location_id"])

# Stored API responses.
PLACE_RESPONSES_SCHEMA = StructType(
    _fields(
        ("response_id", LongType()),
        ("level", StringType()),
        ("country", StringType()),
        ("state", StringType()),
        ("fetched_at", TimestampType()),
        ("status", LongType()),
        ("body", StringType()),
    )
)
CITY_RESPONSES_SCHEMA = StructType(
    _fields(
        ("response_id", LongType()),
        ("country", StringType()),
        ("state", StringType()),
        ("city", StringType()),
        ("fetched_at", TimestampType()),
        ("status", LongType()),
        ("body", StringType()),
    )
)
MEASUREMENT_PAGES_SCHEMA = StructType(
    _fields(
        ("response_id", LongType()),
        ("run_id", LongType()),
        ("page", LongType()),
        ("page_limit", LongType()),
        ("date_from", StringType()),
        ("date_to", StringType()),
        ("fetched_at", TimestampType()),
        ("status", LongType()),
        ("body", StringType()),
    )
)

CORRUPT_COLUMN = "_corrupt_record"

# Body of a place-list response: {"status": ..., "data": [{"country"|"state"|"city": name}]}.
PLACE_LIST_BODY = StructType(
    _fields(
        ("status", StringType()),
        (
            "data",
            ArrayType(StructType(_fields(("country", StringType()), ("state", StringType()), ("city", StringType())))),
        ),
    )
)

POLLUTION_TYPE = StructType(
    _fields(
        ("ts", StringType()),
        ("aqius", LongType()),
        ("mainus", StringType()),
        ("aqicn", LongType()),
        ("maincn", StringType()),
    )
)
WEATHER_TYPE = StructType(
    _fields(
        ("ts", StringType()),
        ("tp", LongType()),
        ("pr", LongType()),
        ("hu", LongType()),
        ("ws", DoubleType()),
        ("wd", LongType()),
        ("ic", StringType()),
    )
)
LOCATION_TYPE = StructType(_fields(("type", StringType()), ("coordinates", ArrayType(DoubleType()))))
FORECAST_TYPE = StructType(
    _fields(
        ("ts", StringType()),
        ("aqius", LongType()),
        ("aqicn", LongType()),
        ("tp", LongType()),
        ("tp_min", LongType()),
        ("pr", LongType()),
        ("hu", LongType()),
        ("ws", DoubleType()),
        ("wd", LongType()),
        ("ic", StringType()),
    )
)

# The city document inside a city response's "data" object. Field order is
# the order the feed sends; the corrupt-record column catches values that do
# not fit their declared types.
CITY_DOCUMENT_TYPE = StructType(
    _fields(
        ("city", StringType()),
        ("state", StringType()),
        ("country", StringType()),
        ("location", LOCATION_TYPE),
        ("forecasts", ArrayType(FORECAST_TYPE)),
        ("current", StructType(_fields(("pollution", POLLUTION_TYPE), ("weather", WEATHER_TYPE)))),
    )
)

# What a city response body is parsed with: the document without its
# forecasts (skipped by the parser, never materialized) and a corrupt-record
# column that flags values not fitting their declared types.
CITY_BODY_PARSE_SCHEMA = StructType(
    _fields(
        ("status", StringType()),
        ("data", StructType([f for f in CITY_DOCUMENT_TYPE.fields if f.name != "forecasts"])),
        (CORRUPT_COLUMN, StringType()),
    )
)

# A record of the paged measurement feed. locationId arrives as a number or
# as text; reading it as text keeps numbers without decimals as written.
MEASUREMENT_RECORD_TYPE = StructType(
    _fields(
        ("locationId", StringType()),
        ("location", StringType()),
        ("parameter", StringType()),
        ("value", DoubleType()),
        ("unit", StringType()),
        ("city", StringType()),
        ("country", StringType()),
        ("coordinates", COORDINATES_TYPE),
        ("date", StructType(_fields(("utc", StringType()), ("local", StringType())))),
    )
)
PAGE_META_TYPE = StructType(
    _fields(("name", StringType()), ("page", LongType()), ("limit", LongType()), ("found", LongType()), ("pages", LongType()))
)
PAGE_BODY_TYPE = StructType(_fields(("meta", PAGE_META_TYPE), ("results", ArrayType(MEASUREMENT_RECORD_TYPE))))

QUALITY_REPORT_SCHEMA = StructType(
    _fields(
        ("model", StringType()),
        ("column", StringType()),
        ("check", StringType()),
        ("failures", LongType()),
        ("passed", BooleanType()),
    )
)
