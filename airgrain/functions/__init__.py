"""Column expressions used by the models and jobs; all run inside the JVM."""

from airgrain.functions.aqi import aqi_category_cn, aqi_category_us
from airgrain.functions.calendar import (
    calendar_horizon,
    calendar_parts,
    date_spine,
    day_of_week,
    is_weekend,
    partition_date_parts,
)
from airgrain.functions.keys import surrogate_key
from airgrain.functions.timestamps import (
    parse_utc_timestamp,
    parse_wall_clock,
    reading_date,
    reading_time,
    strict_utc_text,
)

__all__ = [
    "aqi_category_cn",
    "aqi_category_us",
    "calendar_horizon",
    "calendar_parts",
    "date_spine",
    "day_of_week",
    "is_weekend",
    "parse_utc_timestamp",
    "parse_wall_clock",
    "partition_date_parts",
    "reading_date",
    "reading_time",
    "strict_utc_text",
    "surrogate_key",
]
