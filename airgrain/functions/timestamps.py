"""Parsing of feed timestamp text.

The feed sends instants as ISO text. The strict form is whole seconds with a
literal ``Z``; later feed versions add ``.000`` milliseconds or a numeric
offset. The lenient parser accepts all of these and yields NULL for anything
else, so one bad reading never fails a whole rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-second UTC text with a literal Z, the feed's original form.
STRICT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
STRICT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

# Seconds with an optional fraction and a Z or +HH:MM / -HH:MM offset.
LENIENT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
LENIENT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

WALL_CLOCK_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\d*(Z|[+-]\d{2}:\d{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text, strict: bool = False) -> Column:
    """Parse feed timestamp text to a UTC instant.

    With ``strict=True`` only whole-second text ending in ``Z`` is accepted and
    any other non-NULL text raises at run time (ANSI mode), as the original
    staging model did. The default lenient form returns NULL for text it
    cannot read.
    """
    c = _col(text)
    if strict:
        return F.to_timestamp(c, STRICT_FORMAT)
    micros = F.regexp_replace(c, r"(\.\d{6})\d+", "$1")  # an instant holds microseconds; more digits are cut off
    return F.when(c.rlike(LENIENT_PATTERN), F.try_to_timestamp(micros, F.lit(LENIENT_FORMAT)))


def strict_utc_text(text) -> Column:
    """True when the text has the strict whole-second ``Z`` form, NULL for NULL."""
    c = _col(text)
    return F.when(c.isNotNull(), c.rlike(STRICT_PATTERN) & F.try_to_timestamp(c, F.lit(STRICT_FORMAT)).isNotNull())


def parse_wall_clock(text) -> Column:
    """Local wall-clock time of ISO text, dropping any offset (timestamp_ntz)."""
    c = _col(text)
    clock = F.regexp_extract(c, WALL_CLOCK_PATTERN, 1)
    return F.when(c.rlike(WALL_CLOCK_PATTERN), clock.try_cast("timestamp_ntz"))


def reading_date(ts) -> Column:
    """UTC calendar date of an instant (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def reading_time(ts) -> Column:
    """UTC time of day of an instant as ``HH:mm:ss`` text."""
    return F.date_format(_col(ts), "HH:mm:ss")


# Reference SQL (DuckDB): lenient parse and strict-form check of every pollution timestamp.
PARSE_UTC_TIMESTAMP_SQL = r"""
SELECT row_id, current__pollution__ts AS ts_text,
  CASE WHEN regexp_full_match(current__pollution__ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
       THEN try_cast(current__pollution__ts AS TIMESTAMPTZ) END AS parsed,
  CASE WHEN current__pollution__ts IS NOT NULL THEN
    regexp_full_match(current__pollution__ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
    AND try_strptime(current__pollution__ts, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL END AS strict_ok
FROM air_quality_raw
"""
