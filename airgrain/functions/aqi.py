"""Air-quality index categories.

Both scales use the same six bands with both ends included. Anything outside
the five named bands (above 300, negative, NULL) gets the worst label, as the
warehouse always did; pass ``invalid="null"`` to get NULL for negative or
missing indexes instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive AQI bands shared by both scales.
BANDS = [(0, 50), (51, 100), (101, 150), (151, 200), (201, 300)]

# US EPA labels for the bands above, then the label for everything else.
US_LABELS = ["Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous"]

# China MEP labels for the same bands, then the label for everything else.
CN_LABELS = ["Good", "Moderate", "Lightly Polluted", "Moderately Polluted", "Heavily Polluted", "Severely Polluted"]


def _categorize(aqi, labels: list[str], invalid: str) -> Column:
    c = F.col(aqi) if isinstance(aqi, str) else aqi
    expr = None
    for (lo, hi), label in zip(BANDS, labels):
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if invalid == "null":
        expr = expr.when(c > BANDS[-1][1], labels[-1])
        return expr
    return expr.otherwise(labels[-1])


def aqi_category_us(aqi, invalid: str = "worst") -> Column:
    """US AQI category label of an index column."""
    return _categorize(aqi, US_LABELS, invalid)


def aqi_category_cn(aqi, invalid: str = "worst") -> Column:
    """China AQI category label of an index column."""
    return _categorize(aqi, CN_LABELS, invalid)


# Reference SQL (DuckDB): category of every distinct index value, NULL included.
AQI_CATEGORY_US_SQL = """
SELECT aqi, CASE WHEN aqi BETWEEN 0 AND 50 THEN 'Good' WHEN aqi BETWEEN 51 AND 100 THEN 'Moderate'
  WHEN aqi BETWEEN 101 AND 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi BETWEEN 151 AND 200 THEN 'Unhealthy'
  WHEN aqi BETWEEN 201 AND 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category
FROM (SELECT DISTINCT current__pollution__aqius AS aqi FROM air_quality_raw)
"""
AQI_CATEGORY_CN_SQL = """
SELECT aqi, CASE WHEN aqi BETWEEN 0 AND 50 THEN 'Good' WHEN aqi BETWEEN 51 AND 100 THEN 'Moderate'
  WHEN aqi BETWEEN 101 AND 150 THEN 'Lightly Polluted' WHEN aqi BETWEEN 151 AND 200 THEN 'Moderately Polluted'
  WHEN aqi BETWEEN 201 AND 300 THEN 'Heavily Polluted' ELSE 'Severely Polluted' END AS category
FROM (SELECT DISTINCT current__pollution__aqicn AS aqi FROM air_quality_raw)
"""
