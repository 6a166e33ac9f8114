"""Cleaning of the exported ZIP-to-city snapshot.

The snapshot is read with an all-text schema (ZIP codes keep their leading
zeros). City and state are trimmed of spaces and upper-cased; a row that
cannot serve as a mapping is set aside in a quarantine with its reason
instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import clean_text

BAD_ZIPCODE = "zipcode is not five ASCII digits"
NO_CITY = "city is null or blank"


def _with_reason(snapshot: DataFrame) -> DataFrame:
    city = clean_text(F.col("city"))
    reason = (
        F.when(~F.coalesce(F.col("zipcode").rlike(r"^[0-9]{5}\z"), F.lit(False)), F.lit(BAD_ZIPCODE))
        .when(city.isNull() | (city == F.lit("")), F.lit(NO_CITY))
    )
    return snapshot.select(
        F.col("zipcode"),
        F.col("city"),
        F.col("state"),
        city.alias("city_name"),
        clean_text(F.col("state")).alias("state_code"),
        reason.alias("reason"),
    )


def clean_snapshot(snapshot: DataFrame) -> DataFrame:
    """Usable mappings: one row per distinct cleaned (zipcode, city_name, state_code)."""
    return _with_reason(snapshot).where(F.col("reason").isNull()).select("zipcode", "city_name", "state_code").distinct()


def quarantined_snapshot(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows set aside, as given, with the reason."""
    return _with_reason(snapshot).where(F.col("reason").isNotNull()).select("zipcode", "city", "state", "reason")
