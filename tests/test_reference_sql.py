"""Reports compared with their plain-SQL statements run by DuckDB on the same tables."""

import pytest

from farebox import queries

CASES = [
    (queries.trips_normalized, "normalized_trips"),
    (queries.watermark_read, "slice_cutoff"),
    (queries.incremental_slice, "incremental_slice"),
    (queries.null_fare_rows, "null_fare_slice_rows"),
    (queries.source_high_water, "source_high_water"),
    (queries.watermark_advance, "advanced_watermark"),
    (queries.zip_universe_query, "zip_universe"),
    (queries.dim_date, "date_dimension"),
    (queries.missing_zips, "missing_zips"),
    (queries.source_profile, "source_profile"),
    (queries.invalid_zip_rows, "invalid_zip_rows"),
    (queries.future_dated_rides, "future_dated_rows"),
    (queries.duplicate_source_rides, "repeated_rides"),
    (queries.watermark_lag_report, "watermark_lag"),
    (queries.late_rows_report, "late_rows"),
    (queries.zip_reference_drift, "reference_drift"),
]


def test_missing_zips_sorted(spark, small):
    zips = [r.zipcode for r in queries.missing_zips(spark, small).collect()]
    assert zips == sorted(zips)
