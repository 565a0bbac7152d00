"""Streaming ingest and running reports over extracts arriving as files."""

from incidentlens.streaming.extracts import (
    DISTINCT_ROWS_DUCKDB,
    distinct_rows_stream,
    ingest_stream,
    read_extract_stream,
    running_counts,
    running_nearest,
    stream_drop_exact_duplicates,
    stream_ingest_extracts,
    stream_monthly_counts,
    stream_street_day_periods,
    stream_weapon_nearest_by_division,
)

__all__ = [
    "DISTINCT_ROWS_DUCKDB",
    "distinct_rows_stream", "ingest_stream", "read_extract_stream", "running_counts",
    "running_nearest", "stream_drop_exact_duplicates", "stream_ingest_extracts",
    "stream_monthly_counts", "stream_street_day_periods", "stream_weapon_nearest_by_division",
]
