"""Sources and sinks: extracts, lookups, CSV text lines, tables and reports."""

from incidentlens.sources.csv_text import (
    read_extract_csv,
    read_lines,
    split_lines,
    to_extract_text,
    write_extract,
)
from incidentlens.sources.extracts import (
    EXTRACTS,
    append_extracts,
    load_incidents,
    raw_incidents,
    read_extract,
    table_path,
    type_incidents,
)
from incidentlens.sources.lookups import read_geocodes, read_income, read_stations
from incidentlens.sources.sinks import write_report, write_table

__all__ = [
    "EXTRACTS", "append_extracts", "load_incidents", "raw_incidents", "read_extract",
    "read_extract_csv", "read_geocodes", "read_income", "read_lines", "read_stations",
    "split_lines", "table_path", "to_extract_text", "type_incidents", "write_extract",
    "write_report", "write_table",
]
