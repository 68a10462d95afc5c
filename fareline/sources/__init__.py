"""Sources and sinks: raw trip layouts, the zone lookup, Parquet and CSV outputs."""

from fareline.sources.files import read_report_csv, run_dir, shared_dir, write_partitioned, write_report_csv
from fareline.sources.trips import (
    FLOAT_COLUMNS,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    in_months,
    in_year,
    read_trip_files,
    to_trip_schema,
    with_source_month,
)
from fareline.sources.zones import current_zones, read_zone_lookup, with_zone_names

__all__ = [
    "FLOAT_COLUMNS",
    "TRIP_COLUMNS",
    "TRIP_SCHEMA",
    "current_zones",
    "in_months",
    "in_year",
    "read_report_csv",
    "read_trip_files",
    "read_zone_lookup",
    "run_dir",
    "shared_dir",
    "to_trip_schema",
    "with_source_month",
    "with_zone_names",
    "write_partitioned",
    "write_report_csv",
]
