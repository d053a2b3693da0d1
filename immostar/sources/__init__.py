"""Readers and writers: delivered raw listing lines, cleaned listings, the
city alias map, CSV exports and parquet-backed catalog tables."""

from immostar.sources.listings import (
    LISTING_COLUMNS,
    TEXT_COLUMNS,
    NUMERIC_COLUMNS,
    FILE_ORDER,
    RAW_STORED_SCHEMA,
    RAW_TYPED_SCHEMA,
    ALIAS_SCHEMA,
    CLEAN_SCHEMA,
    load_table,
    read_raw_stored,
    read_raw_listings,
    type_raw_columns,
    read_delivered_csv,
    read_clean_listings,
    read_city_aliases,
)
from immostar.sources.csv import scan_csv, sink_csv
from immostar.sources.catalog import Warehouse, output_root, checkpoint_root
from immostar.sources.jdbc import scan_jdbc, append_jdbc, reload_jdbc

__all__ = [
    "LISTING_COLUMNS",
    "TEXT_COLUMNS",
    "NUMERIC_COLUMNS",
    "FILE_ORDER",
    "RAW_STORED_SCHEMA",
    "RAW_TYPED_SCHEMA",
    "ALIAS_SCHEMA",
    "CLEAN_SCHEMA",
    "load_table",
    "read_raw_stored",
    "read_raw_listings",
    "type_raw_columns",
    "read_delivered_csv",
    "read_clean_listings",
    "read_city_aliases",
    "scan_csv",
    "sink_csv",
    "Warehouse",
    "output_root",
    "checkpoint_root",
    "scan_jdbc",
    "append_jdbc",
    "reload_jdbc",
]
