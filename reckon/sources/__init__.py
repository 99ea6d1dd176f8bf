"""Readers and writers: declared-schema scans, the seed CSV, the ledger CSV and views."""

from reckon.sources.tables import (
    read_ledger,
    read_seed_csv,
    read_table,
    register_views,
    scan_events,
    table_path,
    write_ledger_csv,
    write_seed_csv,
    write_table,
)

__all__ = [
    "read_ledger",
    "read_seed_csv",
    "read_table",
    "register_views",
    "scan_events",
    "table_path",
    "write_ledger_csv",
    "write_seed_csv",
    "write_table",
]
