"""Readers: Parquet tables, CSV files and log text."""

from orderlens.sources.tables import read_table, shop_orders, readings, order_exports, run_logs, run_manifest
from orderlens.sources.csv import read_csv, read_csv_inferred
from orderlens.sources.files import numbered_lines, text_files

__all__ = [
    "read_table", "shop_orders", "readings", "order_exports", "run_logs", "run_manifest",
    "read_csv", "read_csv_inferred", "numbered_lines", "text_files",
]
