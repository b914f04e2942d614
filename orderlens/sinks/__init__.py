"""Writers: Parquet tables, report sets, mode-routed folders and CSV."""

from orderlens.sinks.tables import (append_table, cached, write_csv, write_reports, write_table,
                                    write_variant)
from orderlens.sinks.releases import Release, read_released
from orderlens.sinks.texts import write_text_files

__all__ = ["Release", "read_released", "write_text_files", "append_table", "cached", "write_csv", "write_reports", "write_table", "write_variant"]
