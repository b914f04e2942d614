"""Structured Streaming jobs: reports and loads kept current as files land."""

from orderlens.streaming.reports import (category_stats_stream, country_stats_stream, daily_stats_stream,
                                         hourly_orders_watermarked, orders_csv_stream_load,
                                         orders_current_stream, run_metrics_stream)
from orderlens.streaming.sources import (file_records_stream, order_rows_stream, raw_text_files_stream,
                                         readings_stream)

__all__ = [
    "category_stats_stream", "country_stats_stream", "daily_stats_stream", "hourly_orders_watermarked",
    "orders_csv_stream_load", "orders_current_stream", "run_metrics_stream",
    "file_records_stream", "order_rows_stream", "raw_text_files_stream", "readings_stream",
]
