"""Structured Streaming versions of order ingestion and cleaning."""

from martkit.streaming.orders import stream_ingest_orders, stream_clean_orders, new_silver_lines

__all__ = ["stream_ingest_orders", "stream_clean_orders", "new_silver_lines"]
