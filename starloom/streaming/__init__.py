"""Structured Streaming jobs: continuous cleansing of sales lines and daily totals."""

from starloom.streaming.sales_stream import stream_sales_by_day, stream_sales_to_silver

__all__ = ["stream_sales_by_day", "stream_sales_to_silver"]
