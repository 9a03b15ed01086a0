"""The regional sales mart maintained while orders and line items arrive as streams."""

from martsmith.streaming.sales_stream import run_sales_stream

__all__ = ["run_sales_stream"]
