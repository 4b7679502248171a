"""Sales, customer and risk analytics over an order book, as Spark jobs."""

from orderlens.model import OrderBook
from orderlens.session import build_session
from orderlens.sources.tables import read_order_book

__all__ = ["OrderBook", "build_session", "read_order_book"]
