"""pairbook: batch and streaming order matching for currency pairs on Spark.

Given a batch of incoming orders and a book of open ones, each pair's
orders of equal quantity and opposite side are paired, first against the
book and then within the batch. The result is a table of trades and the
next order book; runs chain batch after batch, from stored tables or a
stream, and keep a queryable history.
"""

from pairbook.operators.matching import Matching, classify_orders, match_orders
from pairbook.schema import ORDER_FIELDS, ORDER_SCHEMA, TRADE_FIELDS, TRADE_SCHEMA

__all__ = [
    "ORDER_FIELDS",
    "ORDER_SCHEMA",
    "TRADE_FIELDS",
    "TRADE_SCHEMA",
    "Matching",
    "classify_orders",
    "match_orders",
]
