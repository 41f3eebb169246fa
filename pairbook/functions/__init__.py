"""Column expressions for order matching.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from pairbook.functions.orders import (
    book_side,
    epoch_millis,
    id_order,
    is_buy,
    is_exact_side,
    is_sell,
    matchable,
    side_is,
)
from pairbook.functions.trades import (
    later_of,
    match_time,
    price_from_book,
    price_from_earlier,
    trade_roles,
)

__all__ = [
    "book_side",
    "epoch_millis",
    "id_order",
    "is_buy",
    "is_exact_side",
    "is_sell",
    "later_of",
    "match_time",
    "matchable",
    "price_from_book",
    "price_from_earlier",
    "side_is",
    "trade_roles",
]
