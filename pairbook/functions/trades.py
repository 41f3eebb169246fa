"""How a matched couple of orders becomes a trade record.

A couple has an "a" order and a "b" order. In phase 1, a is the book order
and b the incoming one; in phase 2, a is the BUY and b the SELL. The rules
below only ever ask whether a is strictly later than b, so a null time on
either side falls through to the "otherwise" branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def later_of(a_time: str | Column, b_time: str | Column) -> Column:
    """True only when a's time is known and strictly after b's."""
    return F.coalesce(_c(a_time) > _c(b_time), F.lit(False))


def trade_roles(a_id, a_time, b_id, b_time) -> tuple[Column, Column]:
    """(match_order_id, first_order_id): the later order, then the other one."""
    later = later_of(a_time, b_time)
    match_id = F.when(later, _c(a_id)).otherwise(_c(b_id))
    first_id = F.when(later, _c(b_id)).otherwise(_c(a_id))
    return match_id, first_id


def match_time(a_time, b_time) -> Column:
    """The later of two times, skipping a missing one; null if both are."""
    return F.greatest(_c(a_time), _c(b_time))


def price_from_book(book_price) -> Column:
    """Phase 1 trades take the book order's price, whatever the other side bid."""
    return _c(book_price)


def price_from_earlier(buy_time, buy_price, sell_time, sell_price) -> Column:
    """Phase 2 trades take the earlier order's price; the BUY's on equal or null times."""
    return F.when(later_of(buy_time, sell_time), _c(sell_price)).otherwise(_c(buy_price))
