"""Predicates and sort keys over order rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairbook.schema import BUY, SELL


def side_is(side: str, col: str | Column = "order_type") -> Column:
    """True where the side equals `side` exactly; null sides give false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.lit(side), F.lit(False))


def is_buy(col: str | Column = "order_type") -> Column:
    return side_is(BUY, col)


def is_sell(col: str | Column = "order_type") -> Column:
    return side_is(SELL, col)


def is_exact_side(col: str | Column = "order_type") -> Column:
    """True for exactly 'BUY' or 'SELL'; ' BUY', 'buy', '' and null are not."""
    return is_buy(col) | is_sell(col)


def matchable(side: str | Column = "order_type", quantity: str | Column = "quantity") -> Column:
    """An order can trade only with an exact side and a known quantity."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return is_exact_side(side) & q.isNotNull()


def book_side(is_book: str | Column = "is_book", side: str | Column = "order_type") -> Column:
    """The side of the book order in the phase 1 queue a row belongs to.

    Book BUYs meet incoming SELLs and book SELLs meet incoming BUYs, so an
    incoming order's book side is the opposite of its own side.
    """
    b = F.col(is_book) if isinstance(is_book, str) else is_book
    s = F.col(side) if isinstance(side, str) else side
    opposite = F.when(s == F.lit(BUY), F.lit(SELL)).when(s == F.lit(SELL), F.lit(BUY))
    return F.when(b, s).otherwise(opposite)


def id_order(col: str = "order_id") -> list[Column]:
    """Last tie-breakers of every queue: id length, then id.

    Shorter decimal ids sort first, which orders numeric ids by value
    without a cast that non-numeric ids would fail.
    """
    return [F.length(F.col(col)).asc_nulls_first(), F.col(col).asc_nulls_first()]


def epoch_millis(ts: str | Column) -> Column:
    """A TIMESTAMP as epoch milliseconds (UTC, independent of session zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)
