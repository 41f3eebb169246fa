"""Matching a whole sequence of runs at once, each against the book that the one before left.

Orders trade only with orders of equal quantity, so a run changes each quantity's
part of the book by itself. One task plays all runs of a quantity through, in order,
and holds only the orders that are open; Spark deals the quantities out and sorts
them. The rules of a run are those of :mod:`pairbook.operators.matching`.

Only an id found in two different rows ties quantities together: an order that comes
in while its id is open with another quantity takes that order off the book and is
left out itself. So ids that come more than once are told to every quantity that they
were seen with, and what these find is told to the arriving orders in a further pass.
A pass settles at least the earliest such meeting that is still open, so the passes end.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairbook.functions import matchable
from pairbook.operators.matching import PRICE_TIES
from pairbook.schema import BUY, ORDER_FIELDS, SELL

#: How an order ended besides trading in phase 1 or 2: taken off the book for another row
#: of its id, of the same or of another quantity, or never let in. Open orders have null.
REMOVED, REMOVED_ELSEWHERE, REFUSED = 0, -1, -2

LEG = {"order_id": "string", "user_name": "string", "order_time": "long", "order_type": "string", "price": "long", "entered_seq": "int"}
ENDS = "pair string, ended_seq int, ending int, quantity int, " + ", ".join(f"{leg}_{c} {t}" for leg in "ab" for c, t in LEG.items())
_ID = "_id"
_BROADCAST_IDS = 2_000_000  # 8 bytes each
_ROWS = 10_000  # rows that a task returns at a time
_FIRST, _LAST = float("-inf"), float("inf")
_OTHER = {BUY: SELL, SELL: BUY}


class _Quantity:
    """The open orders of one quantity. An order is (time key, id length, id, entered_seq, the other fields)."""

    __slots__ = ("sides", "gone", "others", "seen")

    def __init__(self):
        self.sides = {BUY: [], SELL: []}
        self.gone = {BUY: set(), SELL: set()}  # taken off the book, still in the heap
        self.others = {}  # orders that can never trade
        self.seen = {}  # open orders whose id comes more than once

    def _oldest(self, side: str) -> tuple:
        order = heappop(self.sides[side])
        while self.gone[side] and order[2:4] in self.gone[side]:
            self.gone[side].remove(order[2:4])
            order = heappop(self.sides[side])
        return order

    def remove(self, order: tuple) -> None:
        del self.seen[order[2]]
        if self.others.pop(order[2:4], None) is None:
            self.gone[order[6]].add(order[2:4])

    def enter(self, order: tuple) -> None:
        if order[6] in self.sides and order[7] is not None:
            heappush(self.sides[order[6]], order)
        else:
            self.others[order[2:4]] = order

    def open_orders(self) -> Iterator[tuple]:
        yield from self.others.values()
        for side, orders in self.sides.items():
            yield from (o for o in orders if o[2:4] not in self.gone[side])

    def meet(self, order: tuple) -> tuple | None:
        """The open order that takes `order`, the only one of its run. If there is none, it goes on the book."""
        other = _OTHER.get(order[6])
        if other and order[7] is not None and len(self.sides[other]) > len(self.gone[other]):
            found = self._oldest(other)
            if self.seen:
                self.seen.pop(found[2], None)
            return found
        self.enter(order)
        return None

    def match(self, orders: list[tuple], latest: bool) -> Iterator[tuple[int, tuple, tuple]]:
        """Match a run's orders, which come oldest first; yields phase and couple. What is left goes on the book."""
        for phase, a, b in self._couples(orders, latest):
            if self.seen:
                self.seen.pop(a[2], None)
                self.seen.pop(b[2], None)
            yield phase, a, b

    def _couples(self, orders: list[tuple], latest: bool) -> Iterator[tuple[int, tuple, tuple]]:
        coming = {side: [o for o in orders if o[6] == side and o[7] is not None] for side in (BUY, SELL)}
        for side, other in ((BUY, SELL), (SELL, BUY)):
            count = min(len(self.sides[side]) - len(self.gone[side]), len(coming[other]))
            if count > 0:
                ranked = sorted(coming[other], key=partial(_by_price, latest=latest))
                yield from ((1, self._oldest(side), order) for order in ranked[:count])
                coming[other] = sorted(ranked[count:])
        count = min(map(len, coming.values()))
        yield from ((2, buy, sell) for buy, sell in zip(coming[BUY][:count], coming[SELL][:count], strict=True))
        for left in coming.values():
            for order in left[count:]:
                self.enter(order)
        for order in orders:
            if order[6] not in self.sides or order[7] is None:
                self.enter(order)


def _by_price(order: tuple, latest: bool) -> tuple:
    """Best price first, then newest or oldest; equal ones keep their order, which is by id."""
    price = order[8]
    if order[6] == BUY:
        price = _LAST if price is None else -price
    elif price is None:
        price = _FIRST
    return price, -order[0] if latest else order[0]


def _leg(order: tuple) -> tuple:
    return order[2], order[4], order[5], order[6], order[8], order[3]


_NO_LEG = (None,) * len(LEG)


def _age(row: tuple) -> tuple:
    return row[0][:3]


def _play_run(book: _Quantity, turn: int, rows: list[tuple], latest: bool) -> Iterator[tuple]:
    """One run of one quantity: how orders end in it."""
    rows.sort(key=_age)
    orders = []
    for order, again, clash, elsewhere in rows:
        if again:
            known = book.seen.get(order[2])
            if known and (clash or elsewhere or known[4:] != order[4:]):
                book.remove(known)
                yield turn, REMOVED_ELSEWHERE if elsewhere else REMOVED, known[7], *_leg(known), *_NO_LEG
                clash = True
            if elsewhere:
                continue
            if clash:
                yield turn, REFUSED, order[7], *_leg(order), *_NO_LEG
                continue
            if known:
                continue  # a repeat of an open order
            book.seen[order[2]] = order
        orders.append(order)
    if turn:
        yield from ((turn, phase, a[7], *_leg(a), *_leg(b)) for phase, a, b in book.match(orders, latest))
    else:
        for order in orders:
            book.enter(order)


def _play(batches: Iterator[pa.RecordBatch], latest: bool) -> Iterator[pa.RecordBatch]:
    """How all orders end; rows come by pair, quantity and run."""
    place, rows, book, ends = (None, None, None), [], None, []
    names = [c.split()[0] for c in ENDS.split(", ")]
    kinds = [{"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[c.split()[1]] for c in ENDS.split(", ")]

    def finish(whole: bool) -> None:
        nonlocal book
        pair, _, turn = place
        if len(rows) == 1 and not rows[0][1]:  # most runs bring one order of a quantity, and most quantities have few
            (order, *_), = rows
            if book is None and whole:
                ends.append((pair, None, None, order[7], *_leg(order), *_NO_LEG))
            else:
                book = book or _Quantity()
                if not turn:
                    book.enter(order)
                elif found := book.meet(order):
                    ends.append((pair, turn, 1, found[7], *_leg(found), *_leg(order)))
            rows.clear()
        elif rows:
            book = book or _Quantity()
            ends.extend((pair, *end) for end in _play_run(book, turn, rows, latest))
            rows.clear()
        if whole and book:
            ends.extend((pair, None, None, o[7], *_leg(o), *_NO_LEG) for o in book.open_orders())
            book = None

    def packed(least: int) -> Iterator[pa.RecordBatch]:
        if len(ends) >= least:
            for start in range(0, len(ends), _ROWS):
                columns = zip(*ends[start : start + _ROWS], strict=True)
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)
            ends.clear()

    for batch in batches:
        # By way of pandas, which makes Python values of a column several times faster than to_pylist.
        columns = [batch.column(c).to_pandas(integer_object_nulls=True).tolist() for c in ("pair", "queue", "turn", *ORDER_FIELDS, "entered_seq", "again", "clash", "elsewhere")]
        for pair, queue, turn, order_id, user, time, side, quantity, price, entered, *marks in zip(*columns, strict=True):
            here = (pair, queue, turn)
            if here != place:
                finish(here[:2] != place[:2])
                place = here
            rows.append(((_FIRST if time is None else time, len(order_id), order_id, entered, user, time, side, quantity, price), *marks))
        yield from packed(_ROWS)
    finish(True)
    yield from packed(1)


def _rows(book: DataFrame, batches: DataFrame) -> DataFrame:
    """All orders with the ``turn`` they come in and the ``queue`` of orders that they can meet."""
    queue = F.when(matchable(), F.col("quantity").cast("long")).otherwise(F.xxhash64("order_id"))  # the latter never trade
    first = book.select("pair", *ORDER_FIELDS, "entered_seq", F.lit(0).alias("turn"))
    rows = first.unionByName(batches.select("pair", *ORDER_FIELDS, F.col("run_seq").alias("entered_seq"), F.col("run_seq").alias("turn")))
    return rows.withColumns({"queue": queue, _ID: F.xxhash64("pair", "order_id")})


def _repeated(rows: DataFrame, path: str) -> DataFrame:
    """The hashes of ids that come more than once, stored under `path`; two ids of one hash do no harm."""
    rows.groupBy(_ID).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_ID).write.parquet(path)
    found = rows.sparkSession.read.schema(f"{_ID} long").parquet(path)
    return F.broadcast(found) if found.count() <= _BROADCAST_IDS else found


def _arrivals(rows: DataFrame) -> DataFrame:
    """Every order where it comes in, and again wherever its id comes later with another quantity.

    One aggregation per id counts repeated rows of a run once before any shuffle.
    """
    fields = [c for c in ORDER_FIELDS if c != "order_id"]
    ids = rows.groupBy("pair", "order_id").agg(F.collect_set(F.struct("turn", "queue", "entered_seq", *fields)).alias("rows"))
    again = F.size("rows") > 1
    # An id that an opening book holds in two rows is left out by the first run.
    twice = F.size(F.filter("rows", lambda r: r.turn == 0)) > 1
    moved = F.transform("rows", lambda r: r.withField("turn", F.greatest(r.turn, F.lit(1))))
    ids = ids.select("pair", "order_id", F.when(again & twice, moved).otherwise(F.col("rows")).alias("rows"), again.alias("again"))
    each = ids.select("pair", "order_id", "again", F.when(F.col("again"), F.col("rows")).alias("rows"), F.explode("rows").alias("row"))
    own = F.col("row")
    clash = F.exists("rows", lambda r: (r.turn == own.turn) & (r != own))
    later = F.filter("rows", lambda r: (r.turn > own.turn) & (r.queue != own.queue))
    told = F.transform(later, lambda r: F.struct(r.turn.alias("turn"), F.lit(True).alias("elsewhere")))
    here = F.array(F.struct(own.turn.alias("turn"), F.lit(False).alias("elsewhere")))
    turns = F.when(F.col("again"), F.concat(here, told)).otherwise(here)
    return each.select(
        "pair", "order_id", "again", F.coalesce(clash, F.lit(False)).alias("clash"), *[own[c].alias(c) for c in ("queue", "entered_seq", *fields)], F.inline(turns)
    )


def match_runs(book: DataFrame, batches: DataFrame, folder: str, price_ties: str = "latest", tasks: int | None = None) -> DataFrame:
    """How every order of `book` and `batches` ends when each pair's runs follow each other.

    `book` (``pair``, order fields, ``entered_seq``) is what each pair's first run
    starts from; `batches` are orders with their ``run_seq``. Returns a table, stored under `folder`, with
    a row for each couple that traded and for each other order: ``ended_seq`` is the run,
    null for an order still open, ``ending`` the phase or what else happened, ``a`` the
    book order or the BUY. A repeat of an open order has no row. `tasks` play the runs,
    by default as many as Spark sees fit.
    """
    if price_ties not in PRICE_TIES:
        raise ValueError(f"price_ties must be one of {PRICE_TIES}, got {price_ties!r}")
    folder, key, told = folder.rstrip("/"), ["pair", "order_id", "turn"], None
    columns = ["pair", "queue", "turn", *ORDER_FIELDS, "entered_seq", "again", "clash", "elsewhere"]
    # Most ids come once. Only the others are compared row by row, so most orders are shuffled once.
    rows = _rows(book, batches)
    repeated = _repeated(rows, f"{folder}/{uuid.uuid4().hex}")
    once = rows.join(repeated, _ID, "left_anti").withColumns({c: F.lit(False) for c in ("again", "clash", "elsewhere")})
    arrivals = _arrivals(rows.join(repeated, _ID, "left_semi"))
    while True:
        more = arrivals
        if told is not None:
            more = more.join(told.withColumn("_met", F.lit(True)), key, "left").withColumn("clash", F.col("clash") | F.col("_met").isNotNull())
        placed = once.select(*columns).unionByName(more.select(*columns)).repartition(*([tasks] if tasks else []), "pair", "queue")
        # The hash goes first because Spark compares numbers faster than the names of pairs.
        placed = placed.sortWithinPartitions(F.xxhash64("pair", "queue"), "pair", "queue", "turn")
        path = f"{folder}/{uuid.uuid4().hex}"
        placed.mapInArrow(partial(_play, latest=price_ties == "latest"), ENDS).write.parquet(path)
        ends = book.sparkSession.read.schema(ENDS).parquet(path)
        met = ends.where(F.col("ending") == REMOVED_ELSEWHERE).select("pair", F.col("a_order_id").alias("order_id"), F.col("ended_seq").alias("turn")).distinct()
        if met.isEmpty() if told is None else met.exceptAll(told).isEmpty() and told.exceptAll(met).isEmpty():
            return ends
        told = met


def leg(side: str) -> Column:
    """One order of a couple that :func:`match_runs` returns, as :func:`pairbook.operators.matching.describe_couples` reads it."""
    in_book = (F.col("ending") == 1) & F.lit(side == "a")
    return F.struct(*[F.col(f"{side}_{c}").alias(c) for c in LEG], in_book.alias("is_book"))
