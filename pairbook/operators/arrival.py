"""Matching every order the moment it arrives with the best-priced open order.

The open orders start as the book. Incoming orders of equal quantity come oldest
first, and each takes the best open order of the other side or, if there is none,
stays open itself. One task plays this through with a priority queue for each
side, for all quantities that it can hold.

A hot quantity is cut into parts that tasks can hold, and the parts together give
the same trades. Running counts alone say which orders trade on arrival: they
leave how many orders are open, whichever these are. The orders that stay open
are numbered from the best price on. An arriving order takes one of the better
half if any of that half is open, and running counts say that too: the half gains
its own orders as they come, and loses one for every trade while it has any. So
each half gets the trades that it serves, and is halved again until it is small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairbook.functions import is_buy, match_time, matchable
from pairbook.operators.cleaning import tag_book_and_batch, unambiguous_orders
from pairbook.operators.matching import hour_cut, match_tasks, max_queue_rows, queue_sizes, time_order
from pairbook.operators.ranking import rank_in_queues
from pairbook.schema import BUY, SELL

BLOCK = 1 << 16  # orders that a task counts at a time

LEGS = [f"{leg}_{field}" for leg in ("match", "first") for field in ("order_id", "order_time", "price")]

_TURN = "_turn"  # arrival: 1, 2, ... for incoming orders, 0 or less for the book
_PLACE = "_place"  # 1 for the best-priced order of a side
_QUEUE = "_queue"  # the side of the open orders that a part is about
_PART = "_part"


def price_order() -> list[Column]:
    """Best open order first: highest BUY, lowest SELL, a null price worst for a BUY and best for a SELL, then age."""
    buy, price = is_buy(), F.col("price")
    return [F.when(buy, price).desc_nulls_last(), F.when(~buy, price).asc_nulls_first(), *time_order()]


def _price_cut() -> Column:
    """Rises along :func:`price_order`: by price, then hour."""
    price = F.col("price")
    missing = F.when(price.isNotNull(), 0).when(is_buy(), 1).otherwise(-1)
    level = F.coalesce(F.when(is_buy(), F.bitwise_not(price)).otherwise(price), F.lit(0))
    return F.struct(missing, level, hour_cut(F.lit(False)))


def _play(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.RecordBatch]:
    """The trades of parts that follow each other, each in order of arrival; only open orders are held."""
    now, still_open = None, ([], [])  # SELLs and BUYs
    for batch in batches:
        # By way of pandas, which makes Python values of a column several times faster than to_pylist.
        values = {c: batch.column(c).to_pandas(integer_object_nulls=True).tolist() for c in batch.schema.names}
        columns = [values[c] for c in ("order_type", _TURN, _PLACE, "order_id", "order_time", "price")]
        parts = zip(*(values[c] for c in [*group, _QUEUE, _PART]), strict=True)
        trades = []
        for part, side, turn, place, *order in zip(parts, *columns, strict=True):
            if part != now:
                now, still_open = part, ([], [])
            others = still_open[side != BUY]
            if others and turn > 0:
                trades.append((*part[:-2], *order, *heappop(others)[1:]))
            else:
                heappush(still_open[side == BUY], (place, *order))
        kinds = [*(batch.schema.field(c).type for c in group), *[pa.string(), pa.int64(), pa.int64()] * 2]
        arrays = [pa.array([trade[k] for trade in trades], kind) for k, kind in enumerate(kinds)]
        yield pa.record_batch(arrays, [*group, *LEGS])


def _trades(parts: DataFrame, group: list[str]) -> DataFrame:
    """What `parts` trade; the rows of a part lie in one partition."""
    own = ", ".join(f"{c} {parts.schema[c].dataType.simpleString()}" for c in group)
    legs = ", ".join(f"{leg} {'string' if leg.endswith('id') else 'long'}" for leg in LEGS)
    rows = parts.select(*group, "order_id", "order_time", "price", "order_type", _TURN, _PLACE, _QUEUE, _PART)
    return rows.sortWithinPartitions(*group, _QUEUE, _PART, _TURN).mapInArrow(partial(_play, group=group), f"{own}, {legs}")


def _walk(rows: DataFrame, group: Sequence[str], step: Column) -> DataFrame:
    """Add ``_before``, the sum of `step` over the earlier turns of a group, and ``_lowest``, the least such sum so far.

    Counted in blocks of turns, so that no task needs a whole group.
    """
    block = [*group, "_block"]
    within, whole = Window.partitionBy(*block).orderBy(_TURN), Window.partitionBy(*group).orderBy("_block")
    earlier = Window.unboundedPreceding, -1
    x = rows.withColumn("_block", F.floor(F.col(_TURN) / BLOCK)).withColumn("_step", step)
    x = x.withColumn("_upto", F.sum("_step").over(within)).withColumn("_low", F.min("_upto").over(within.rowsBetween(*earlier)))
    blocks = x.groupBy(*block).agg(F.sum("_step").alias("_all"), F.min("_upto").alias("_least"))
    blocks = blocks.withColumn("_start", F.coalesce(F.sum("_all").over(whole.rowsBetween(*earlier)), F.lit(0)))
    blocks = blocks.withColumn("_floor", F.min(F.col("_start") + F.col("_least")).over(whole.rowsBetween(*earlier)))
    x = x.join(blocks, block)
    before = F.col("_start") + F.col("_upto") - F.col("_step")
    lowest = F.least(F.lit(0), F.col("_floor"), F.col("_start") + F.col("_low"))
    return x.select(*rows.columns, before.alias("_before"), lowest.alias("_lowest"))


def _in_parts(orders: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Orders of hot quantities in parts of at most `max_rows` orders that trade only with each other."""
    group = [*keys, "quantity"]
    ranked = rank_in_queues(orders, group, "is_book", time_order(), hour_cut(F.lit(False)), "_rank", "_limit")
    turn = F.when(F.col("is_book"), 1 - F.col("_rank")).otherwise(F.col("_rank"))
    ranked = ranked.withColumn(_TURN, turn).drop("_rank", "_limit")
    book = F.col("is_book")
    resting = ranked.where(book).groupBy(*group).agg(F.count_if(is_buy()).alias("_buys"), F.count_if(~is_buy()).alias("_sells"))
    walked = _walk(ranked, group, F.when(book, 0).when(is_buy(), 1).otherwise(-1)).join(resting, group, "left").fillna(0, ["_buys", "_sells"])
    # While the book has both sides, every order trades; then one side is open, and the counts say which.
    came = F.col(_TURN) - 1
    both = ((came + F.col("_before")) / 2 < F.col("_sells")) & ((came - F.col("_before")) / 2 < F.col("_buys"))
    more_buys = F.col("_buys") - F.col("_sells") + F.col("_before")
    takes = ~book & (both | F.when(is_buy(), more_buys < 0).otherwise(more_buys > 0))
    side, other = F.col("order_type"), F.when(is_buy(), F.lit(SELL)).otherwise(F.lit(BUY))
    rows = walked.select(*ranked.columns, takes.alias("_takes"), F.when(takes, other).otherwise(side).alias(_QUEUE)).checkpoint()

    stay = rank_in_queues(rows.where(~F.col("_takes")), group, "order_type", price_order(), _price_cut(), _PLACE, "_limit").drop("_limit")
    most = stay.agg(F.max(_PLACE)).first()[0] or 0
    small = max(max_rows // 2, 1).bit_length() - 1  # a part has up to 2 ** small open orders, and no more trades
    level = max(int(most - 1).bit_length(), small) if most else small
    rows = stay.unionByName(rows.where("_takes").withColumn(_PLACE, F.lit(None).cast("int"))).withColumn(_PART, F.lit(0))
    while level > small:
        level -= 1
        half = F.shiftright(F.col(_PLACE) - 1, level)  # even in the better half
        better = half % 2 == 0
        walked = _walk(rows, [*group, _QUEUE, _PART], F.when(F.col("_takes"), -1).when(better, 1).otherwise(0))
        served = F.col("_before") > F.col("_lowest")
        part = F.when(F.col("_takes"), 2 * F.col(_PART) + F.when(served, 0).otherwise(1)).otherwise(half)
        rows = walked.withColumn(_PART, part).select(*rows.columns).checkpoint()
    return rows.drop("_takes")


def match_on_arrival(book: DataFrame, batch: DataFrame, keys: Sequence[str] = ("pair",), max_rows: int | None = None) -> DataFrame:
    """Every trade of `batch`, order by order, against the open orders of `book` and of the batch itself.

    Cleaning is that of the batch matcher. An arriving order trades at the open
    order's price; price never prevents a trade. Returns the keys and the trade
    fields, with the arriving order as ``match_order_id``. `max_rows` bounds the
    orders of one quantity that one task plays through; if not given, it is that of
    the batch matcher. Hot quantities are checkpointed between steps.
    """
    keys, spark = list(keys), book.sparkSession
    group = [*keys, "quantity"]
    max_rows = max_rows or max_queue_rows(spark)
    tagged = tag_book_and_batch(book, batch, keys)
    known = matchable()
    for key in keys:
        known = known & F.col(key).isNotNull()
    orders = unambiguous_orders(tagged, keys).where(known).drop("user_name")
    rows, hot = queue_sizes(tagged, keys, max_rows)
    tasks = match_tasks(spark, rows)
    cold = orders
    if hot:
        listed = spark.createDataFrame([tuple(r) for r in hot], T.StructType([orders.schema[c] for c in group]))
        cold = orders.join(F.broadcast(listed), group, "left_anti")
    in_turn = Window.partitionBy(*group, "is_book").orderBy(*time_order())
    by_price = Window.partitionBy(*group, "order_type").orderBy(*price_order())
    turn = F.when(F.col("is_book"), 0).otherwise(F.row_number().over(in_turn))
    places = {_TURN: turn, _PLACE: F.row_number().over(by_price), _QUEUE: F.lit(""), _PART: F.lit(0)}
    in_parts = lambda rows: _trades(_in_parts(rows, keys, max_rows).repartition(*group, _QUEUE, _PART), group)
    if hot is None:
        trades = in_parts(orders)
    else:
        trades = _trades(cold.repartition(*([tasks] if tasks else []), *group).withColumns(places), group)
        if hot:
            trades = trades.unionByName(in_parts(orders.join(F.broadcast(listed), group, "left_semi")))
    return trades.select(
        *keys, "match_order_id", "first_order_id", match_time("match_order_time", "first_order_time").alias("order_time_matched"),
        F.col("quantity").alias("quantity_matched"), F.col("first_price").alias("order_price"),
    )
