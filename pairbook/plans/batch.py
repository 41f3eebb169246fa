"""Whole-batch matching jobs over a folder of landed tables.

Each pair's opening book (``book_orders``) meets all typed orders of the
pair's files (``fx_orders`` through ``order_files``) as one batch. Every job
takes ``(spark, folder)`` and returns a lazy DataFrame; the views below
(queues, couples, open orders) are projections of one matching plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairbook.functions import is_buy, is_exact_side, side_is
from pairbook.operators import arrival
from pairbook.operators.matching import Matching
from pairbook.schema import BUY, ORDER_FIELDS, SELL, TRADE_FIELDS
from pairbook.sources import tables

KEYS = ("pair",)


def matching(spark: SparkSession, folder: str, price_ties: str = "latest", with_book: bool = True, phases: int = 2) -> Matching:
    book = tables.book_orders(spark, folder)
    if not with_book:
        # A false filter lets the optimizer drop the book scan entirely.
        book = book.where(F.lit(False))
    # Row counts come from file footers and often rule out that any quantity needs counting.
    rows = tables.fx_orders(spark, folder).count() + tables.book_orders(spark, folder).count()
    return Matching(book, tables.typed_batches(spark, folder), KEYS, price_ties, max_rows=rows, phases=phases)


def _trades(couples: DataFrame) -> DataFrame:
    return couples.select("pair", *TRADE_FIELDS)


# -- the matcher ------------------------------------------------------------


def match_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade of both phases, per pair."""
    return matching(spark, folder).trades


def next_book(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned book and batch order that did not trade, unchanged."""
    return matching(spark, folder).next_book


def match_orders_earliest_ties(spark: SparkSession, folder: str) -> DataFrame:
    """match_orders where equal incoming prices queue oldest first."""
    return matching(spark, folder, price_ties="earliest").trades


def match_against_book(spark: SparkSession, folder: str) -> DataFrame:
    """Phase 1 alone: book orders against incoming orders."""
    return _trades(matching(spark, folder).couples.where(F.col("phase") == 1))


def match_within_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Phase 2 alone: each pair's batch against itself, with no book."""
    return matching(spark, folder, with_book=False).trades


def trade_record(spark: SparkSession, folder: str) -> DataFrame:
    """The five-column trade record, without pair."""
    return matching(spark, folder).trades.select(*TRADE_FIELDS)


def match_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade if each order takes the best-priced open order the moment it arrives."""
    return arrival.match_on_arrival(tables.book_orders(spark, folder), tables.typed_batches(spark, folder), KEYS)


# -- queues -----------------------------------------------------------------


def side_filter(spark: SparkSession, folder: str, side: str = BUY) -> DataFrame:
    """Incoming rows of one side, compared exactly as the matcher does."""
    return tables.fx_orders(spark, folder).where(side_is(side))


def rank_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Age queues: the book for phase 1 and the leftover batch for phase 2."""
    c = matching(spark, folder).classified
    # A book order queues in phase 1 and a leftover one in phase 2, so one look at each order tells both.
    rno = F.when(F.col("is_book"), F.col("rno1")).otherwise(F.col("rno2"))
    queue = F.when(F.col("is_book"), F.lit("book")).otherwise(F.lit("batch"))
    return c.select("pair", queue.alias("queue"), "order_id", "order_type", "quantity", "order_time", rno.alias("rno")).where(F.col("rno").isNotNull())


def _price_queue(spark: SparkSession, folder: str, side: str) -> DataFrame:
    c = matching(spark, folder).classified
    return c.where(~F.col("is_book") & side_is(side) & F.col("rno1").isNotNull()).select(
        "pair", "order_id", "quantity", "price", "order_time", F.col("rno1").alias("rno")
    )


def rank_buys_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming BUY queue of phase 1: highest price, then newest."""
    return _price_queue(spark, folder, BUY)


def rank_sells_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming SELL queue of phase 1: lowest price, then newest."""
    return _price_queue(spark, folder, SELL)


# -- pairing ----------------------------------------------------------------


def pair_book_buys(spark: SparkSession, folder: str) -> DataFrame:
    """Phase 1 trades of book BUYs with incoming SELLs."""
    cp = matching(spark, folder).couples
    return _trades(cp.where((F.col("phase") == 1) & (F.col("queue") == BUY)))


def pair_book_sells(spark: SparkSession, folder: str) -> DataFrame:
    """Phase 1 trades of book SELLs with incoming BUYs."""
    cp = matching(spark, folder).couples
    return _trades(cp.where((F.col("phase") == 1) & (F.col("queue") == SELL)))


def pair_within_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Phase 2 trades of leftover incoming BUYs with leftover SELLs."""
    return _trades(matching(spark, folder).couples.where(F.col("phase") == 2))


def trade_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Which order of each phase 1 couple is the later (match) and the earlier (first)."""
    cp = matching(spark, folder).couples.where(F.col("phase") == 1)
    return cp.select(
        "pair",
        F.col("a_order_id").alias("book_order_id"),
        F.col("b_order_id").alias("batch_order_id"),
        "match_order_id",
        "first_order_id",
    )


def price_from_book(spark: SparkSession, folder: str) -> DataFrame:
    """Phase 1 trade prices: always the book order's."""
    cp = matching(spark, folder).couples.where(F.col("phase") == 1)
    return cp.select(
        "pair",
        F.col("a_order_id").alias("book_order_id"),
        F.col("b_order_id").alias("batch_order_id"),
        F.col("a_price").alias("book_price"),
        F.col("b_price").alias("batch_price"),
        "order_price",
    )


def price_from_earlier(spark: SparkSession, folder: str) -> DataFrame:
    """Phase 2 trade prices: the earlier order's, the BUY's on equal times."""
    cp = matching(spark, folder).couples.where(F.col("phase") == 2)
    return cp.select("pair", "buy_order_id", "sell_order_id", "buy_price", "sell_price", "order_price")


def match_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade's time: the later of its orders' times, skipping a missing one."""
    cp = matching(spark, folder).couples
    return cp.select("pair", "buy_order_id", "sell_order_id", "buy_time", "sell_time", "order_time_matched")


def closed_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The two ids each trade closes, one per row."""
    t = matching(spark, folder).trades
    return t.select("pair", F.explode(F.array("match_order_id", "first_order_id")).alias("order_id"))


def union_trades(spark: SparkSession, folder: str) -> DataFrame:
    """All trades labelled by group: book_buy, book_sell or batch."""
    cp = matching(spark, folder).couples
    group = (
        F.when(F.col("phase") == 2, F.lit("batch"))
        .when(F.col("queue") == BUY, F.lit("book_buy"))
        .otherwise(F.lit("book_sell"))
    )
    return cp.select("pair", group.alias("trade_group"), *TRADE_FIELDS)


# -- open orders ------------------------------------------------------------


def open_book_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Book orders that did not trade; they stay on the book."""
    c = matching(spark, folder, phases=1).classified  # book orders trade in phase 1 only
    return c.where(F.col("is_book") & F.col("phase").isNull()).select("pair", *ORDER_FIELDS)


def open_batch_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming orders still open after phase 1 and after phase 2."""
    c = matching(spark, folder).classified.where(~F.col("is_book"))
    # An order still open after phase 2 was open after phase 1 too.
    after = F.when(F.col("phase").isNull(), F.array(F.lit(1), F.lit(2))).when(F.col("phase") == 2, F.array(F.lit(1)))
    return c.select("pair", F.explode(after).alias("after_phase"), *ORDER_FIELDS)


def union_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The next book labelled by origin: book or batch."""
    c = matching(spark, folder).classified.where(F.col("phase").isNull())
    origin = F.when(F.col("is_book"), F.lit("book")).otherwise(F.lit("batch"))
    return c.select("pair", origin.alias("origin"), *ORDER_FIELDS)


def unmatchable_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that can never trade: inexact side or missing quantity."""
    c = matching(spark, folder).cleaned
    bad_side = ~is_exact_side()
    return c.where(bad_side | F.col("quantity").isNull()).select(
        "pair",
        F.when(F.col("is_book"), F.lit("book")).otherwise(F.lit("batch")).alias("source"),
        "order_id",
        "order_type",
        "quantity",
        F.when(bad_side, F.lit("side")).otherwise(F.lit("quantity")).alias("reason"),
    )


# -- reports over the matched result -----------------------------------------


def trade_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Trades with both orders' side, account, price and origin."""
    cp = matching(spark, folder).couples
    return cp.select(
        "pair",
        "phase",
        "buy_order_id",
        "sell_order_id",
        "buy_user_name",
        "sell_user_name",
        "buy_price",
        "sell_price",
        "buy_from_book",
        "sell_from_book",
        "quantity_matched",
        "order_price",
    )


def self_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades with the same account on both sides (null names never equal)."""
    legs = trade_legs(spark, folder)
    return legs.where(F.col("buy_user_name") == F.col("sell_user_name")).select(
        "pair",
        "buy_order_id",
        "sell_order_id",
        F.col("buy_user_name").alias("user_name"),
        "quantity_matched",
        "order_price",
    )


def non_crossing_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose BUY price is below the SELL price."""
    legs = trade_legs(spark, folder)
    return legs.where(F.col("buy_price") < F.col("sell_price")).select(
        "pair",
        "phase",
        "buy_order_id",
        "sell_order_id",
        "buy_price",
        "sell_price",
        "order_price",
        (F.col("sell_price") - F.col("buy_price")).alias("gap"),
    )


def trade_volume_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and traded quantity: trades, total volume and price range."""
    t = matching(spark, folder).trades
    return t.groupBy("pair", "quantity_matched").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("quantity_matched").cast("long")).alias("total_quantity"),
        F.min("order_price").alias("min_price"),
        F.max("order_price").alias("max_price"),
    )


def book_depth(spark: SparkSession, folder: str) -> DataFrame:
    """The next book per pair, side and quantity: orders, best price, oldest time."""
    nb = matching(spark, folder).next_book
    nb = nb.where(is_exact_side() & F.col("quantity").isNotNull())
    return nb.groupBy("pair", "order_type", "quantity").agg(
        F.count(F.lit(1)).alias("orders"),
        F.when(is_buy(), F.max("price")).otherwise(F.min("price")).alias("best_price"),
        F.min("order_time").alias("oldest_time"),
    )


def fill_rate_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Share of matchable incoming orders that traded, per pair and quantity."""
    c = matching(spark, folder).classified
    c = c.where(~F.col("is_book") & is_exact_side() & F.col("quantity").isNotNull())
    g = c.groupBy("pair", "quantity").agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.col("phase")).alias("matched")
    )
    return g.withColumn("fill_rate", F.col("matched").cast("double") / F.col("orders"))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: cleaned orders, how many traded, how many stay open."""
    c = matching(spark, folder).classified
    return c.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.col("phase")).alias("traded"),
        F.count(F.when(F.col("phase").isNull(), F.lit(1))).alias("open_orders"),
    )


def conservation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair: every cleaned order ends in exactly one trade or in the next book."""
    m = matching(spark, folder)
    traded = F.count(F.col("phase"))
    flows = m.classified.groupBy("pair").agg(
        F.count(F.when(F.col("is_book"), F.lit(1))).alias("book_in"),
        F.count(F.when(~F.col("is_book"), F.lit(1))).alias("batch_in"),
        F.floor(traded / 2).alias("trades"),
        F.count(F.when(F.col("phase").isNull(), F.lit(1))).alias("book_out"),
    )
    distinct = m.distinct.groupBy("pair").agg(F.count(F.lit(1)).alias("distinct"))
    out = (
        tables.pairs(spark, folder)
        .join(flows, "pair", "left")
        .join(distinct, "pair", "left")
        .fillna(0, ["book_in", "batch_in", "book_out", "trades", "distinct"])
    )
    return out.select(
        "pair",
        "book_in",
        "batch_in",
        # A distinct row is left out exactly if its id has others, so it is not among those that came in.
        (F.col("distinct") - F.col("book_in") - F.col("batch_in")).alias("dropped"),
        "trades",
        "book_out",
        (F.col("book_in") + F.col("batch_in") == F.lit(2) * F.col("trades") + F.col("book_out")).alias(
            "balanced"
        ),
    )


def match_wait_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and traded quantity: how long the earlier order of each trade
    waited for its counterparty (trade time minus the earlier order's time, in
    milliseconds, over trades where both times are known)."""
    cp = matching(spark, folder).couples
    known = cp.where(F.col("a_time").isNotNull() & F.col("b_time").isNotNull())
    first_time = F.least("a_time", "b_time")
    wait = (F.col("order_time_matched") - first_time).alias("wait_ms")
    return (
        known.select("pair", "quantity_matched", wait)
        .groupBy("pair", "quantity_matched")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.avg("wait_ms").alias("mean_wait_ms"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
    )
