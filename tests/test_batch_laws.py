"""Laws tying the whole-batch views together, on the odd tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairbook.plans import batch, landing, validation

TRADE = ["pair", "match_order_id", "first_order_id", "order_time_matched", "quantity_matched", "order_price"]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_trade_groups_make_up_the_trades(spark, odd):
    trades = _rows(batch.match_orders(spark, odd))
    parts = (
        _rows(batch.pair_book_buys(spark, odd))
        + _rows(batch.pair_book_sells(spark, odd))
        + _rows(batch.pair_within_batch(spark, odd))
    )
    assert parts == trades
    assert _rows(batch.union_trades(spark, odd), TRADE) == trades
    assert Counter(t[1:] for t in trades) == _rows(batch.trade_record(spark, odd))


def test_open_orders_make_up_the_next_book(spark, odd):
    nxt = _rows(batch.next_book(spark, odd))
    assert _rows(batch.union_open_orders(spark, odd).drop("origin")) == nxt
    after = batch.open_batch_orders(spark, odd)
    a1 = _rows(after.where(F.col("after_phase") == 1).drop("after_phase"))
    a2 = _rows(after.where(F.col("after_phase") == 2).drop("after_phase"))
    assert not (a2 - a1)
    assert a2 + _rows(batch.open_book_orders(spark, odd)) == nxt


def test_every_cleaned_order_ends_once(spark, odd):
    audit = batch.conservation_audit(spark, odd).collect()
    assert audit and all(r.balanced for r in audit)
    closed = batch.closed_order_ids(spark, odd)
    assert closed.count() == closed.distinct().count() == 2 * batch.match_orders(spark, odd).count()


def test_queues_number_from_one_without_gaps(spark, odd):
    for df, keys in [
        (batch.rank_by_time(spark, odd), ["pair", "queue", "order_type", "quantity"]),
        (batch.rank_buys_by_price(spark, odd), ["pair", "quantity"]),
        (batch.rank_sells_by_price(spark, odd), ["pair", "quantity"]),
    ]:
        g = df.groupBy(*keys).agg(F.count("*").alias("n"), F.min("rno").alias("lo"), F.max("rno").alias("hi"))
        g = g.agg(F.sum((F.col("lo") != 1).cast("int")), F.sum((F.col("hi") != F.col("n")).cast("int")))
        assert tuple(g.first()) == (0, 0)
        assert df.select("rno").where(F.col("rno").isNull()).count() == 0


def test_roles_and_prices_of_phase_one(spark, odd):
    roles = batch.trade_roles(spark, odd).collect()
    prices = batch.price_from_book(spark, odd).collect()
    assert len(roles) == len(prices) == batch.match_against_book(spark, odd).count()
    assert all(r.order_price == r.book_price for r in prices)
    assert all({r.match_order_id, r.first_order_id} == {r.book_order_id, r.batch_order_id} for r in roles)


def test_phase_two_prices_come_from_the_earlier_order(spark, odd):
    times = {(r.pair, r.buy_order_id): r for r in batch.match_time(spark, odd).collect()}
    for r in batch.price_from_earlier(spark, odd).collect():
        t = times[(r.pair, r.buy_order_id)]
        later_buy = t.buy_time is not None and t.sell_time is not None and t.buy_time > t.sell_time
        assert r.order_price == (r.sell_price if later_buy else r.buy_price)


def test_side_filter_is_exact(spark, odd):
    sides = {r.order_type for r in batch.side_filter(spark, odd).select("order_type").distinct().collect()}
    assert sides == {"BUY"}


def test_rejects_and_scan_split_the_lines(spark, odd):
    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    non_empty = lines.where(F.regexp_replace("line", r"\r\z", "") != "").count()
    assert landing.orders_csv_scan(spark, odd).count() + landing.order_rejects(spark, odd).count() == non_empty


def test_missing_book_is_empty(spark, odd, scratch):
    assert landing.read_book(spark, os.path.join(scratch, "nothing.parquet"), "EURUSD").count() == 0
    assert landing.book_scan_or_empty(spark, odd, "NOPAIR").columns == [
        "order_id",
        "user_name",
        "order_time",
        "order_type",
        "quantity",
        "price",
    ]


def test_redelivered_rows_count_their_copies(spark, odd):
    fx = spark.read.parquet(f"{odd}/fx_orders.parquet")
    red = validation.redelivered_orders(spark, odd)
    extra = red.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert fx.count() - fx.distinct().count() == extra


def test_hot_quantities_flag_what_the_matcher_splits_off(spark, odd):
    from pairbook.operators.matching import MAX_QUEUE_ROWS_CONF

    spark.conf.set(MAX_QUEUE_ROWS_CONF, "400")
    try:
        report = {(r.pair, r.quantity) for r in validation.hot_quantities(spark, odd).where("hot").collect()}
        hot = {(r.pair, r.quantity) for r in batch.matching(spark, odd).hot}
    finally:
        spark.conf.unset(MAX_QUEUE_ROWS_CONF)
    assert report == hot and hot
