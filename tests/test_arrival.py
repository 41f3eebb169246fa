"""Matching on arrival against a plain priority queue."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairbook.operators import arrival
from pairbook.schema import ORDER_SCHEMA
from tests import naive


def _age(order):
    return (order[2] is not None, order[2] or 0, len(order[0]), order[0])


def _worth(order):
    """Sorts the best open order first."""
    if order[3] == "BUY":
        return (order[5] is None, -(order[5] or 0), _age(order))
    return (order[5] is not None, order[5] or 0, _age(order))


def _play(book, batch):
    book, batch = naive.clean(book, batch)
    usable = lambda rows: [r for r in rows if r[3] in ("BUY", "SELL") and r[4] is not None]
    still_open, trades = usable(book), []
    for order in sorted(usable(batch), key=_age):
        others = [o for o in still_open if o[3] != order[3] and o[4] == order[4]]
        if others:
            best = min(others, key=_worth)
            still_open.remove(best)
            times = [t for t in (order[2], best[2]) if t is not None]
            trades.append((order[0], best[0], max(times, default=None), order[4], best[5]))
        else:
            still_open.append(order)
    return trades


def _orders(rng, prefix, n, sides):
    rows = [
        (
            f"{prefix}{i}", None, rng.choice([None, *range(0, 40_000_000, 700_000)]), rng.choice(sides),
            rng.choice([None, 7, 7, 7, 7, 7, 8, 9]), rng.choice([None, -5, 0, 3, 3, 4, 2**63 - 1, -(2**63)]),
        )
        for i in range(n)
    ]
    return rows + rows[:3] + [(*rows[5][:5], 99)]  # repeats, and an id with two different rows


@pytest.mark.parametrize(("sides", "max_rows"), [("both", None), ("both", 16), ("buys", 4), ("sells", 40)])
def test_trades_equal_a_priority_queue(spark, monkeypatch, fixed_plans, sides, max_rows):
    """A small `max_rows` makes the quantities hot, and small blocks spread their counts over many ranges."""
    monkeypatch.setattr(arrival, "BLOCK", 16)
    rng = random.Random(sides)
    resting = {"both": ["BUY", "SELL"], "buys": ["BUY"], "sells": ["SELL"]}[sides]
    book = _orders(rng, "b", 60, [*resting, "buy"])
    batch = _orders(rng, "i", 300, ["BUY", "SELL", "SELL", "BUY", " BUY"])
    frame = lambda rows: spark.createDataFrame(rows, ORDER_SCHEMA).select(F.lit("EURUSD").alias("pair"), "*")
    got = arrival.match_on_arrival(frame(book), frame(batch), max_rows=max_rows).drop("pair").collect()
    assert Counter(map(tuple, got)) == Counter(_play(book, batch)) and got


def test_nothing_arrives(spark, fixed_plans):
    book = spark.createDataFrame([("1", None, 1, "BUY", 5, 1), ("2", None, 1, "SELL", 5, 1)], ORDER_SCHEMA).select(F.lit("EURUSD").alias("pair"), "*")
    assert arrival.match_on_arrival(book, book.limit(0)).count() == 0


def test_more_orders_are_played_by_more_tasks(spark):
    n = F.col("id")
    orders = spark.range(200).select(
        F.lit("EURUSD").alias("pair"), n.cast("string").alias("order_id"), F.lit("u").alias("user_name"), n.alias("order_time"),
        F.when(n < 100, "BUY").otherwise("SELL").alias("order_type"), (n % 100).cast("int").alias("quantity"), n.alias("price"),
    )
    spark.conf.set("spark.pairbook.matching.rowsPerTask", "10")
    try:
        trades = arrival.match_on_arrival(orders.where("false"), orders)
        assert trades.rdd.getNumPartitions() == 20
        assert trades.count() == 100
    finally:
        spark.conf.unset("spark.pairbook.matching.rowsPerTask")
