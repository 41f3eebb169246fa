"""Random books and batches: the Spark plans against the list-based rules."""

import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairbook.operators.matching import HOUR_MS, MAX_QUEUE_ROWS_CONF, Matching
from pairbook.schema import ORDER_SCHEMA, TRADE_FIELDS
from tests import naive
from tests.cases import CASES, EARLIEST_E2, G1_BATCH, G1_NEXT, parse_ids, parse_orders, parse_trades

SIDES = ["BUY", "SELL", "BUY", "SELL", "buy", " BUY", "SELL ", "", None]


@st.composite
def orders(draw, prefix, n_max=14):
    n = draw(st.integers(0, n_max))
    rows = []
    for i in range(n):
        oid = draw(st.sampled_from([f"{prefix}{i}", f"{i}{prefix}", f"X-{prefix}{i}"]))
        rows.append(
            (
                oid,
                draw(st.sampled_from(["ann", "bob", "ann ", None])),
                draw(st.one_of(st.none(), st.integers(1, 6))),
                draw(st.sampled_from(SIDES)),
                draw(st.one_of(st.none(), st.integers(1, 3))),
                draw(st.one_of(st.none(), st.integers(-2, 4))),
            )
        )
    # Exact repeats and a conflicting second version of one id.
    if rows and draw(st.booleans()):
        rows.append(rows[0])
    if len(rows) > 1 and draw(st.booleans()):
        r = rows[-1]
        rows.append((r[0], r[1], r[2], r[3], (r[4] or 0) + 1, r[5]))
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    return df.select(F.lit("EURUSD").alias("pair"), *df.columns)


def _spark_match(spark, book, batch, ties, strategy, partitions=None):
    b, i = _frame(spark, book), _frame(spark, batch)
    if partitions:
        b, i = b.repartition(partitions), i.repartition(partitions)
    # A plan of many stages is quicker on a few rows when it is not replanned after each.
    spark.conf.set("spark.sql.adaptive.enabled", str(strategy == "window").lower())
    if strategy == "mixed":
        # Quantities with more than three raw rows count as hot here.
        spark.conf.set(MAX_QUEUE_ROWS_CONF, "3")
    try:
        m = Matching(b, i, price_ties=ties, strategy="auto" if strategy == "mixed" else strategy)
        trades = [tuple(r) for r in m.trades.select(*TRADE_FIELDS).collect()]
        nxt = [tuple(r) for r in m.next_book.drop("pair").collect()]
    finally:
        spark.conf.unset(MAX_QUEUE_ROWS_CONF)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return trades, nxt


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(book=orders("b"), batch=orders("i"), ties=st.sampled_from(["latest", "earliest"]))
def test_plans_follow_the_rules(spark, book, batch, ties):
    want_trades, want_next = naive.match(book, batch, ties)
    for strategy in ("window", "range", "mixed"):
        trades, nxt = _spark_match(spark, book, batch, ties, strategy)
        assert Counter(trades) == Counter(want_trades)
        assert Counter(nxt) == Counter(want_next)


def test_hot_quantity_over_many_hours_without_a_cache(spark, fixed_plans):
    """One quantity dominates, many orders have none, prices tie and times are spread over days or missing."""
    rng = random.Random(5)

    def rows(prefix, n):
        times = [None, *range(0, 200 * HOUR_MS, HOUR_MS // 3)]
        return [
            (
                f"{prefix}{i}",
                None,
                rng.choice(times),
                rng.choice(["BUY", "SELL", "SELL", "sell"]),
                rng.choice([None, None, 7, 7, 7, 7, 8]),
                rng.choice([None, -(2**63), -5, 0, 3, 3, 2**63 - 1]),
            )
            for i in range(n)
        ]

    book, batch = rows("b", 300), rows("i", 1500)
    for ties in ("latest", "earliest"):
        m = Matching(_frame(spark, book), _frame(spark, batch), price_ties=ties, strategy="range")
        spark.catalog.clearCache()
        want_trades, want_next = naive.match(book, batch, ties)
        assert Counter(tuple(r) for r in m.trades.select(*TRADE_FIELDS).collect()) == Counter(want_trades)
        assert Counter(tuple(r) for r in m.next_book.drop("pair").collect()) == Counter(want_next)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(book=orders("b"), batch=orders("i"))
def test_partitioning_does_not_matter(spark, book, batch):
    base = _spark_match(spark, book, batch, "latest", "range")
    other = _spark_match(spark, list(reversed(book)), list(reversed(batch)), "latest", "range", partitions=3)
    assert Counter(base[0]) == Counter(other[0])
    assert Counter(base[1]) == Counter(other[1])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(book=orders("b"), batch=orders("i"))
def test_every_order_ends_once(spark, book, batch):
    trades, nxt = _spark_match(spark, book, batch, "latest", "window")
    cb, ci = naive.clean(book, batch)
    assert len(cb) + len(ci) == 2 * len(trades) + len(nxt)
    closed = [t[0] for t in trades] + [t[1] for t in trades]
    assert len(closed) == len(set(closed))
    by_id = {r[0]: r for r in cb + ci}
    for t in trades:
        a, b = by_id[t[0]], by_id[t[1]]
        assert {a[3], b[3]} == {"BUY", "SELL"} and a[4] == b[4] == t[3]
        assert not (a in cb and b in cb)


def test_empty_batch_keeps_book(spark):
    book = parse_orders("1 1 BUY 5 50; 2 2 SELL 6 40; 3 3 BUY 5 10")
    trades, nxt = _spark_match(spark, book, [], "latest", "window")
    assert trades == [] and Counter(nxt) == Counter(book)


def test_naive_rules_reproduce_the_cases():
    for name, (book, batch, trades, left, offset) in CASES.items():
        if book == "G1_NEXT":
            keep = set(G1_NEXT.split())
            b = [r for r in parse_orders(G1_BATCH, True) if r[0] in keep]
        else:
            b = parse_orders(book, offset)
        got, nxt = naive.match(b, parse_orders(batch, offset))
        assert Counter(got) == Counter(parse_trades(trades, offset)), name
        assert Counter(r[0] for r in nxt) == Counter(parse_ids(left)), name
    book, batch, trades, left, _ = EARLIEST_E2
    got, nxt = naive.match(parse_orders(book), parse_orders(batch), "earliest")
    assert Counter(got) == Counter(parse_trades(trades))
