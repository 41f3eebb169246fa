from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairbook.operators.matching import MAX_QUEUE_ROWS_CONF, Matching
from pairbook.schema import ORDER_SCHEMA, TRADE_FIELDS
from tests.cases import CASES, EARLIEST_E2, G1_BATCH, G1_NEXT, parse_ids, parse_orders, parse_trades


def _frame(spark, rows, pair="EURUSD"):
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    return df.select(F.lit(pair).alias("pair"), *df.columns)


def _book_rows(book, offset):
    if book == "G1_NEXT":
        keep = set(G1_NEXT.split())
        return [r for r in parse_orders(G1_BATCH, True) if r[0] in keep]
    return parse_orders(book, offset)


def run_case(spark, case, price_ties="latest", strategy="range"):
    book, batch, _, _, offset = case
    mixed = strategy == "mixed"
    if mixed:
        # Quantities with more than two raw rows count as hot here.
        spark.conf.set(MAX_QUEUE_ROWS_CONF, "2")
    try:
        m = Matching(
            _frame(spark, _book_rows(book, offset)),
            _frame(spark, parse_orders(batch, offset)),
            price_ties=price_ties,
            strategy="auto" if mixed else strategy,
        )
        trades = [tuple(r) for r in m.trades.select(*TRADE_FIELDS).collect()]
        left = [r.order_id for r in m.next_book.collect()]
    finally:
        spark.conf.unset(MAX_QUEUE_ROWS_CONF)
    return trades, left


@pytest.mark.parametrize("strategy", ["range", "window", "mixed"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_case(spark, fixed_plans, name, strategy):
    case = CASES[name]
    trades, left = run_case(spark, case, strategy=strategy)
    assert Counter(trades) == Counter(parse_trades(case[2], case[4]))
    assert Counter(left) == Counter(parse_ids(case[3]))


@pytest.mark.parametrize("strategy", ["range", "window"])
def test_earliest_ties(spark, fixed_plans, strategy):
    trades, left = run_case(spark, EARLIEST_E2, "earliest", strategy)
    assert Counter(trades) == Counter(parse_trades(EARLIEST_E2[2]))
    assert Counter(left) == Counter(parse_ids(EARLIEST_E2[3]))


def test_unknown_options(spark):
    with pytest.raises(ValueError):
        Matching(_frame(spark, []), _frame(spark, []), price_ties="middle")
    with pytest.raises(ValueError):
        Matching(_frame(spark, []), _frame(spark, []), strategy="fastest")
