"""Chained runs through a run store: replay, resume, single stored runs."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pairbook.operators import chain
from pairbook.plans import runs
from pairbook.plans.store import RunStore
from pairbook.schema import ORDER_SCHEMA, TRADE_FIELDS
from tests import naive
from tests.cases import parse_orders

# Made-up landed files: pair, file_id, arrival (minutes), orders of the file.
FILES = [
    ("EURUSD", 11, 30, "1 1 SELL 5 50; 2 2 BUY 5 60; 3 3 BUY 5 70; 4 4 SELL 7 10"),
    ("EURUSD", 12, 10, "5 5 BUY 7 40; 6 6 SELL 5 45; 6 6 SELL 5 45; 7 7 BUY 9 40"),
    ("EURUSD", 13, 50, "8 0 SELL 9 30; 9 9 BUY 5 55; 10 10 SELL 5 null; 10 10 SELL 6 null"),
    ("USDJPY", 21, 20, "21 1 BUY 3 100; 22 2 SELL 3 90; 23 3 buy 3 90"),
    ("USDJPY", 22, 40, "-"),
]
OPENING = {
    "EURUSD": "101 -5 BUY 5 49; 102 -4 SELL 7 11; 102 -4 SELL 7 11; 103 -3 BUY 9 41",
    "USDJPY": "201 -2 SELL 3 95",
    "GBPUSD": "301 -1 BUY 1 10",
}


def _inputs(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [(fid, pair, base + dt.timedelta(minutes=m)) for pair, fid, m, _ in FILES],
        "file_id bigint, pair string, arrived_at timestamp",
    )
    orders = spark.createDataFrame(
        [(fid, *o) for _, fid, _, text in FILES for o in parse_orders(text)],
        "run_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields),
    )
    opening = spark.createDataFrame(
        [(pair, *o) for pair, text in OPENING.items() for o in parse_orders(text)],
        "pair string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields),
    )
    sched = runs.schedule(files, orders.withColumnRenamed("run_id", "file_id")).withColumnRenamed("file_id", "run_id")
    return opening, orders, sched


def _expected():
    trades, books = [], {}
    for pair, text in OPENING.items():
        books[pair] = naive._dedupe(parse_orders(text))
    seqs = {}
    for pair, fid, _, text in sorted(FILES, key=lambda f: (f[0], f[2])):
        seqs[pair] = seqs.get(pair, 0) + 1
        got, books[pair] = naive.match(books[pair], parse_orders(text))
        trades += [(pair, fid, seqs[pair], *t) for t in got]
    return trades, books


def _store(spark, scratch):
    return RunStore(spark, os.path.join(scratch, "store"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_replay_chains_each_pairs_books(spark, scratch):
    opening, orders, sched = _inputs(spark)
    store = _store(spark, scratch)
    runs.replay(spark, store, opening, orders, sched)
    want_trades, want_books = _expected()
    assert _rows(runs.logged_trades(store)) == Counter(want_trades)
    final = runs.final_books(store)
    want = Counter((p, *o) for p, rows in want_books.items() for o in rows)
    assert _rows(final) == want
    log = {r.run_id: r for r in runs.run_log(store).collect()}
    assert set(log) == {11, 12, 13, 21, 22}
    for r in log.values():
        assert r.book_in + r.orders_in == 2 * r.trades + r.book_out
    assert log[22].orders_in == 0 and log[22].trades == 0 and log[22].book_in == log[22].book_out
    assert log[12].run_seq == 1 and log[11].run_seq == 2 and log[13].run_seq == 3


def test_replay_writes_each_table_once_for_all_runs(spark, scratch, monkeypatch):
    written = []
    write = RunStore.write_runs
    monkeypatch.setattr(RunStore, "write_runs", lambda self, table, *args: written.append(table) or write(self, table, *args))
    opening, orders, sched = _inputs(spark)
    runs.replay(spark, _store(spark, scratch), opening, orders, sched)
    assert sorted(written) == ["batches", "books", "trades"]


def test_a_replay_stores_its_runs_in_one_folder_a_table(spark, scratch):
    opening, orders, sched = _inputs(spark)
    store = _store(spark, scratch)
    runs.replay(spark, store, opening, orders, sched)
    for table in ("batches", "trades", "books", "log"):
        assert len({os.path.dirname(f) for f in store.read(table).inputFiles()}) == 1
    # A run that is redone by itself replaces its own rows only, also by none.
    others = _rows(runs.logged_trades(store).where("run_id <> 13"))
    last = orders.where("run_id = 13").drop("run_id")
    runs.run_file(spark, store, "EURUSD", 13, last.limit(0), on_conflict="drop")
    assert _rows(runs.logged_trades(store)) == others
    assert store.log().count() == 5 and store.read("trades", [13], missing_ok=True).count() == 0


def test_book_history_has_every_version(spark, scratch):
    opening, orders, sched = _inputs(spark)
    store = _store(spark, scratch)
    runs.replay(spark, store, opening, orders, sched)
    hist = runs.book_history(store)
    log = {(r.pair, r.run_seq): r.book_out for r in runs.run_log(store).collect()}
    counts = Counter((r.pair, r.run_seq) for r in hist.collect())
    for key, book_out in log.items():
        assert counts.get(key, 0) == book_out
    assert counts[("GBPUSD", 0)] == 1
    last = hist.where((F.col("pair") == "EURUSD") & (F.col("run_seq") == 3)).drop("run_seq", "run_id")
    assert _rows(last) == _rows(runs.final_books(store).where(F.col("pair") == "EURUSD"))


def _updates(versions, run_ids):
    """The levels whose number of orders differs between two versions of a book, one after the other."""
    levels = Counter((pair, k, *o[3:]) for pair, k, _, *o in versions if o[3] in ("BUY", "SELL") and o[4] is not None)
    for pair, k in [*((pair, 0) for pair in {p for p, _ in run_ids}), *run_ids]:
        for level in {key[2:] for key in levels if key[0] == pair}:
            now, before = levels[pair, k, *level], levels[pair, k - 1, *level]
            if now != before:
                yield pair, k, run_ids.get((pair, k)), *level, now, now - before


@pytest.mark.parametrize("longest", [2, 50])
def test_small_runs_store_their_changes_only(spark, scratch, monkeypatch, longest):
    """Made-up orders: ids that trade and come back, conflict with the book or repeat it."""
    monkeypatch.setattr(runs, "MAX_CHAIN", longest)
    rng = random.Random(longest)

    def order(i):
        return f"{i} {i} {rng.choice(['BUY', 'SELL', 'buy'])} {rng.randint(1, 6)} {rng.randint(40, 60)}"

    opening = {pair: "; ".join(map(order, [*range(80), 7])) for pair in ("EURUSD", "USDJPY")}  # id 7 twice
    batches = {}
    for k in range(1, 7):
        for n, pair in enumerate(opening):
            repeat = rng.choice(opening[pair].split("; ")[10:])
            batches[pair, k, 10 * k + n] = "; ".join([repeat, *(order(rng.randint(60, 100)) for _ in range(k % 4 * 2))])
    batches["USDJPY", 7, 71] = "-"
    fields = _ddl()
    book = spark.createDataFrame([(p, *o) for p, text in opening.items() for o in parse_orders(text)], f"pair string, {fields}")
    orders = spark.createDataFrame([(f, *o) for (_, _, f), text in batches.items() for o in parse_orders(text)], f"run_id bigint, {fields}")
    sched = spark.createDataFrame([(p, f, k, len(parse_orders(t))) for (p, k, f), t in batches.items()], "pair string, run_id bigint, run_seq int, orders bigint")
    store = _store(spark, scratch)
    runs.replay(spark, store, book, orders, sched, max_steps=4)
    runs.replay(spark, store, book, orders, sched)

    trades, versions, books = [], [], {p: naive._dedupe(parse_orders(text)) for p, text in opening.items()}
    versions += [(p, 0, None, *o) for p, rows in books.items() for o in rows]
    for (pair, k, f), text in batches.items():
        got, books[pair] = naive.match(books[pair], parse_orders(text))
        trades += [(pair, f, k, *t) for t in got]
        versions += [(pair, k, f, *o) for o in books[pair]]
    assert _rows(runs.logged_trades(store)) == Counter(trades)
    assert _rows(runs.book_history(store)) == Counter(versions)
    assert _rows(runs.final_books(store)) == Counter((p, *o) for p, rows in books.items() for o in rows)
    assert _rows(runs.book_updates(store)) == Counter(_updates(versions, {(p, k): f for p, k, f in batches}))
    whole = store.log().where("since = run_seq").count()
    assert whole == (4 if longest == 2 else 0)
    if not whole:
        assert store.read("books").count() < len(versions) / 8


class Stop(Exception):
    pass


@pytest.mark.parametrize("crash_at", [(0, "staged"), (1, "trades"), (2, "books"), (3, "log")])
def test_resume_after_a_stop_anywhere(spark, scratch, crash_at):
    opening, orders, sched = _inputs(spark)
    store = _store(spark, scratch)

    def crash(run_seq, stage):
        if (run_seq, stage) == crash_at:
            raise Stop()

    with pytest.raises(Stop):
        runs.replay(spark, store, opening, orders, sched, on_step=crash)
    runs.replay(spark, store, opening, orders, sched, max_steps=1)
    runs.replay(spark, store, opening, orders, sched)
    want_trades, _ = _expected()
    assert _rows(runs.logged_trades(store)) == Counter(want_trades)


def _one_file(spark, text):
    return spark.createDataFrame(parse_orders(text), ORDER_SCHEMA)


def test_run_file_is_idempotent_and_chains(spark, scratch):
    store = _store(spark, scratch)
    opening = spark.createDataFrame(
        [("EURUSD", *o) for o in parse_orders("1 1 BUY 5 50")], "pair string, " + _ddl()
    )
    store.write_opening(opening)
    first = _rows(runs.run_file(spark, store, "EURUSD", 7, _one_file(spark, "2 2 SELL 5 40")))
    again = _rows(runs.run_file(spark, store, "EURUSD", 7, _one_file(spark, "2 2 SELL 5 40")))
    assert first == again == Counter([(7, "EURUSD", "2", "1", 2, 5, 50)])
    assert store.read("trades").count() == 1
    # The book emptied; the next run must not fall back to the opening book.
    nxt = runs.run_file(spark, store, "EURUSD", 8, _one_file(spark, "3 3 SELL 5 40"))
    assert nxt.count() == 0
    assert _rows(runs.final_books(store)) == Counter([("EURUSD", "3", "trader", 3, "SELL", 5, 40)])
    log = {r.run_id: r.run_seq for r in store.log().collect()}
    assert log == {7: 1, 8: 2}


def test_run_file_fails_on_conflicting_ids_and_stores_nothing(spark, scratch):
    store = _store(spark, scratch)
    with pytest.raises(runs.ConflictingOrderIds):
        runs.run_file(spark, store, "EURUSD", 9, _one_file(spark, "2 2 SELL 5 40; 2 2 SELL 6 40"))
    assert store.log().count() == 0 and store.read("trades").count() == 0


def test_trades_keep_the_record_columns(spark, scratch):
    opening, orders, sched = _inputs(spark)
    store = _store(spark, scratch)
    runs.replay(spark, store, opening, orders, sched)
    assert runs.logged_trades(store).columns == ["pair", "run_id", "run_seq", *TRADE_FIELDS]


def _ddl():
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields)


def test_rearchiving_a_run_replaces_only_that_run(spark, scratch):
    opening, orders, sched = _inputs(spark)
    store = _store(spark, scratch)
    runs.replay(spark, store, opening, orders, sched)
    before = _rows(store.read("batches"))
    one = store.read("batches", [12])
    rows_12 = _rows(one)
    store.write_runs("batches", spark.createDataFrame(list(rows_12.elements()), one.schema))
    assert _rows(store.read("batches")) == before
    assert _rows(store.read("batches", [12])) == rows_12


def test_redoing_an_earlier_run_changes_nothing(spark, scratch):
    store = RunStore(spark, f"{scratch}/redo")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields)
    store.write_opening(spark.createDataFrame([], f"pair string, {fields}"))
    batches = {7: "1 1 BUY 5 50; 2 2 SELL 5 40; 3 3 BUY 9 10", 8: "4 4 SELL 9 12"}

    def run(run_id):
        runs.run_file(spark, store, "EURUSD", run_id, spark.createDataFrame(parse_orders(batches[run_id]), fields))

    def tables():
        return {t: Counter(tuple(r) for r in store.read(t).collect()) for t in ("log", "trades", "books", "old_books")}

    run(7)
    run(8)
    before = tables()
    run(7)
    assert tables() == before and before["trades"].total() == 2
    batches[7] = "3 3 BUY 9 10"  # a redone run without trades leaves none behind
    run(7)
    assert store.read("trades", [7], missing_ok=True).count() == 0


def test_a_late_file_fails_before_anything_is_stored(spark, scratch):
    """Files 11 and 13 have run when 12, which arrived before them, is listed."""
    opening, orders, sched = _inputs(spark)
    store = _store(spark, scratch)
    early = sched.where("pair = 'EURUSD' AND run_id <> 12").withColumn("run_seq", F.col("run_seq") - 1)
    runs.replay(spark, store, opening, orders, early)
    before = _rows(runs.run_log(store))
    with pytest.raises(runs.LateFile, match="12"):
        runs.replay(spark, store, opening, orders, sched)
    assert _rows(runs.run_log(store)) == before


def test_found_and_withdrawn_files_take_their_place(spark, scratch, fixed_plans):
    opening, orders, sched = _inputs(spark)
    last = {r.pair: r.n for r in sched.groupBy("pair").agg(F.max("run_seq").alias("n")).collect()}
    pair = max(last, key=last.get)
    ids = [r.run_id for r in sched.where(F.col("pair") == pair).orderBy("run_seq").collect()]

    def without(*gone):
        left = sched.where(~F.col("run_id").isin(*gone)) if gone else sched
        return left.withColumn("run_seq", F.row_number().over(Window.partitionBy("pair").orderBy("run_seq")))

    first, second, third = (RunStore(spark, f"{scratch}/{n}") for n in ("first", "second", "third"))
    runs.replay(spark, first, opening, orders, without(ids[1]))
    runs.revise(spark, first, second, orders, without(ids[-1]))  # one found, one withdrawn
    runs.revise(spark, second, third, orders, without())
    runs.revise(spark, second, third, orders, without())  # again: nothing is left to do

    want_trades, want_books = _expected()
    assert _rows(runs.logged_trades(third)) == Counter(want_trades)
    assert _rows(runs.final_books(third)) == Counter((p, *o) for p, book in want_books.items() for o in book)
    redone = {r.run_id for r in third.read("books").select("run_id").distinct().collect()}
    assert redone <= {ids[-1]}  # earlier runs are read where they are
    whole = RunStore(spark, f"{scratch}/whole")
    runs.replay(spark, whole, opening, orders, sched)
    assert _rows(runs.book_history(third)) == _rows(runs.book_history(whole))


def test_a_replay_compares_rows_of_repeated_ids_only(spark, scratch, monkeypatch):
    compared, arrivals = [], chain._arrivals

    def watched(rows):
        compared.extend(r.order_id for r in rows.select("order_id").collect())
        return arrivals(rows)

    monkeypatch.setattr(chain, "_arrivals", watched)
    columns = "pair string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields)
    rows = [("EURUSD", *o) for o in parse_orders("1 1 BUY 5 10; 2 2 SELL 5 10; 2 2 SELL 5 10; 3 3 SELL 5 10")]
    orders = spark.createDataFrame(rows, columns).withColumn("run_seq", F.lit(1))
    book = orders.where("false").withColumnRenamed("run_seq", "entered_seq")
    ends = chain.match_runs(book, orders, scratch).collect()
    assert sorted(compared) == ["2", "2"]
    assert sorted((r.ending or 0, r.a_order_id, r.b_order_id) for r in ends) == [(0, "3", None), (2, "1", "2")]
