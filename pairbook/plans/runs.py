"""Chained runs: each landed batch file matched against the book the pair's
previous run left, with every step stored so a stopped job resumes.

A pair's files run in order of arrival (``arrived_at``, then ``file_id``);
merging or splitting files would change who trades, so each file is one
run. A replay plays all waiting runs of every pair at once (see
:mod:`pairbook.operators.chain`), so the number of Spark jobs does not grow with
the number of files, and then stores each run's trades, book changes and log row.
A single run reads only its own inputs (the batch, the last whole book and the
changes since) by partition path, and writes what it changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairbook.functions import matchable
from pairbook.operators.chain import REFUSED, leg, match_runs
from pairbook.operators.matching import Matching, describe_couples, match_tasks
from pairbook.plans.store import SCHEMAS, SHARED, RunStore
from pairbook.schema import ORDER_FIELDS, TRADE_FIELDS

KEYS = ("pair",)

RUN_TRADE_COLUMNS = ["pair", "run_id", "run_seq", *TRADE_FIELDS]
BOOK_COLUMNS = ["pair", *ORDER_FIELDS, "entered_seq"]
LOG_COLUMNS = ["pair", "run_id", "run_seq", "book_in", "orders_in", "trades", "book_out"]
#: A whole book is stored at least every so many runs, so reading a book opens few folders.
MAX_CHAIN = 50


class ConflictingOrderIds(ValueError):
    """A run's book plus batch holds one order id in two different rows."""


class LateFile(ValueError):
    """A file belongs before a run that its pair has already stored."""


def schedule(files: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Number each pair's files from 1 by arrival: (``arrived_at``, ``file_id``).

    A late-landing file takes its arrival place, not its window's. With
    `orders`, adds ``orders``: the file's row count, 0 for an empty file. The
    window runs over file rows only, never over orders.
    """
    w = Window.partitionBy("pair").orderBy(F.col("arrived_at").asc_nulls_first(), F.col("file_id").asc_nulls_first())
    out = files.withColumn("run_seq", F.row_number().over(w))
    if orders is not None:
        counts = orders.groupBy("file_id").agg(F.count(F.lit(1)).alias("orders"))
        out = out.join(counts, "file_id", "left").fillna(0, ["orders"])
    return out


class Run(NamedTuple):
    """What later runs need to know of a logged one."""

    run_id: int
    pair: str
    run_seq: int
    book_out: int
    since: int
    changes: int
    folder: str | None = None


class LoggedRuns:
    """The logged runs by id and by place: one small entry per landed file."""

    def __init__(self, runs: Iterable[Run] = ()):
        self.by_id: dict[int, Run] = {}
        self.at: dict[tuple[str, int], Run] = {}
        self.last: dict[str, int] = {}
        for run in runs:
            self.add(run)

    def add(self, run: Run) -> None:
        self.by_id[run.run_id] = self.at[run.pair, run.run_seq] = run
        self.last[run.pair] = max(run.run_seq, self.last.get(run.pair, 0))

    def chain(self, pair: str, run_seq: int) -> tuple[int, list[Run]]:
        """The run whose whole book the book after run `run_seq` builds on (0: the opening book), and the runs since."""
        since = self.at[pair, run_seq].since if run_seq else 0
        return since, [self.at[pair, k] for k in range(since + 1, run_seq + 1)]


def _match_step(
    spark: SparkSession,
    store: RunStore,
    book: DataFrame,
    batch: DataFrame,
    step: list,
    known: LoggedRuns,
    price_ties: str,
    on_step: Callable[[int, str], None] | None = None,
    label: int = 0,
    rejects: dict | None = None,
    keep_conflicts: bool = False,
    max_rows: int | None = None,
    whole_book: bool = False,
) -> None:
    """Match one step, store trades and what became of the books, then the log rows.

    `step` lists (pair, run_id, run_seq) of the runs in this step, one per
    pair. The runs are added to `known`, so callers need not read them back.
    """
    only = int(step[0][1]) if len(step) == 1 else None
    # A row both on the book and in the batch is the book's order, so new rows bring no first run of their own.
    incoming = batch.select("pair", *ORDER_FIELDS, F.lit(None).cast("int").alias("entered_seq"))
    m = Matching(
        book, incoming, KEYS, price_ties, carry=("entered_seq",), max_rows=max_rows, mark_ambiguous=True
    ).persist()
    classified = m.classified
    is_book, clean = F.col("is_book"), ~F.col("ambiguous")
    stays = F.col("phase").isNull() & clean
    changed = is_book != stays  # incoming orders that stay open, and book orders that don't

    def count(rows: Column) -> Column:
        return F.count(F.when(rows, F.lit(1)))

    try:
        flows = {
            r.pair: r
            for r in classified.groupBy("pair")
            .agg(
                count(is_book & clean).alias("book_in"),
                count(~is_book & clean).alias("orders_in"),
                F.count(F.col("phase")).alias("traded"),
                count(stays).alias("book_out"),
                count(changed).alias("changes"),
            )
            .collect()
        }
        logged, rows = [], []
        for pair, run_id, run_seq in step:
            f = flows.get(pair)
            book_in, orders_in, traded, book_out, changes = f[1:] if f else (0,) * 5
            since, chain = known.chain(pair, run_seq - 1)
            if whole_book or len(chain) >= MAX_CHAIN or changes + sum(run.changes for run in chain) >= book_out:
                since = run_seq
            logged.append(Run(int(run_id), pair, int(run_seq), book_out, since, changes))
            quarantined = int((rejects or {}).get(run_id, 0))
            rows.append((pair, int(run_seq), book_in, orders_in, traded // 2, book_out, quarantined, since, changes, None, int(run_id)))
        # One row per pair in this step: bounded by the number of pairs.
        run_frame = spark.createDataFrame(
            [(r.pair, r.run_id, r.run_seq, r.since == r.run_seq) for r in logged], "pair string, run_id bigint, run_seq int, whole boolean"
        )

        def of_run(found: DataFrame, *entered: str) -> DataFrame:
            return found.join(run_frame, "pair").withColumns({c: F.coalesce(c, "run_seq") for c in entered})

        store.write_runs("trades", of_run(m.couples, "buy_entered_seq", "sell_entered_seq"), only)
        _notify(on_step, label, "trades")
        kept = of_run(classified.where(stays | changed), "entered_seq").where(F.when(F.col("whole"), stays).otherwise(changed))
        store.write_runs("books", kept.withColumn("closed", ~stays), only)
        _notify(on_step, label, "books")
        if keep_conflicts:
            store.write_runs("conflicts", of_run(m.dropped, "entered_seq"), only)
        store.write_log(spark.createDataFrame(rows, SCHEMAS["log"]))
        _notify(on_step, label, "log")
    finally:
        m.unpersist()
    for run in logged:
        known.add(run)


def _notify(on_step, run_seq, stage):
    if on_step is not None:
        on_step(run_seq, stage)


def replay(
    spark: SparkSession,
    store: RunStore,
    opening: DataFrame,
    orders: DataFrame,
    runs: DataFrame,
    price_ties: str = "latest",
    max_steps: int | None = None,
    on_step: Callable[[int, str], None] | None = None,
    keep_conflicts: bool = False,
    rejects: DataFrame | None = None,
) -> None:
    """Run every scheduled file against the book its pair's previous run left.

    `opening` is the book before each pair's first run (pair + order fields,
    repeats allowed); `orders` the incoming rows with ``run_id``; `runs`
    the schedule (``pair``, ``run_id``, ``run_seq``, ``orders``). Runs that
    the store's log already holds are skipped, so calling this again after a
    stop or failure resumes where it left off, and calling it with newly
    landed files continues from the books stored before; runs that did not
    log are redone from their start. All runs of a call are stored together, table by
    table; `max_steps` bounds the run numbers done in this call, and with them what
    a stop can lose. `on_step(run_seq, stage)` is called for each run number after a
    table is stored;
    `keep_conflicts` also stores the orders that each run left out; `rejects` are
    malformed lines (``run_id``, ``line``) to quarantine with their run. A file that
    belongs before a run already logged would change that run's book, so it raises
    :class:`LateFile` before anything is stored; :func:`revise` puts it in its place.

    The schedule and the log are file-level metadata (one row per landed
    file) and are read to the driver to plan the steps; orders never are.
    """
    schedule = runs.select("pair", "run_id", "run_seq", "orders").collect()
    known = logged_runs(store)
    todo = [r for r in schedule if r.run_id not in known.by_id]
    if not todo:
        return
    late = sorted(r.run_id for r in todo if r.run_seq <= known.last.get(r.pair, 0))
    if late:
        raise LateFile(f"files {late[:10]} belong before runs that are already stored; revise the history to put them there")
    if not known.by_id:
        store.write_opening(opening)
    numbers = set(sorted({r.run_seq for r in todo})[:max_steps])
    todo = [r for r in todo if r.run_seq in numbers]
    # Archive the batches to run; tables of runs have one row per landed file, so they can be broadcast.
    waiting = F.broadcast(spark.createDataFrame([(r.run_id, r.pair) for r in todo], "run_id bigint, pair string"))
    after = len(known.by_id)
    store.write_runs("batches", orders.join(waiting, "run_id"), None, after)
    quarantined = {}
    if rejects is not None:
        store.write_runs("rejects", rejects.join(waiting, "run_id"), None, after)
        quarantined = dict(store.replayed("rejects", after).groupBy("run_id").count().collect())  # one row per landed file
    _notify(on_step, 0, "staged")
    _store_runs(spark, store, todo, known, price_ties, on_step, quarantined, keep_conflicts)


def _store_runs(
    spark: SparkSession,
    store: RunStore,
    todo: list,
    known: LoggedRuns,
    price_ties: str,
    on_step: Callable[[int, str], None] | None,
    rejects: dict,
    keep_conflicts: bool,
) -> None:
    """Match the staged runs `todo`, which follow each pair's logged ones, and store them: trades, books, then the log."""
    todo = sorted(todo, key=lambda r: (r.pair, r.run_seq))
    numbers = sorted({r.run_seq for r in todo})
    after = len(known.by_id)
    place = F.broadcast(spark.createDataFrame([(r.run_id, r.run_seq) for r in todo], "run_id bigint, run_seq int"))
    book = books_after(store, known, {r.pair: known.last.get(r.pair, 0) for r in todo})
    open_before = sum(known.at[pair, last].book_out for pair, last in known.last.items())
    tasks = match_tasks(spark, sum(r.orders for r in todo) + open_before)
    ends = match_runs(book, store.replayed("batches", after).join(place, "run_id"), store.path("ends"), price_ties, tasks)
    logged, rows = _log_rows(ends, todo, known, rejects)

    def each(stage: str) -> None:
        for k in numbers:
            _notify(on_step, k, stage)

    traded = ends.where(F.col("ending") > 0).withColumnRenamed("ended_seq", "run_seq")
    couples = traded.select("pair", "run_seq", "quantity", F.col("ending").alias("phase"), F.lit(None).alias("queue"), F.lit(None).alias("slot"), leg("a").alias("a"), leg("b").alias("b"))
    ran = F.broadcast(spark.createDataFrame([(r.pair, r.run_seq, r.run_id) for r in todo], "pair string, run_seq int, run_id bigint"))
    trades = describe_couples(couples, ("pair", "run_seq"), ("entered_seq",))
    store.write_runs("trades", trades.join(ran, ["pair", "run_seq"]), None, after)
    each("trades")
    store.write_runs("books", _stored_books(spark, ends, logged).join(ran, ["pair", "run_seq"]), None, after)
    each("books")
    if keep_conflicts:
        left_out = lives(ends).where(F.col("ending") <= 0).withColumn("run_seq", F.col("ended_seq"))
        store.write_runs("conflicts", left_out.join(ran, ["pair", "run_seq"]), None, after)
    store.write_log(spark.createDataFrame(rows, SCHEMAS["log"]), after)
    each("log")
    for run in logged:
        known.add(run)


def lives(ends: DataFrame) -> DataFrame:
    """A row for each order that :func:`pairbook.operators.chain.match_runs` tells of, with the run that ended it."""
    fields = [c for c in ORDER_FIELDS if c != "quantity"]
    legs = F.array(*[F.struct(*[F.col(f"{side}_{c}").alias(c) for c in (*fields, "entered_seq")]) for side in "ab"])
    orders = F.when(F.col("ending") > 0, legs).otherwise(F.slice(legs, 1, 1))
    return ends.select("pair", "ended_seq", "ending", "quantity", F.inline(orders))


def _log_rows(ends: DataFrame, todo: list, known: LoggedRuns, rejects: dict) -> tuple[list[Run], list[tuple]]:
    """The log of the runs `todo`, from counts per run: what came in, traded, was taken off the book, or changed it."""
    orders = lives(ends).withColumn("ending", F.coalesce("ending", F.lit(1)))
    entered, ended, refused = F.col("entered_seq"), F.col("ended_seq"), F.col("ending") == REFUSED
    stays = ended.isNull() | (ended > entered)

    def event(run: Column, *counts: Column) -> Column:
        return F.struct(run.alias("run_seq"), *[c.cast("int").alias(n) for c, n in zip(counts, ("came", "traded", "removed", "changes"), strict=True)])

    no = F.lit(False)
    events = F.array(event(entered, ~refused, no, no, stays & ~refused), event(ended, no, F.col("ending") > 0, ~refused & (F.col("ending") <= 0), stays))
    # Orders of the book before the first of these runs come in with an earlier one.
    firsts = {}
    for r in todo:
        firsts.setdefault(r.pair, r.run_seq)
    first = F.broadcast(ends.sparkSession.createDataFrame(list(firsts.items()), "pair string, first int"))
    per_run = orders.select("pair", F.inline(events)).where("run_seq IS NOT NULL").join(first, "pair")
    per_run = per_run.groupBy("pair", F.greatest("run_seq", F.col("first") - 1).alias("run_seq"))
    counts = {(r.pair, r.run_seq): r[2:] for r in per_run.agg(*[F.sum(c) for c in ("came", "traded", "removed", "changes")]).collect()}
    logged, rows = [], []
    pair = None
    for r in todo:
        if r.pair != pair:
            pair, book_out = r.pair, counts.get((r.pair, r.run_seq - 1), (0,))[0]
            since, chain = known.chain(pair, r.run_seq - 1)
            length, changed = len(chain), sum(run.changes for run in chain)
        came, traded, removed, changes = counts.get((pair, r.run_seq), (0,) * 4)
        book_in = book_out - removed
        book_out = book_in + came - traded
        # Whole books are stored ever more rarely, so a long history stays in proportion to its orders.
        if length >= max(MAX_CHAIN, since // 2) or changes + changed >= book_out:
            since, length, changed = r.run_seq, 0, 0
        else:
            length, changed = length + 1, changed + changes
        logged.append(Run(int(r.run_id), pair, int(r.run_seq), book_out, since, changes))
        rows.append((pair, int(r.run_seq), book_in, came, traded // 2, book_out, int(rejects.get(r.run_id, 0)), since, changes, None, int(r.run_id)))
    return logged, rows


def _stored_books(spark: SparkSession, ends: DataFrame, logged: list[Run]) -> DataFrame:
    """What the runs `logged` store of their books: the orders that came or left, or the whole book where ``since`` says so."""
    whole: dict[str, list[int]] = defaultdict(list)
    places = []
    for run in logged:
        if run.since == run.run_seq:
            whole[run.pair].append(run.run_seq)
        places.append((run.pair, run.run_seq, run.since == run.run_seq, len(whole[run.pair])))
    places += [(pair, -1, False, len(whole[pair])) for pair in {run.pair for run in logged}]  # for orders still open
    places = spark.createDataFrame(places, "pair string, seq int, whole boolean, upto int")

    def at(name: str) -> DataFrame:
        return F.broadcast(places.select("pair", F.col("seq").alias(f"{name}_seq"), F.col("whole").alias(f"{name}_whole"), F.col("upto").alias(f"{name}_upto")))

    orders = lives(ends).withColumn("ended_seq", F.coalesce("ended_seq", F.lit(-1)))
    orders = orders.where(F.col("ended_seq") != F.col("entered_seq"))
    refused = F.coalesce(F.col("ending") == REFUSED, F.lit(False))
    # An opening book may hold an id in two rows, which leave together.
    orders = orders.where(~refused).unionByName(orders.where(refused).dropDuplicates(["pair", "order_id"]))
    # An order of the book before these runs finds no place of its own: it is stored already.
    orders = orders.join(at("entered").where("entered_seq > 0"), ["pair", "entered_seq"], "left").join(at("ended"), ["pair", "ended_seq"])
    came = F.when(~F.col("entered_whole") & ~refused, F.struct(F.col("entered_seq").alias("run_seq"), F.lit(False).alias("closed")))
    left = F.when(~F.col("ended_whole") & (F.col("ended_seq") > 0), F.struct(F.col("ended_seq").alias("run_seq"), F.lit(True).alias("closed")))
    events = F.array_compact(F.array(came, left))
    if any(whole.values()):
        # The whole books that hold an order follow each other, so each order is looked at once.
        numbers = spark.createDataFrame(list(whole.items()), "pair string, books array<int>")
        orders = orders.join(F.broadcast(numbers), "pair", "left")
        before = F.coalesce(F.col("entered_upto") - F.col("entered_whole").cast("int"), F.lit(0))
        held = F.greatest(F.col("ended_upto") - F.col("ended_whole").cast("int") - before, F.lit(0))
        books = F.transform(F.slice("books", before + 1, held), lambda k: F.struct(k.alias("run_seq"), F.lit(False).alias("closed")))
        events = F.when(refused | (held == 0), events).otherwise(F.concat(events, books))
    return orders.select("pair", *ORDER_FIELDS, "entered_seq", F.inline(events))


def logged_trades(store: RunStore) -> DataFrame:
    """Trades of completed runs only."""
    return store.logged("trades").select(*RUN_TRADE_COLUMNS)


def run_log(store: RunStore) -> DataFrame:
    return store.log().select(*LOG_COLUMNS)


def first_books(store: RunStore) -> DataFrame:
    """The opening books, whose orders came in before any run."""
    return store.opening().select("pair", *ORDER_FIELDS, F.lit(0).alias("entered_seq"))


def _same_order(closed: DataFrame, *keys: str) -> tuple[DataFrame, list[Column]]:
    """`closed` with its keys renamed, and the condition that joins it to the orders it names.

    An id comes back only after its order left, so the id and the run it came in with name one order.
    """
    keys = ("pair", *keys, "order_id", "entered_seq")
    return closed.withColumnsRenamed({k: f"_{k}" for k in keys}), [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]


def _read_runs(store: RunStore, table: str, some: Iterable[Run]) -> DataFrame:
    """The given runs' rows of a table, from the folders of these runs only."""
    ids = defaultdict(list)
    for run in some:
        ids[run.folder].append(run.run_id)
    return reduce(DataFrame.unionByName, [store.at(f).read(table, i) for f, i in ids.items()] or [store.read(table, [])])


def books_after(store: RunStore, known: LoggedRuns, places: dict[str, int]) -> DataFrame:
    """The book each pair of `places` had after its run of that number (0: the opening book).

    Reads the last whole book and the changes since, from their folders only.
    """
    chains = {pair: known.chain(pair, run_seq) for pair, run_seq in places.items()}
    opening = [pair for pair, (since, _) in chains.items() if not since]
    whole = [known.at[pair, since] for pair, (since, _) in chains.items() if since]
    whole = [run for run in whole if run.book_out]
    changed = [run for _, chain in chains.values() for run in chain if run.changes]
    stored = _read_runs(store, "books", whole + changed)
    books = stored.where(~F.col("closed")).select(*BOOK_COLUMNS)
    if opening:
        first = first_books(store).where(F.col("pair").isin(opening))
        books = books.unionByName(first) if whole or changed else first
    if not changed:
        return books
    closed, same = _same_order(_read_runs(store, "books", changed).where("closed").select("pair", "order_id", "entered_seq"))
    return books.join(closed, same, "left_anti")


def current_books(store: RunStore) -> DataFrame:
    """Each pair's book after its last logged run, the opening book if it never ran, with each order's first run."""
    known = logged_runs(store)
    ran = store.log().select("pair").distinct()
    never = first_books(store).join(ran, "pair", "left_anti")
    return books_after(store, known, known.last).unionByName(never) if known.last else never


def final_books(store: RunStore) -> DataFrame:
    """Each pair's book after its last logged run; the opening book if it never ran."""
    return current_books(store).select("pair", *ORDER_FIELDS)


def revise(
    spark: SparkSession, store: RunStore, target: RunStore, orders: DataFrame, runs: DataFrame, **options
) -> None:
    """Store in `target` the history that `store` would hold had its files been those of the schedule `runs`.

    Files may be new at any place, or left out. Each pair keeps its runs before the
    first difference: `target` only logs where they are. Later runs are done again
    there, so `store` stays as the record of what was corrected, and the result does
    not depend on the order in which files were found. Calling this again resumes.
    `options` are those of :func:`replay`.
    """
    known = logged_runs(store)
    planned = runs.select("pair", "run_id", "run_seq").collect()
    differs: dict[str, int] = {}
    for r in planned:
        stored = known.at.get((r.pair, r.run_seq))
        if stored is None or stored.run_id != r.run_id:
            differs[r.pair] = min(r.run_seq, differs.get(r.pair, r.run_seq))
    shared = [(r.run_id,) for r in planned if r.run_seq < differs.get(r.pair, r.run_seq + 1)]
    if shared:
        log = store.log().join(spark.createDataFrame(shared, "run_id bigint"), "run_id", "left_semi")
        target.write_opening(store.opening())
        target.write_log(log.withColumn("folder", F.coalesce("folder", F.lit(store.root))), SHARED)
    replay(spark, target, store.opening(), orders, runs, **options)


def _spans(store: RunStore) -> DataFrame:
    """Every stored order with the first (``run_seq``) and the last (``until``) run that left it open.

    An order that is still open when its pair's whole book is stored anew has a span on either side.
    """
    log = store.log().select("pair", "run_id", "run_seq", "since")
    stored = store.logged("books").join(log.select("run_id", "since"), "run_id")
    zero = first_books(store).withColumns({"run_seq": F.lit(0), "since": F.lit(0)})
    columns = ["pair", "since", "run_seq", *ORDER_FIELDS, "entered_seq"]
    came = zero.select(*columns).unionByName(stored.where(~F.col("closed")).select(*columns))
    left = stored.where("closed").select("pair", "since", "order_id", "entered_seq", (F.col("run_seq") - 1).alias("until"))
    left, same = _same_order(left, "since")
    last = log.groupBy("pair", "since").agg(F.max("run_seq").alias("last"))
    spans = came.join(left, same, "left").join(last, ["pair", "since"], "left")
    return spans.select("pair", "run_seq", F.coalesce("until", "last", F.lit(0)).alias("until"), *ORDER_FIELDS)


def book_history(store: RunStore) -> DataFrame:
    """Every version of every book: run_seq 0 is the opening book, run_seq k the
    book after run k. An emptied book is a logged version with no rows.
    """
    versions = _spans(store).withColumn("run_seq", F.explode(F.sequence("run_seq", "until")))
    log = store.log().select("pair", "run_id", "run_seq")
    return versions.join(log, ["pair", "run_seq"], "left").select("pair", "run_seq", "run_id", *ORDER_FIELDS)


def book_updates(store: RunStore) -> DataFrame:
    """Each run's changes to the number of orders on a level (side, quantity and price) of its pair's book.

    An order counts once where it enters and once where it leaves, so no version
    of a book is built. The opening book is an update of its own, with run_seq 0.
    """
    level = ["order_type", "quantity", "price"]
    moves = F.inline(
        F.array(
            F.struct("run_seq", F.lit(1).alias("change")),
            F.struct((F.col("until") + 1).alias("run_seq"), F.lit(-1).alias("change")),
        )
    )
    changes = _spans(store).where(matchable()).select("pair", *level, moves).groupBy("pair", "run_seq", *level)
    changes = changes.agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    # Orders of the current book leave after the last run, which no run logs.
    updates = changes.join(store.log().select("pair", "run_seq", "run_id"), ["pair", "run_seq"], "left")
    updates = updates.where(F.col("run_id").isNotNull() | (F.col("run_seq") == 0))
    so_far = Window.partitionBy("pair", *level).orderBy("run_seq")  # at most one row per run
    return updates.withColumn("orders", F.sum("change").over(so_far)).select("pair", "run_seq", "run_id", *level, "orders", "change")


def logged_runs(store: RunStore) -> LoggedRuns:
    return LoggedRuns(Run(*r) for r in store.log().select(*Run._fields).collect())


def run_file(
    spark: SparkSession,
    store: RunStore,
    pair: str,
    run_id: int,
    orders: DataFrame,
    rejects: DataFrame | None = None,
    price_ties: str = "latest",
    on_conflict: str = "fail",
    known: LoggedRuns | None = None,
    archive: bool = True,
) -> DataFrame:
    """One stored run of one landed file of `pair`.

    The book is the pair's book after its last logged run (for a run that is
    redone, the one before it), else its opening book, else empty. The batch
    (`orders`: the six fields) is archived under the run, `rejects` (``line``)
    quarantined, trades and the next book stored, and the log row written last.
    With `archive`, the old and the next book are stored whole; without it, only
    what the run changed is, and a run may be redone only with the same orders. With
    ``on_conflict="fail"`` an ambiguous order id fails the run before
    anything is stored; with ``"drop"`` its rows are left out. Redoing a run
    stores the same rows again. Returns the run's stored trades.

    `known` is the result of :func:`logged_runs`, for callers that run many
    files in a row (a stream); it is read from the log when not given and is
    updated with this run.
    """
    if known is None:
        known = logged_runs(store)
    # A redone run keeps its place: it starts from the book before it, also when later runs are logged.
    run_seq = known.by_id[run_id].run_seq if run_id in known.by_id else known.last.get(pair, 0) + 1
    book = books_after(store, known, {pair: run_seq - 1})
    batch = orders.select(F.lit(pair).alias("pair"), *ORDER_FIELDS, F.lit(run_id).cast("bigint").alias("run_id"))
    if on_conflict == "fail":
        probe = Matching(book, batch.select("pair", *ORDER_FIELDS), KEYS, price_ties)
        if probe.dropped.limit(1).count() > 0:
            raise ConflictingOrderIds(f"run {run_id}: an order id occurs in two different rows")
    store.write_runs("batches", batch, run_id)
    if archive:
        store.write_runs("old_books", book.withColumn("run_id", F.lit(run_id).cast("bigint")), run_id)
    quarantined = 0
    if rejects is not None:
        store.write_runs(
            "rejects",
            rejects.select(F.lit(pair).alias("pair"), "line", F.lit(run_id).cast("bigint").alias("run_id")),
            run_id,
        )
        quarantined = store.own("rejects", [run_id], missing_ok=True).count()
    stored = store.own("batches", [run_id], missing_ok=True)
    rows = stored.count() + (known.at[pair, run_seq - 1].book_out if run_seq > 1 else book.count())
    _match_step(
        spark, store, book, stored, [(pair, run_id, run_seq)], known, price_ties, rejects={run_id: quarantined},
        max_rows=rows, whole_book=archive,
    )
    return store.own("trades", [run_id], missing_ok=True).select("run_id", "pair", *TRADE_FIELDS)
