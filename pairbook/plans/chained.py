"""Jobs over a folder of landed tables that chain runs through a run store.

Each job stores its runs in a new store folder (see
:func:`pairbook.plans.store.store_dir`) and returns what the store holds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairbook.operators import auction
from pairbook.plans import runs
from pairbook.plans.store import RunStore, store_dir
from pairbook.schema import ORDER_FIELDS, TRADE_FIELDS
from pairbook.sources import tables
from pairbook.sources.csv_sink import read_csv_lines, write_trades_csv
from pairbook.sources.order_lines import rejects, scan_orders


def new_store(spark: SparkSession, job: str) -> RunStore:
    return RunStore(spark, store_dir(spark, f"{job}/{uuid.uuid4().hex}"))


def typed_schedule(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.order_files(spark, folder, "typed").select("file_id", "pair", "window_start", "arrived_at")
    return runs.schedule(files, tables.fx_orders(spark, folder).select("file_id"))


def run_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's typed files numbered from 1 in arrival order, with their row counts."""
    return typed_schedule(spark, folder).select("file_id", "pair", "window_start", "arrived_at", "run_seq", "orders")


def replay_into(spark: SparkSession, folder: str, store: RunStore, **options) -> RunStore:
    """Replay every typed file of the folder into `store` (resuming if it holds runs)."""
    sched = typed_schedule(spark, folder).withColumnRenamed("file_id", "run_id")
    orders = tables.fx_orders(spark, folder).withColumnRenamed("file_id", "run_id").select("run_id", *ORDER_FIELDS)
    runs.replay(spark, store, tables.book_orders(spark, folder), orders, sched, **options)
    return store


def replay_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All trades of every run, each pair's files in arrival order."""
    return runs.logged_trades(replay_into(spark, folder, new_store(spark, "replay")))


def resume_replay(spark: SparkSession, folder: str) -> DataFrame:
    """replay_batches stopped after half of the run numbers, then resumed to the end."""
    store = new_store(spark, "resume")
    last = typed_schedule(spark, folder).agg(F.max("run_seq")).first()[0] or 0
    replay_into(spark, folder, store, max_steps=max(last // 2, 1))
    replay_into(spark, folder, store)
    return runs.logged_trades(store)


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run with book in, orders in, trades and book out."""
    return runs.run_log(replay_into(spark, folder, new_store(spark, "replay")))


def final_book(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair's current book after all typed files."""
    return runs.final_books(replay_into(spark, folder, new_store(spark, "replay")))


def closing_auction(spark: SparkSession, folder: str) -> DataFrame:
    """Cross what equal-quantity matching leaves on the final books, at one price per pair."""
    store = replay_into(spark, folder, new_store(spark, "replay"))
    return auction.closing_auction(runs.final_books(store))


def book_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every pair's book, one per run."""
    return runs.book_history(replay_into(spark, folder, new_store(spark, "replay")))


def book_updates(spark: SparkSession, folder: str) -> DataFrame:
    """What each run changed on the levels of its pair's book, stored under the run for subscribers."""
    store = replay_into(spark, folder, new_store(spark, "replay"))
    store.write_runs("updates", runs.book_updates(store))
    columns = ["pair", "run_seq", "run_id", "order_type", "quantity", "price", "orders", "change"]
    return store.read("updates").select(*columns)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed typed batch, as read, archived in a partition of its run."""
    store = new_store(spark, "orders")
    orders = tables.typed_batches(spark, folder).withColumnRenamed("file_id", "run_id")
    store.write_runs("batches", orders)
    return store.read("batches").select("run_id", "pair", *ORDER_FIELDS)


def trades_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """replay_batches' trades exported as CSV, one folder per pair and run."""
    store = replay_into(spark, folder, new_store(spark, "replay"))
    root = store.path("export/trades_csv")
    write_trades_csv(runs.logged_trades(store), root)
    return read_csv_lines(spark, root, ["pair", "run_id"])


def first_csv_file(spark: SparkSession, folder: str):
    """The earliest-arriving landed CSV file (file_id, pair)."""
    files = tables.order_files(spark, folder, "csv")
    return files.orderBy(F.col("arrived_at").asc_nulls_first(), F.col("file_id").asc_nulls_first()).select(
        "file_id", "pair"
    ).first()


def run_batch(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """One stored run of a landed CSV file against its pair's stored book.

    `file_id` defaults to the earliest-arriving CSV file. The store's book
    starts as the opening book; malformed lines are quarantined; a file with
    an ambiguous order id fails before anything is stored.
    """
    if file_id is None:
        f = first_csv_file(spark, folder)
        if f is None:
            raise ValueError("no landed CSV files")
        file_id, pair = int(f.file_id), f.pair
    else:
        pair = tables.order_files(spark, folder).where(F.col("file_id") == file_id).select("pair").first().pair
    store = new_store(spark, "run_batch")
    store.write_opening(tables.book_orders(spark, folder))
    lines = tables.order_lines(spark, folder).where(F.col("file_id") == file_id)
    trades = runs.run_file(spark, store, pair, file_id, scan_orders(lines), rejects(lines))
    return trades.select("run_id", "pair", *TRADE_FIELDS)
