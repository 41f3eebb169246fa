"""Where stored runs live, and how they are written so a retry is harmless.

A store is a folder of Parquet tables, each partitioned by ``run_id`` (the
landed file a run matched):

    opening/              the opening book (pair + order fields), without repeated rows
    batches/run_id=F/     the run's incoming orders as read (the order archive)
    old_books/run_id=F/   the book the run started from (only if asked for)
    rejects/run_id=F/     malformed lines of a CSV batch, quarantined
    trades/run_id=F/      the run's trades, with both orders' account, time, price and first run
    books/run_id=F/       orders the run added to the book or took from it, or the whole next
                          book, with each order's first run
    conflicts/run_id=F/   orders the run left out for an ambiguous id (only if asked for)
    updates/run_id=F/     the run's changes to the levels of the book (only if published)
    landed/, planned/     the landed orders by date, and the schedule of all files (only for daily launches)
    ends/                 each replay's repeated ids and how its orders ended, from which the tables above are written
    log/run_id=F/         one row per completed run, written last
    together/T/after=N/   table T of runs that were stored together when N runs were logged

Every write replaces exactly the run's own partitions (dynamic partition
overwrite), so redoing a run never duplicates rows. A run counts as done
only once its log row exists; readers join through the log, so a run that
stopped half way is invisible.

A replay stores many runs at once. A folder for each run would cost more than its
rows, so their rows share one folder a table, with ``run_id`` as a column. A stopped
replay logs nothing, so the next one writes the same folder anew. Where a run also has
a partition of its own, it was redone, and only that partition counts.

A run stores its changes, so it writes in proportion to its batch. Once the
changes since the last whole book outweigh the book, the run stores the whole
book instead; ``since`` in the log is the run whose whole book a run's book
builds on, 0 for the opening book. An emptied book writes no partition; the
log's ``book_out = 0`` says so, and readers never fall back to an older
version.

A store may share earlier runs with another one: the log's ``folder`` names the
store that holds a run's rows, null for this one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairbook.schema import ORDER_SCHEMA, TRADE_SCHEMA

STORE_CONF = "spark.pairbook.store.dir"

_PAIR = T.StructField("pair", T.StringType())
_RUN_SEQ = T.StructField("run_seq", T.IntegerType())
_RUN_ID = T.StructField("run_id", T.LongType())
#: The pair's run an order came in with; 0 for the opening book.
_ENTERED = T.StructField("entered_seq", T.IntegerType())

SIDES = ("buy", "sell")
LEG_FIELDS = ["order_id", "user_name", "time", "price", "entered_seq"]
_LEG_TYPES = [T.StringType(), T.StringType(), T.LongType(), T.LongType(), T.IntegerType()]
_LEGS = [T.StructField(f"{side}_{f}", t) for side in SIDES for f, t in zip(LEG_FIELDS, _LEG_TYPES, strict=True)]

SCHEMAS = {
    "opening": T.StructType([_PAIR, *ORDER_SCHEMA.fields]),
    "batches": T.StructType([_PAIR, *ORDER_SCHEMA.fields, _RUN_ID]),
    "old_books": T.StructType([_PAIR, *ORDER_SCHEMA.fields, _RUN_ID]),
    "rejects": T.StructType([_PAIR, T.StructField("line", T.StringType()), _RUN_ID]),
    "trades": T.StructType([_PAIR, _RUN_SEQ, *TRADE_SCHEMA.fields, *_LEGS, _RUN_ID]),
    "books": T.StructType(
        [_PAIR, _RUN_SEQ, *ORDER_SCHEMA.fields, _ENTERED, T.StructField("closed", T.BooleanType()), _RUN_ID]
    ),
    "conflicts": T.StructType([_PAIR, _RUN_SEQ, *ORDER_SCHEMA.fields, _ENTERED, _RUN_ID]),
    "updates": T.StructType(
        [
            _PAIR,
            _RUN_SEQ,
            *[ORDER_SCHEMA[f] for f in ("order_type", "quantity", "price")],
            T.StructField("orders", T.LongType()),
            T.StructField("change", T.LongType()),
            _RUN_ID,
        ]
    ),
    "log": T.StructType(
        [
            _PAIR,
            _RUN_SEQ,
            T.StructField("book_in", T.LongType()),
            T.StructField("orders_in", T.LongType()),
            T.StructField("trades", T.LongType()),
            T.StructField("book_out", T.LongType()),
            T.StructField("rejects", T.LongType()),
            T.StructField("since", T.IntegerType()),
            T.StructField("changes", T.LongType()),
            T.StructField("folder", T.StringType()),
            _RUN_ID,
        ]
    ),
}


#: In place of the number of runs logged before: log rows of runs that another store holds.
SHARED = -1


def store_dir(spark: SparkSession, name: str) -> str:
    """A folder for the store `name`: under ``spark.pairbook.store.dir`` if set,
    else under the session's checkpoint folder, which a cluster puts on
    shared storage."""
    base = spark.conf.get(STORE_CONF, None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        if not checkpoint:
            raise ValueError(f"set {STORE_CONF} or a checkpoint folder (SparkContext.setCheckpointDir)")
        base = checkpoint.rstrip("/") + "/pairbook"
    return f"{base.rstrip('/')}/{name}"


def _missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


@dataclass(frozen=True)
class RunStore:
    spark: SparkSession
    root: str

    def path(self, table: str, run_id: int | None = None) -> str:
        base = f"{self.root.rstrip('/')}/{table}"
        return base if run_id is None else f"{base}/run_id={run_id}"

    # -- reading ------------------------------------------------------------

    def read(self, table: str, run_ids: Iterable[int] | None = None, missing_ok: bool = False) -> DataFrame:
        """A table, or only the given runs' partitions.

        Reading named partitions lists only their folders, so a run reads
        its inputs without scanning the history of every other run. A table
        that does not exist yet reads as empty. A named partition that does
        not exist is an error unless `missing_ok`: a run with no rows of a
        table (no trades, no rejects) writes no partition, but a missing book
        the log says has rows must never read as an empty book.
        """
        together = self._together(table)
        if together is None:
            return self.own(table, run_ids, missing_ok)
        redone = []
        if self._exists("log"):
            redone.append(self.own("log").select("run_id"))
            if run_ids is not None and not missing_ok:
                self.own(table, {r.run_id for r in redone[0].collect()}.intersection(run_ids))  # fails if one is missing
        own = self.own(table) if self._exists(table) else None
        if own is not None:
            redone.append(own.select("run_id"))
        if redone:
            together = together.join(reduce(DataFrame.union, redone).distinct(), "run_id", "left_anti").select(*SCHEMAS[table].names)
        rows = together if own is None else together.unionByName(own)
        return rows if run_ids is None else rows.where(F.col("run_id").isin(list(run_ids)))

    def _exists(self, table: str) -> bool:
        """Whether runs hold partitions of their own."""
        try:
            self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
            return True
        except AnalysisException as err:
            if _missing(err):
                return False
            raise

    def _together(self, table: str, after: int | None = None) -> DataFrame | None:
        """What replays stored, or only the one that began when `after` runs were logged; None if nothing."""
        root = self.path(f"together/{table}")
        try:
            found = self.spark.read.schema(SCHEMAS[table]).parquet(root if after is None else f"{root}/after={after}")
            return found.select(*SCHEMAS[table].names)
        except AnalysisException as err:
            if _missing(err):
                return None
            raise

    def own(self, table: str, run_ids: Iterable[int] | None = None, missing_ok: bool = False) -> DataFrame:
        """What runs hold in partitions of their own."""
        schema = SCHEMAS[table]
        reader = self.spark.read.schema(schema).option("basePath", self.path(table))
        if run_ids is None:
            try:
                return reader.parquet(self.path(table))
            except AnalysisException as err:
                if _missing(err):
                    return self.spark.createDataFrame([], schema)
                raise
        paths = [self.path(table, r) for r in run_ids]
        if not paths:
            return self.spark.createDataFrame([], schema)
        try:
            return reader.parquet(*paths)
        except AnalysisException as err:
            if missing_ok and _missing(err):
                return self._existing(reader, schema, paths)
            raise

    def _existing(self, reader, schema, paths: list[str]) -> DataFrame:
        found = []
        for p in paths:
            try:
                reader.parquet(p)
                found.append(p)
            except AnalysisException as err:
                if not _missing(err):
                    raise
        return reader.parquet(*found) if found else self.spark.createDataFrame([], schema)

    def replayed(self, table: str, after: int) -> DataFrame:
        """What the replay stored that began when `after` runs were logged."""
        return self._together(table, after)

    def log(self) -> DataFrame:
        return self.read("log")

    def opening(self) -> DataFrame:
        return self.read("opening")

    def at(self, folder: str | None) -> RunStore:
        """The store in `folder`, this one if null."""
        return self if folder is None else RunStore(self.spark, folder)

    def logged(self, table: str) -> DataFrame:
        """The rows of completed runs, also of those that another store holds."""
        log = self.log().select("run_id", "folder")
        shared = log.where(F.col("folder").isNotNull()).select("folder").distinct().collect()  # few: one per correction

        def held_by(folder: str | None) -> DataFrame:
            own = log.where(F.col("folder").eqNullSafe(F.lit(folder))).select("run_id")
            return self.at(folder).read(table).join(own, "run_id", "left_semi")

        return reduce(DataFrame.unionByName, [held_by(folder) for folder in [None, *(r.folder for r in shared)]])

    # -- writing ------------------------------------------------------------

    def write_runs(self, table: str, df: DataFrame, only: int | None = None, after: int | None = None) -> None:
        """Replace the partitions of the runs present in `df`, and only those.

        With `only`, `df` holds rows of that run alone and its partition is
        replaced even by no rows, so a redone run leaves none of its old ones.
        With `after`, `df` holds all runs of a replay that began when so many were logged.
        """
        cols = [f.name for f in SCHEMAS[table].fields]
        if after is not None:
            df.select(*cols).write.mode("overwrite").parquet(self.path(f"together/{table}/after={after}"))
            return
        if only is not None:
            df.select(*cols).drop("run_id").write.mode("overwrite").parquet(self.path(table, only))
            return
        self._write(table, df.select(*cols).hint("rebalance", F.col("run_id")))  # few files for a small run, several for a large one

    def _write(self, table: str, rows: DataFrame) -> None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self.path(table))
        )

    def write_opening(self, book: DataFrame) -> None:
        cols = [f.name for f in SCHEMAS["opening"].fields]
        book.select(*cols).distinct().write.mode("overwrite").parquet(self.path("opening"))

    def write_log(self, rows: DataFrame, after: int | None = None) -> None:
        """Log runs, one row each: a run by itself, or with `after` all runs of a replay."""
        if after is None:
            self._write("log", rows.coalesce(1))
        else:
            rows.select(*SCHEMAS["log"].names).coalesce(1).write.mode("overwrite").parquet(self.path(f"together/log/after={after}"))
