"""Two-phase matching of a batch of orders against an order book.

Within one book (a currency pair) and one quantity:

Phase 1, book against batch. Book BUYs queue oldest first and meet incoming
SELLs queued by lowest price; book SELLs queue oldest first and meet
incoming BUYs queued by highest price. Equal incoming prices go newest
first (``price_ties="latest"``) or oldest first (``"earliest"``). The n-th
of one queue pairs with the n-th of the other while both last.

Phase 2, the rest of the batch against itself. Leftover incoming BUYs and
SELLs each queue oldest first, ignoring price, and pair by position.

Book orders never pair with each other, price never prevents a match and
orders never fill partially. A null time is oldest, a null price is the
best SELL and the worst BUY, and every queue ends with id length, then id.

Pairing two queues by position pairs exactly the first min(len, len) of
each, so no join is needed to decide who trades: each order gets its queue
position and the shorter queue's length, and trades where position <=
length. Trades are then assembled by grouping the two orders of each
(book, quantity, phase, queue, position) slot.

Two plans rank the queues and give the same positions. ``"window"`` hash
partitions the orders once by (book, quantity); every window of both phases and
the final grouping reuse that partitioning, so the whole match is one shuffle,
but each (book, quantity) is sorted by one task. ``"range"`` cuts each queue by
price and by hour (see :func:`rank_in_queues`), so a hot quantity spreads over
many tasks, at the cost of more passes. Every (book, quantity) matches
independently, so ``"auto"`` splits the orders: the few hot quantities (see
:func:`hot_quantities`) take the range plan and all others the window plan.
Orders that can never match take no part in either.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairbook.functions import (
    book_side,
    id_order,
    is_buy,
    later_of,
    match_time,
    matchable,
    price_from_earlier,
    trade_roles,
)
from pairbook.operators.cleaning import (
    clean_orders,
    distinct_orders,
    only_conflicts,
    tag_book_and_batch,
    unambiguous_orders,
)
from pairbook.operators.ranking import rank_in_queues, rank_in_windows
from pairbook.schema import ORDER_FIELDS, TRADE_FIELDS

PRICE_TIES = ("latest", "earliest")
STRATEGIES = ("auto", "window", "range")
MAX_QUEUE_ROWS_CONF = "spark.pairbook.matching.maxQueueRowsPerTask"
DEFAULT_MAX_QUEUE_ROWS = 2_000_000
MAX_HOT_CONF = "spark.pairbook.matching.maxHotQuantities"
DEFAULT_MAX_HOT = 10_000
TASK_ROWS_CONF = "spark.pairbook.matching.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000
HOUR_MS = 3_600_000

_P1 = "_p1"  # paired in phase 1
_Q2 = "_q2"  # queued for phase 2
_ALONE = "_alone"  # set where an order can match no other; spreads such orders over all tasks


def phase1_order(price_ties: str = "latest") -> list:
    """Sort keys of the phase 1 queues; book and batch rows never share a group."""
    if price_ties not in PRICE_TIES:
        raise ValueError(f"price_ties must be one of {PRICE_TIES}, got {price_ties!r}")
    book = F.col("is_book")
    batch = ~F.col("is_book")
    buy = is_buy()
    incoming_time = F.when(batch, F.col("order_time"))
    return [
        F.when(book, F.col("order_time")).asc_nulls_first(),
        F.when(batch & buy, F.col("price")).desc_nulls_last(),
        F.when(batch & ~buy, F.col("price")).asc_nulls_first(),
        incoming_time.desc_nulls_last() if price_ties == "latest" else incoming_time.asc_nulls_first(),
        *id_order(),
    ]


def time_order() -> list:
    """Oldest first, a null time oldest of all, then id length and id."""
    return [F.col("order_time").asc_nulls_first(), *id_order()]


def max_queue_rows(spark: SparkSession) -> int:
    """The most rows of one quantity that one task may sort."""
    return int(spark.conf.get(MAX_QUEUE_ROWS_CONF, str(DEFAULT_MAX_QUEUE_ROWS)))


def queue_sizes(tagged: DataFrame, keys: Sequence[str] = ("pair",), bound: int | None = None) -> tuple[int, list | None]:
    """The number of raw rows, and the (book keys, quantity) groups of them that one task should not sort.

    A group is hot above `bound`, by default ``spark.pairbook.matching.maxQueueRowsPerTask``, rows
    (repeats included, so an upper bound on any of its queues). Their number
    is at most rows / bound; if it exceeds
    ``spark.pairbook.matching.maxHotQuantities`` the list is None and every
    group is ranked the skew-safe way. Counting combines map-side.
    """
    conf = tagged.sparkSession.conf
    bound = bound or max_queue_rows(tagged.sparkSession)
    cap = int(conf.get(MAX_HOT_CONF, str(DEFAULT_MAX_HOT)))
    sizes = tagged.groupBy(*keys, "quantity").agg(F.count(F.lit(1)).alias("n"))
    hot = F.when(F.col("quantity").isNotNull() & (F.col("n") > bound), F.struct(*keys, "quantity"))
    found = sizes.agg(F.sum("n").alias("rows"), F.slice(F.collect_list(hot), 1, cap + 1).alias("hot")).first()
    return found.rows or 0, None if len(found.hot) > cap else found.hot


def hot_quantities(tagged: DataFrame, keys: Sequence[str] = ("pair",), bound: int | None = None) -> list | None:
    """The groups that :func:`queue_sizes` finds hot."""
    return queue_sizes(tagged, keys, bound)[1]


def match_tasks(spark: SparkSession, rows: int) -> int | None:
    """How many tasks match `rows` orders, if Spark's usual number would give each too many."""
    tasks = -(-rows // int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS))))
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def hour_cut(backwards: Column) -> Column:
    """The order's hour, counted down where `backwards`; no time comes first, or last where backwards."""
    hour = F.floor(F.col("order_time") / HOUR_MS)
    missing = F.when(F.col("order_time").isNotNull(), 0).when(backwards, 1).otherwise(-1)
    return F.struct(missing, F.coalesce(F.when(backwards, F.bitwise_not(hour)).otherwise(hour), F.lit(0)))


def phase1_cut(price_ties: str = "latest") -> Column:
    """Rises along :func:`phase1_order`: book orders by hour, incoming ones by price, then hour."""
    batch, price = ~F.col("is_book"), F.col("price")
    missing = F.when(F.col("is_book") | price.isNotNull(), 0).when(is_buy(), 1).otherwise(-1)
    level = F.when(batch, F.when(is_buy(), F.bitwise_not(price)).otherwise(price))
    backwards = batch if price_ties == "latest" else F.lit(False)
    return F.struct(missing, F.coalesce(level, F.lit(0)), hour_cut(backwards))


def classify_orders(
    orders: DataFrame,
    keys: Sequence[str] = ("pair",),
    price_ties: str = "latest",
    strategy: str = "range",
    tasks: int | None = None,
    phases: int = 2,
) -> DataFrame:
    """Mark every cleaned order with its queue positions and the phase it trades in.

    `orders` holds the book key columns, the six order fields and
    ``is_book``. Adds ``book_side`` (the book side of the order's phase 1
    queue), ``rno1`` (phase 1 position), ``rno2`` (phase 2 position, only for
    incoming orders that phase 1 left) and ``phase`` (1, 2, or null for an
    order that stays open). Orders that cannot match, or that have a null book
    key, keep null positions. The window plan deals the orders out to `tasks` tasks,
    by default as many as Spark sees fit. With ``phases=1``, phase 2 is left out.
    """
    keys = list(keys)
    x = orders.withColumn("book_side", book_side())
    can_match = matchable()
    for k in keys:
        can_match = can_match & F.col(k).isNotNull()
    group = [*keys, "quantity"]
    if strategy == "window":
        # All orders pass through one shuffle: every later window and grouping is keyed by a superset of these.
        group.append(_ALONE)
        rows = x.withColumn(_ALONE, F.when(~can_match, F.xxhash64("order_id"))).repartition(*([tasks] if tasks else []), *group)
    else:
        rows = x.where(can_match)

    def rank(df: DataFrame, group: list, queue_key: str, order: list, cut: Column, **out: str) -> DataFrame:
        if strategy == "window":
            return rank_in_windows(df, group, queue_key, order, **out)
        return rank_in_queues(df, group, queue_key, order, cut, **out)

    r1 = rank(
        rows,
        [*group, "book_side"],
        "is_book",
        phase1_order(price_ties),
        phase1_cut(price_ties),
        rank_col="rno1",
        limit_col="_lim1",
    )
    r1 = r1.withColumn(_P1, can_match & (F.col("rno1") <= F.col("_lim1"))).withColumn(_Q2, ~F.col("is_book") & ~F.col(_P1))
    nothing = F.lit(None).cast("int")
    r2 = r1.withColumns({"rno2": nothing, "_lim2": nothing}) if phases == 1 else rank(
        r1.drop("_lim1"),
        [*group, _Q2],
        "order_type",
        time_order(),
        hour_cut(F.lit(False)),
        rank_col="rno2",
        limit_col="_lim2",
    )
    phase = F.when(F.col(_P1), 1).when(can_match & F.col(_Q2) & (F.col("rno2") <= F.col("_lim2")), 2)
    places = [F.when(can_match, F.col("rno1")).alias("rno1"), F.when(can_match & F.col(_Q2), F.col("rno2")).alias("rno2")]
    ranked = r2.select(*rows.columns, *places, phase.alias("phase"))
    if strategy == "window":
        return ranked
    return ranked.unionByName(x.where(~can_match).withColumns({c: nothing for c in ("rno1", "rno2", "phase")}))


_LEG_FIELDS = ["order_id", "user_name", "order_time", "order_type", "price", "is_book"]


def couples(classified: DataFrame, keys: Sequence[str] = ("pair",), carry: Sequence[str] = ()) -> DataFrame:
    """One row per matched couple with both orders' fields.

    The "a" order is the book order in phase 1 and the BUY in phase 2; "b" is
    the other. Each (keys, quantity, phase, queue, slot) group holds exactly
    the two orders of one couple, so the grouping key is fine grained and a
    hot quantity spreads over many reducers.
    """
    keys = list(keys)
    fields = _LEG_FIELDS + list(carry)
    m = classified.where(F.col("phase").isNotNull())
    slot = F.when(F.col("phase") == 1, F.col("rno1")).otherwise(F.col("rno2"))
    queue = F.when(F.col("phase") == 1, F.col("book_side"))
    role_a = F.when(F.col("phase") == 1, F.col("is_book")).otherwise(is_buy())
    leg = F.struct(*[F.col(c) for c in fields])
    alone = [_ALONE] if _ALONE in m.columns else []  # part of what the rows are partitioned by
    g = m.groupBy(*keys, "quantity", *alone, "phase", queue.alias("queue"), slot.alias("slot")).agg(
        F.max(F.when(role_a, leg)).alias("a"), F.max(F.when(~role_a, leg)).alias("b")
    )
    return describe_couples(g, keys, carry)


def describe_couples(g: DataFrame, keys: Sequence[str] = ("pair",), carry: Sequence[str] = ()) -> DataFrame:
    """The trade and both orders' fields of couples given as structs ``a`` and ``b``."""
    fields = _LEG_FIELDS + list(carry)
    match_id, first_id = trade_roles("a.order_id", "a.order_time", "b.order_id", "b.order_time")
    price = F.when(F.col("phase") == 1, F.col("a.price")).otherwise(
        price_from_earlier("a.order_time", "a.price", "b.order_time", "b.price")
    )
    a_buys = is_buy("a.order_type")
    buy = {c: F.when(a_buys, F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")) for c in fields}
    sell = {c: F.when(a_buys, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")) for c in fields}
    return g.select(
        *keys,
        "phase",
        "queue",
        "slot",
        match_id.alias("match_order_id"),
        first_id.alias("first_order_id"),
        match_time("a.order_time", "b.order_time").alias("order_time_matched"),
        F.col("quantity").alias("quantity_matched"),
        price.alias("order_price"),
        F.col("a.order_id").alias("a_order_id"),
        F.col("b.order_id").alias("b_order_id"),
        F.col("a.order_time").alias("a_time"),
        F.col("b.order_time").alias("b_time"),
        F.col("a.price").alias("a_price"),
        F.col("b.price").alias("b_price"),
        buy["order_id"].alias("buy_order_id"),
        sell["order_id"].alias("sell_order_id"),
        buy["user_name"].alias("buy_user_name"),
        sell["user_name"].alias("sell_user_name"),
        buy["order_time"].alias("buy_time"),
        sell["order_time"].alias("sell_time"),
        buy["price"].alias("buy_price"),
        sell["price"].alias("sell_price"),
        buy["is_book"].alias("buy_from_book"),
        sell["is_book"].alias("sell_from_book"),
        *[buy[c].alias(f"buy_{c}") for c in carry],
        *[sell[c].alias(f"sell_{c}") for c in carry],
    )


def trades_of(couple_rows: DataFrame, keys: Sequence[str] = ("pair",)) -> DataFrame:
    return couple_rows.select(*keys, *TRADE_FIELDS)


def open_orders(classified: DataFrame, keys: Sequence[str] = ("pair",)) -> DataFrame:
    """The next book: every order that did not trade, unchanged."""
    return classified.where(F.col("phase").isNull()).select(*keys, *ORDER_FIELDS)


@dataclass
class Matching:
    """Lazily built DataFrames of one matching job over many books.

    `book` and `batch` hold the book key columns and the six order fields;
    `batch` may carry more columns (such as ``file_id``), named in `carry`.
    With ``strategy="auto"``, building them first counts the orders per quantity,
    unless `max_rows` says that book and batch together are too few for a hot one.
    With ``phases=1``, the batch is matched against the book only.
    With `mark_ambiguous`, ``classified`` also has a row for each id left out, which
    is ``ambiguous`` and not part of the next book.
    """

    book: DataFrame
    batch: DataFrame
    keys: tuple = ("pair",)
    price_ties: str = "latest"
    carry: tuple = ()
    strategy: str = "auto"
    max_rows: int | None = None
    mark_ambiguous: bool = False
    phases: int = 2

    def __post_init__(self):
        if self.price_ties not in PRICE_TIES:
            raise ValueError(f"price_ties must be one of {PRICE_TIES}, got {self.price_ties!r}")
        if self.strategy not in STRATEGIES:
            raise ValueError(f"strategy must be one of {STRATEGIES}, got {self.strategy!r}")

    @cached_property
    def tagged(self) -> DataFrame:
        return tag_book_and_batch(self.book, self.batch, self.keys, self.carry)

    @cached_property
    def _sizes(self) -> tuple[int, list | None]:
        return queue_sizes(self.tagged, self.keys)

    @cached_property
    def hot(self) -> list | None:
        """Hot (keys, quantity) groups; None means rank everything the skew-safe way."""
        if self.strategy == "window":
            return []
        if self.strategy == "range":
            return None
        if self.max_rows is not None and self.max_rows <= max_queue_rows(self.book.sparkSession):
            return []
        return self._sizes[1]

    @cached_property
    def chosen_strategy(self) -> str:
        if self.hot is None:
            return "range"
        return "mixed" if self.hot else "window"

    @cached_property
    def distinct(self) -> DataFrame:
        return distinct_orders(self.tagged, self.keys)

    @cached_property
    def cleaned(self) -> DataFrame:
        return unambiguous_orders(self.tagged, self.keys, self.mark_ambiguous)

    @cached_property
    def dropped(self) -> DataFrame:
        return only_conflicts(self.distinct, self.keys)

    @cached_property
    def parts(self) -> list:
        """Classified orders per plan: the window part and/or the range part."""
        cleaned = self.cleaned
        strategy = self.chosen_strategy
        rows = self.max_rows if self.max_rows is not None else self._sizes[0] if self.strategy == "auto" else 0
        tasks = match_tasks(self.book.sparkSession, rows)
        if strategy != "mixed":
            return [classify_orders(cleaned, self.keys, self.price_ties, strategy, tasks, self.phases)]
        group = [*self.keys, "quantity"]
        schema = T.StructType([cleaned.schema[c] for c in group])
        # At most maxHotQuantities rows, so broadcasting it is bounded.
        hot = cleaned.sparkSession.createDataFrame([tuple(r) for r in self.hot], schema)
        flagged = cleaned.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), group, "left")
        cold_rows = flagged.where(F.col("_hot").isNull()).select(*cleaned.columns)
        hot_rows = flagged.where(F.col("_hot")).select(*cleaned.columns)
        return [
            classify_orders(cold_rows, self.keys, self.price_ties, "window", tasks, self.phases),
            classify_orders(hot_rows, self.keys, self.price_ties, "range", phases=self.phases),
        ]

    def persist(self) -> Matching:
        """Cache the classified orders, for jobs that read several results."""
        for part in self.parts:
            part.persist()
        return self

    def unpersist(self) -> None:
        for part in self.parts:
            part.unpersist()

    @cached_property
    def classified(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [part.drop(_ALONE) for part in self.parts])

    @cached_property
    def couples(self) -> DataFrame:
        # Per part, so the window part keeps its partitioning for the grouping.
        return reduce(DataFrame.unionByName, [couples(p, self.keys, self.carry) for p in self.parts])

    @cached_property
    def trades(self) -> DataFrame:
        return trades_of(self.couples, self.keys)

    @cached_property
    def next_book(self) -> DataFrame:
        rows = self.classified.where(~F.col("ambiguous")) if self.mark_ambiguous else self.classified
        return open_orders(rows, self.keys)


def match_orders(
    book: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = ("pair",),
    price_ties: str = "latest",
    strategy: str = "auto",
) -> tuple[DataFrame, DataFrame]:
    """(trades, next book) of matching `batch` against `book`, per book key."""
    m = Matching(book, batch, tuple(keys), price_ties, strategy=strategy)
    return m.trades, m.next_book


__all__ = [
    "Matching",
    "classify_orders",
    "clean_orders",
    "couples",
    "later_of",
    "match_orders",
    "open_orders",
    "phase1_order",
    "time_order",
    "trades_of",
]
