"""Checks on landed input that a run must handle: repeats, ambiguous ids, late orders.

These jobs read the raw tables and need no matching. Every aggregate here
combines map-side (counts, min, max), so a key repeated across a large
share of rows collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairbook.functions import epoch_millis, is_exact_side
from pairbook.operators.cleaning import tag_book_and_batch
from pairbook.operators.matching import DEFAULT_MAX_QUEUE_ROWS, MAX_QUEUE_ROWS_CONF
from pairbook.schema import ORDER_FIELDS
from pairbook.sources import tables

FX_COLUMNS = ORDER_FIELDS + ["file_id"]


def redelivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming rows delivered more than once, with their number of copies."""
    fx = tables.fx_orders(spark, folder)
    return (
        fx.groupBy(*FX_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*FX_COLUMNS, "copies")
    )


def order_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with two or more different rows in one pair's book plus batch."""
    rows = tag_book_and_batch(tables.book_orders(spark, folder), tables.typed_batches(spark, folder))
    versions = rows.groupBy("pair", *ORDER_FIELDS).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("is_book").alias("_book")
    )
    return (
        versions.groupBy("pair", "order_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_rows").alias("row_count"),
            F.max("_book").alias("in_book"),
        )
        .where(F.col("versions") >= 2)
    )


def _typed_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.order_files(spark, folder, "typed").select(
        "file_id", "pair", epoch_millis("window_start").alias("window_start_ms")
    )


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming orders timed before the hour their file covers."""
    fx = tables.fx_orders(spark, folder)
    files = tables.order_files(spark, folder).select(
        "file_id", "pair", epoch_millis("window_start").alias("window_start_ms")
    )
    late = fx.join(files, "file_id").where(F.col("order_time") < F.col("window_start_ms"))
    return late.dropDuplicates(FX_COLUMNS).select(
        "file_id",
        "pair",
        "order_id",
        "order_time",
        "window_start_ms",
        (F.col("window_start_ms") - F.col("order_time")).alias("late_ms"),
    )


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per typed file: rows, repeats, ambiguous ids, unmatchable, missing prices, late orders."""
    files = _typed_files(spark, folder)
    fx = tables.fx_orders(spark, folder)
    distinct = fx.groupBy(*FX_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    distinct = distinct.join(F.broadcast(files.select("file_id", "window_start_ms")), "file_id")
    defects = {
        "bad_side": ~is_exact_side(),
        "null_quantity": F.col("quantity").isNull(),
        "null_price": F.col("price").isNull(),
        "late": F.col("order_time") < F.col("window_start_ms"),
    }
    # Sums per id go into sums per file, so the rows themselves are shuffled once.
    per_id = distinct.groupBy("file_id", "order_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"), *[F.count_if(c).alias(n) for n, c in defects.items()]
    )
    counts = per_id.groupBy("file_id").agg(
        F.sum("_rows").alias("row_count"),
        (F.sum("_rows") - F.sum("_versions")).alias("repeats"),
        F.count_if(F.col("_versions") >= 2).alias("conflicting_ids"),
        *[F.sum(n).alias(n) for n in defects],
    )
    out = files.join(counts, "file_id", "left")
    metrics = ["row_count", "repeats", "conflicting_ids", "bad_side", "null_quantity", "null_price", "late"]
    return out.fillna(0, metrics).select("file_id", "pair", *[F.col(m).cast("long").alias(m) for m in metrics])


def hot_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and quantity: raw orders (book and batch, repeats included), their
    share of the pair's orders, the rank by size within the pair (1 = largest,
    ties by quantity) and whether the quantity is hot, that is, above the
    per-task bound that sends it to the skew-safe ranking plan."""
    bound = int(spark.conf.get(MAX_QUEUE_ROWS_CONF, str(DEFAULT_MAX_QUEUE_ROWS)))
    rows = tag_book_and_batch(tables.book_orders(spark, folder), tables.typed_batches(spark, folder))
    sizes = rows.where(F.col("quantity").isNotNull()).groupBy("pair", "quantity").agg(
        F.count(F.lit(1)).alias("orders")
    )
    # One row per pair: safe to broadcast.
    totals = sizes.groupBy("pair").agg(F.sum("orders").alias("_pair_orders"))
    # One row per quantity of a pair.
    by_size = Window.partitionBy("pair").orderBy(F.col("orders").desc(), F.col("quantity").asc())
    ranked = sizes.withColumn("rank_in_pair", F.row_number().over(by_size))
    return ranked.join(F.broadcast(totals), "pair").select(
        "pair",
        "quantity",
        "orders",
        (F.col("orders") / F.col("_pair_orders")).alias("share_of_pair"),
        "rank_in_pair",
        (F.col("orders") > F.lit(bound)).alias("hot"),
    )
