"""Jobs that read raw landed input and write or read stored books."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairbook.plans.batch import matching
from pairbook.plans.store import store_dir
from pairbook.schema import ORDER_FIELDS, ORDER_SCHEMA
from pairbook.sources import tables
from pairbook.sources.csv_sink import read_csv_lines, write_books_csv
from pairbook.sources.order_lines import rejects, scan_orders


def orders_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of landed CSV files that parse cleanly, as typed orders."""
    return scan_orders(tables.order_lines(spark, folder), keep=["file_id", "line_no"])


def order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty lines the fixed-schema reader does not accept, quarantined whole."""
    return rejects(tables.order_lines(spark, folder), keep=["file_id", "line_no"])


def read_book(spark: SparkSession, path: str, pair: str) -> DataFrame:
    """One pair's stored book (Parquet with a ``pair`` column); a missing store is empty."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], ORDER_SCHEMA)
        raise
    return stored.where(F.col("pair") == pair).select(*ORDER_FIELDS)


def book_scan_or_empty(spark: SparkSession, folder: str, pair: str = "EURUSD") -> DataFrame:
    """The opening book of `pair` as stored, repeats kept (EURUSD unless given)."""
    return read_book(spark, f"{folder.rstrip('/')}/book_orders.parquet", pair)


def book_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each pair's CSV book folder with its next book; return the written lines.

    The folder is fixed per input folder, so running the job again replaces
    the books rather than adding to them.
    """
    digest = hashlib.sha1(folder.encode()).hexdigest()[:12]
    root = store_dir(spark, f"book_csv/{digest}")
    m = matching(spark, folder).persist()
    try:
        write_books_csv(spark, m.next_book, tables.pairs(spark, folder), root)
    finally:
        m.unpersist()
    return read_csv_lines(spark, root, ["pair"])
