"""Readers for the landed order tables.

A folder holds one Parquet table per name: ``order_files`` (one row per
landed batch file), ``fx_orders`` (typed incoming orders, with the file they
came in), ``book_orders`` (the opening book, with its pair) and
``order_lines`` (raw lines of landed CSV files). Only the columns a job
selects are read, and filters on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairbook.schema import ORDER_FIELDS

TABLES = ("order_files", "fx_orders", "book_orders", "order_lines", "events")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_files(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    files = table(spark, folder, "order_files")
    return files if kind is None else files.where(F.col("kind") == kind)


def fx_orders(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "fx_orders")


def book_orders(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "book_orders").select("pair", *ORDER_FIELDS)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "order_lines")


def typed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed incoming orders with the pair of the file each arrived in.

    The file table is one row per landed file, far smaller than the orders;
    adaptive execution broadcasts it when its measured size allows.
    """
    files = order_files(spark, folder, "typed").select("file_id", "pair")
    return fx_orders(spark, folder).join(files, "file_id").select("pair", *ORDER_FIELDS, "file_id")


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair with an opening book or a landed file."""
    return (
        book_orders(spark, folder)
        .select("pair")
        .unionByName(order_files(spark, folder).select("pair"))
        .distinct()
    )
