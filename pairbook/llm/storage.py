"""Intermediate tables, written where the driver and all executors see them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; without one, a folder in its warehouse."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/intermediate").rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once and read back.

    Later readers see one fixed set of rows even when executors are lost, and
    the planner knows the table's real size, so it broadcasts it only below
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
