"""Stable assignment of rows to shards by jump consistent hashing.

A key jumps from shard to shard with growing strides drawn from its hash and
stays where the next jump would leave the range. The last shard before a jump
does not depend on how many shards follow, so adding one shard moves only the
rows that land in it. No ring or table of shards is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairbook.llm.storage import stored

USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to `shards` - 1, of each key; a null key has a shard too."""
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")

    def jump(shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 1) / F.lit(float(1 << 53))
        target = F.least((shard + 1) / draw, F.lit(float(shards)))
        return F.when(target < shards, F.floor(target)).otherwise(shard)

    def jumps(start: Column, count: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(count)), start, lambda shard, _: jump(shard))

    start = F.lit(0).cast("long")
    if shards == 1:
        return start
    usual = jumps(start, min(shards - 1, USUAL_JUMPS))
    if shards - 1 > USUAL_JUMPS:  # about log(shards) jumps are made; the few keys that make more go on
        usual = F.when(jump(usual) == usual, usual).otherwise(jumps(usual, shards - 1))
    return usual


def number_rows(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add `name`: a number for each row of a group, from 0 without gaps.

    Rows are counted per group and input partition, so no task gets a whole
    group. Written once, the partition numbers stay the same for all readers.
    """
    part, order = "_part", "_order"
    rows = rows.withColumn(part, F.spark_partition_id()).withColumn(order, F.monotonically_increasing_id())
    rows = stored(rows, "numbered")
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, part).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = offsets.select(group, part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, part).orderBy(order)) - 1
    numbered = rows.withColumn("_own", own).join(offsets, [group, part])
    columns = [c for c in rows.columns if c not in (part, order)]
    return numbered.select(*columns, (F.col("_before") + F.col("_own")).alias(name))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Place documents in shards by id, with their slots there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (``key``: the id and the number of shards alone
    decide), ``shard``, ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard`` (the shard if there were one more). A null text has no
    bytes; rows with equal ids share a shard but not a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).cast("int").alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).cast("int").alias("grown_shard"),
    )
    return number_rows(rows, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
