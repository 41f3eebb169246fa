"""Queue positions that stay parallel when one group holds most rows.

``row_number()`` over a whole queue sorts it in a single task, so one hot
quantity (real orders cluster on round lots) would put a large share of all
rows through one sort. Instead each queue is cut into ranges that follow from
a row's own values. A row's position is its position within its range plus the
number of rows in the queue's earlier ranges. Those counts are the same however
often and wherever Spark reads the rows, so nothing is sampled or cached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "_rk_range"
_ROWS = "_rk_rows"
_BEFORE = "_rk_before"
_SIZE = "_rk_size"


def rank_in_queues(
    df: DataFrame,
    keys: Sequence[str],
    queue_key: str,
    order: Sequence[Column],
    cut: Column,
    rank_col: str,
    limit_col: str,
) -> DataFrame:
    """Number rows 1..n within each queue, in `order`.

    A queue is a group of `keys` and `queue_key`; groups that differ only in
    `queue_key` are two queues paired by position. `limit_col` gets the length
    of the shorter one, or 0 when only one is present: a row is paired when
    its rank is at most that. `order` must make the rows of a queue distinct,
    and `cut` must never fall along it. Rows with a null key are left out.
    """
    queue = [*keys, queue_key]
    rows = df.withColumn(_RANGE, cut)
    ranges = rows.groupBy(*queue, _RANGE).agg(F.count(F.lit(1)).alias(_ROWS))
    whole, both = Window.partitionBy(*queue), Window.partitionBy(*keys)
    earlier = whole.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    paired = F.min(queue_key).over(both) != F.max(queue_key).over(both)
    ranges = (
        ranges.withColumn(_BEFORE, F.coalesce(F.sum(_ROWS).over(earlier), F.lit(0)))
        .withColumn(_SIZE, F.sum(_ROWS).over(whole))
        .withColumn(limit_col, F.when(paired, F.min(_SIZE).over(both)).otherwise(F.lit(0)))
        .drop(_ROWS, _SIZE)
    )
    # The join and the window share one shuffle of the rows.
    within = F.row_number().over(Window.partitionBy(*queue, _RANGE).orderBy(*order))
    ranked = rows.join(ranges, [*queue, _RANGE]).withColumn(rank_col, (within + F.col(_BEFORE)).cast("int"))
    return ranked.select(*df.columns, rank_col, limit_col)


def rank_in_windows(
    df: DataFrame, keys: Sequence[str], queue_key: str, order: Sequence[Column], rank_col: str, limit_col: str
) -> DataFrame:
    """:func:`rank_in_queues` with plain windows: one task sorts each queue.

    Only for queues of a known bounded size. Rows already hash partitioned on
    some of `keys` are ranked without a shuffle.
    """
    queue, both = Window.partitionBy(*keys, queue_key), Window.partitionBy(*keys)
    paired = F.min(queue_key).over(both) != F.max(queue_key).over(both)
    return (
        df.withColumn(rank_col, F.row_number().over(queue.orderBy(*order)))
        .withColumn(_SIZE, F.count(F.lit(1)).over(queue))
        .withColumn(limit_col, F.when(paired, F.min(_SIZE).over(both)).otherwise(F.lit(0)))
        .drop(_SIZE)
    )


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cut: Column, **totals: str) -> DataFrame:
    """Add sums over each row and all rows before it in its group of `keys`: ``column="name of its sum"``.

    Groups are cut into ranges as in :func:`rank_in_queues`, with the same demands on
    `order` and `cut`.
    """
    rows = df.withColumn(_RANGE, cut)
    earlier = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranges = rows.groupBy(*keys, _RANGE).agg(*[F.sum(c).alias(f"{_BEFORE}_{c}") for c in totals])
    before = {c: F.coalesce(F.sum(f"{_BEFORE}_{c}").over(earlier), F.lit(0)).alias(f"{_BEFORE}_{c}") for c in totals}
    joined = rows.join(ranges.select(*keys, _RANGE, *before.values()), [*keys, _RANGE])
    sums = [(F.sum(c).over(within) + F.col(f"{_BEFORE}_{c}")).alias(name) for c, name in totals.items()]
    return joined.select(*df.columns, *sums)
