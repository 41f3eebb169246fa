"""Input cleaning every matching run applies before it ranks anything.

* Exact repeated rows (a redelivered file, a retried write) count once.
  A row found both in the book and in the batch is one order, the resting
  book order.
* An order id that occurs in two different rows of one book plus batch is
  ambiguous: the matcher closes orders by id, so every row of such an id is
  left out.

One aggregation per id does both: all rows of an id are equal exactly if the
smallest and the largest are. It combines map-side first, so even a row repeated
a billion times leaves each task as one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairbook.schema import ORDER_FIELDS


def tag_book_and_batch(
    book: DataFrame, batch: DataFrame, keys: Sequence[str] = ("pair",), carry: Sequence[str] = ()
) -> DataFrame:
    """Stack book and batch rows with an ``is_book`` flag.

    `carry` names extra batch columns (such as ``file_id``) kept on the rows;
    book rows get nulls there unless the book has them too.
    """
    keys = list(keys)
    cols = keys + ORDER_FIELDS
    own = [F.col(c) if c in book.columns else F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in carry]
    b = book.select(*cols, *own)
    return b.withColumn("is_book", F.lit(True)).unionByName(
        batch.select(*cols, *carry).withColumn("is_book", F.lit(False))
    )


def distinct_orders(tagged: DataFrame, keys: Sequence[str] = ("pair",)) -> DataFrame:
    """Exact repeats once per book key; nulls compare equal; the book copy wins."""
    cols = list(keys) + ORDER_FIELDS
    extra = [c for c in tagged.columns if c not in cols]
    return tagged.groupBy(*cols).agg(*[F.max(c).alias(c) for c in extra]).select(*tagged.columns)


def conflicting_ids(distinct: DataFrame, keys: Sequence[str] = ("pair",)) -> DataFrame:
    """(keys, order_id) with two or more distinct rows, and whether any is a book row."""
    keys = list(keys)
    return (
        distinct.groupBy(*keys, "order_id")
        .agg(F.count(F.lit(1)).alias("_versions"), F.max("is_book").alias("_in_book"))
        .where(F.col("_versions") > 1)
        .select(*keys, "order_id", "_in_book")
    )


def unambiguous_orders(tagged: DataFrame, keys: Sequence[str] = ("pair",), mark: bool = False) -> DataFrame:
    """Exact repeats once, the book copy first; ids with different rows left out.

    With `mark`, such an id stays as one row that is ``ambiguous`` and has no
    quantity, so it can't match but a caller sees that the id is gone.
    """
    group = [*keys, "order_id"]
    fields = [c for c in ORDER_FIELDS if c != "order_id"]
    extra = [c for c in tagged.columns if c not in group and c not in fields]
    row = F.struct(*fields)
    ids = tagged.groupBy(*group).agg(F.min(row).alias("_low"), F.max(row).alias("_high"), *[F.max(c).alias(c) for c in extra])
    same = F.col("_low") == F.col("_high")
    if mark:
        marked = ids.select("*", "_low.*", (~same).alias("ambiguous")).withColumn("quantity", F.when(same, F.col("quantity")))
        return marked.select(*tagged.columns, "ambiguous")
    return ids.where(same).select("*", "_low.*").select(*tagged.columns)


def only_conflicts(distinct: DataFrame, keys: Sequence[str] = ("pair",)) -> DataFrame:
    """Distinct rows left out because their id is ambiguous."""
    conflicts = conflicting_ids(distinct, keys).select(*[F.col(k).alias("_c_" + k) for k in [*keys, "order_id"]])
    same = [F.col(k).eqNullSafe(F.col("_c_" + k)) for k in [*keys, "order_id"]]
    return distinct.join(conflicts, same, "left_semi")


def clean_orders(
    book: DataFrame, batch: DataFrame, keys: Sequence[str] = ("pair",), carry: Sequence[str] = ()
) -> DataFrame:
    """Book and batch rows ready to match: repeats once, ambiguous ids out."""
    return unambiguous_orders(tag_book_and_batch(book, batch, keys, carry), keys)
