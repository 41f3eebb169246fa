"""A bounded number of labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINE = 1 << 40


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[DataFrame, dict[int, int]]:
    """`doc_id`, `text` and `label` of about `most` ids with each label, and how many have it in `labels`.

    Ids are chosen by a hash, from the narrow table of labels. They are few enough
    to be sent to all tasks, so that no text moves that is not chosen.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias(label)).where(F.col(label).isin(0, 1)).distinct()
    sizes = {0: 0, 1: 0} | {row[label]: row["count"] for row in known.groupBy(label).count().collect()}
    share = F.when(F.col(label) == 1, most / max(sizes[1], 1)).otherwise(most / max(sizes[0], 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(FINE)) < FINE * share)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), sizes
