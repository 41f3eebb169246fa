"""Removal of boilerplate lines by the number of sites that carry them.

A line that many different sites print (a licence notice, a cookie banner) is
boilerplate; a line repeated within one site is not. Each line's set of sites
is held as a HyperLogLog sketch, so a line that occurs a billion times still
leaves every task as one small sketch, and sketches merge by aggregation. A
sketch errs by a few per cent, so lines whose estimate lies near the threshold
are counted exactly before anything is removed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairbook.llm.storage import stored

LINE = ["line_a", "line_b"]  # 128-bit hash of a trimmed line
ROW = ["doc_id", "text_key"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_table(docs: DataFrame, site: str) -> DataFrame:
    """One row per line that is not blank: its document, number, site and hash."""
    rows = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.col(site).cast("string").alias("site"),
        F.posexplode(_lines(F.col("text"))).alias("line_no", "line"),
    ).withColumn("line", F.btrim("line", F.lit(" \t\r\x0b\f")))
    return rows.where("line != ''").select(
        *ROW, "site", "line_no", F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit(1), "line").alias("line_b")
    )


def widespread_lines(lines: DataFrame, min_sites: int, lg_k: int = 10) -> DataFrame:
    """Hashes of the lines found on at least `min_sites` different sites.

    `lg_k` sets the sketches' size; estimates within four standard errors of
    the threshold (at least one site) are replaced by exact counts.
    """
    margin = max(1, math.ceil(4 * 1.04 / math.sqrt(1 << lg_k) * min_sites))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", lg_k)).alias("sites")
    spread = lines.groupBy(*LINE).agg(estimate).where(F.col("sites") >= min_sites - margin)
    spread = stored(spread, "line-spread")
    near = spread.where(F.col("sites") <= min_sites + margin).select(*LINE)
    exact = (
        lines.select(*LINE, "site")
        .join(near, LINE, "left_semi")
        .distinct()
        .groupBy(*LINE)
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    clear = spread.where(F.col("sites") > min_sites + margin)
    return clear.select(*LINE).unionByName(exact.select(*LINE))


def remove_boilerplate_lines(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Documents without the lines that at least `min_sites` sites share.

    Returns ``doc_id``, the site column, ``text`` (the other lines, unchanged
    and in order), ``lines`` and ``lines_removed``, one row per input row.
    Lines compare without surrounding white space; blank lines always stay. A
    null text stays null with zero lines, a null site counts as no site, and
    repeated rows come back repeated.
    """
    lines = stored(line_table(docs, site), "lines")
    removed = (
        lines.join(widespread_lines(lines, min_sites), LINE, "left_semi")
        .groupBy(*ROW)
        .agg(F.collect_set("line_no").alias("drop"))
        .select(F.col("doc_id").alias("drop_id"), F.col("text_key").alias("drop_key"), "drop")
    )
    rows = docs.select("doc_id", F.col(site), "text", F.xxhash64("text").alias("text_key"))
    joined = rows.join(
        removed, F.col("doc_id").eqNullSafe(F.col("drop_id")) & (F.col("text_key") == F.col("drop_key")), "left"
    ).withColumn("all_lines", _lines(F.col("text")))
    numbers = F.sequence(F.lit(0), F.size("all_lines") - 1)
    kept = F.transform(F.array_except(numbers, F.col("drop")), lambda i: F.get(F.col("all_lines"), i))
    return joined.select(
        "doc_id",
        F.col(site),
        F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.when(F.col("text").isNotNull(), F.size("all_lines")), F.lit(0)).alias("lines"),
        F.coalesce(F.when(F.col("drop").isNotNull(), F.size("drop")), F.lit(0)).alias("lines_removed"),
    )
