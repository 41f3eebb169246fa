"""The physical plan of the matcher: one shuffle for the queues, no Python."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from pairbook.operators.matching import Matching
from pairbook.plans import batch, validation


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_plan_ranks_on_one_exchange(spark, data_dir):
    m = batch.matching(spark, os.path.join(data_dir, "sf0.001"))
    assert m.chosen_strategy == "window"
    plan = _plan(m.trades)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan
    partitionings = re.findall(r"Arguments: (hashpartitioning|rangepartitioning)\(([^)]*)\)", plan)
    by_quantity = [p for p in partitionings if re.fullmatch(r"pair#\d+, quantity#\d+, _alone#\d+L, \d+", p[1])]
    assert len(by_quantity) == 1
    # Nothing above the (pair, quantity) exchange shuffles again: windows and
    # the grouping of couples all reuse it.
    body = plan.split("\n\n")[0]
    top = body[: body.index("Exchange")]
    assert top.count("Window") >= 2
    assert "Aggregate" in top


def test_pushdown_reaches_the_scans(spark, data_dir):
    plan = _plan(batch.match_orders(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,typed)" in plan
    assert "ReadSchema: struct<file_id:bigint,pair:string,kind:string>" in plan


@pytest.mark.parametrize("job", [batch.match_orders, batch.next_book])
def test_each_table_is_scanned_once(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    scans = re.findall(r"Location: InMemoryFileIndex \[.*/(\w+)\.parquet\]", plan)
    assert sorted(scans) == ["book_orders", "fx_orders", "order_files"]
    assert plan.split("\n\n")[0].count("Join") == 1  # orders with their files


def test_audit_counts_the_trades(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    trades = {r.pair: r["count"] for r in batch.match_orders(spark, folder).groupBy("pair").count().collect()}
    for row in batch.conservation_audit(spark, folder).collect():
        assert row.balanced and row.trades == trades.get(row.pair, 0)


@pytest.mark.parametrize("max_rows", [None, 200])
def test_more_orders_are_matched_by_more_tasks(spark, max_rows):
    def orders(side, first):
        n = F.col("id")
        return spark.range(first, first + 100).select(
            F.lit("EURUSD").alias("pair"), n.cast("string").alias("order_id"), F.lit("u").alias("user_name"), n.alias("order_time"),
            F.lit(side).alias("order_type"), (n % 100).cast("int").alias("quantity"), n.alias("price"),
        )

    spark.conf.set("spark.pairbook.matching.rowsPerTask", "10")
    try:
        m = Matching(orders("BUY", 0), orders("SELL", 100), max_rows=max_rows)
        assert m.parts[0].rdd.getNumPartitions() == 20
        assert m.trades.count() == 100
    finally:
        spark.conf.unset("spark.pairbook.matching.rowsPerTask")


@pytest.mark.parametrize("job", [batch.rank_by_time, batch.open_batch_orders])
def test_orders_of_both_phases_come_from_one_match(spark, tmp_path, job):
    orders = "1 BUY 5,2 SELL 5,3 SELL 5,4 SELL 7"
    rows = [(i, "u", int(i), side, int(q), 10) for i, side, q in (o.split() for o in orders.split(","))]
    fields = "order_id string, user_name string, order_time long, order_type string, quantity int, price long"
    folder = str(tmp_path)
    spark.createDataFrame([("EURUSD", *rows[0])], f"pair string, {fields}").write.parquet(f"{folder}/book_orders.parquet")
    spark.createDataFrame([(*r, 1) for r in rows[1:]], f"{fields}, file_id long").write.parquet(f"{folder}/fx_orders.parquet")
    spark.createDataFrame([(1, "EURUSD", "typed")], "file_id long, pair string, kind string").write.parquet(f"{folder}/order_files.parquet")
    found = job(spark, folder)
    assert _plan(found).split("\n\n")[0].count("Scan parquet") == 3
    if job is batch.rank_by_time:
        assert sorted((r.queue, r.order_id, r.rno) for r in found.collect()) == [("batch", "2", 1), ("batch", "4", 1), ("book", "1", 1)]
    else:
        assert sorted((r.after_phase, r.order_id) for r in found.collect()) == [(1, "2"), (1, "4"), (2, "2"), (2, "4")]


def test_quality_report_reads_each_order_once(spark, data_dir):
    plan = _plan(validation.batch_quality_report(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"Location:.*fx_orders", plan)) == 1


def test_audit_looks_at_each_id_once(spark, data_dir):
    plan = _plan(batch.conservation_audit(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"Arguments: hashpartitioning\(pair#\d+, order_id#\d+, \d+\)", plan)) == 1


def test_open_book_orders_need_the_first_phase_only(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    still_open = batch.open_book_orders(spark, folder)
    assert "rno2" not in _plan(still_open)
    both = batch.matching(spark, folder).classified.where("is_book AND phase IS NULL").select(*still_open.columns)
    assert sorted(map(str, still_open.collect())) == sorted(map(str, both.collect()))
