"""Jobs against the DuckDB SQL that states their results, on small and odd tables."""

import os
from collections import Counter

import duckdb
import pytest

from pairbook.plans import batch, chained, oracle, validation

JOBS = {
    "MATCH_ORDERS": batch.match_orders,
    "MATCH_ORDERS_EARLIEST_TIES": batch.match_orders_earliest_ties,
    "MATCH_AGAINST_BOOK": batch.match_against_book,
    "MATCH_WITHIN_BATCH": batch.match_within_batch,
    "NEXT_BOOK": batch.next_book,
    "TRADE_VOLUME_BY_PAIR": batch.trade_volume_by_pair,
    "CLOSED_ORDER_IDS": batch.closed_order_ids,
    "TRADE_LEGS": batch.trade_legs,
    "SELF_TRADES": batch.self_trades,
    "NON_CROSSING_TRADES": batch.non_crossing_trades,
    "MATCH_TIME": batch.match_time,
    "BOOK_DEPTH": batch.book_depth,
    "USER_ACTIVITY": batch.user_activity,
    "FILL_RATE_BY_QUANTITY": batch.fill_rate_by_quantity,
    "UNMATCHABLE_ORDERS": batch.unmatchable_orders,
    "REDELIVERED_ORDERS": validation.redelivered_orders,
    "LATE_ORDERS": validation.late_orders,
    "ORDER_ID_CONFLICTS": validation.order_id_conflicts,
    "BATCH_QUALITY_REPORT": validation.batch_quality_report,
    "RUN_SCHEDULE": chained.run_schedule,
    "SIDE_FILTER": batch.side_filter,
    "HOT_QUANTITIES": validation.hot_quantities,
    "MATCH_WAIT_BY_QUANTITY": batch.match_wait_by_quantity,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET memory_limit='4GB'; SET max_temp_directory_size='1GB'")
    for name in ["order_files", "fx_orders", "book_orders", "order_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return folder, con


@pytest.mark.parametrize("sql_name", sorted(JOBS))
def test_job_matches_sql(spark, tables, sql_name):
    folder, con = tables
    want = Counter(tuple(r) for r in con.execute(getattr(oracle, sql_name)).fetchall())
    got = Counter(tuple(r) for r in JOBS[sql_name](spark, folder).collect())
    assert got == want
