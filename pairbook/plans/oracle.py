"""DuckDB SQL stating what the whole-batch matching jobs return.

The SQL follows the matching rules the direct way: number each queue with
``row_number``, join the n-th of one queue to the n-th of the other, and
remove closed orders by id before phase 2. The Spark jobs instead derive
who trades from queue positions and lengths and assemble couples by
grouping, with no joins, so agreement between the two is a real check. Tables are views named as in the landed folder.
Null ordering is spelled out: DuckDB and Spark differ in their defaults.
"""

from __future__ import annotations

_ID = "length(order_id) ASC NULLS FIRST, order_id ASC NULLS FIRST"
_AGE = f"order_time ASC NULLS FIRST, {_ID}"


def _couples(incoming_time: str, book: str) -> str:
    """CTEs ending in `couples(pair, phase, queue, quantity, a_*, b_*)` and `clean`."""
    return f"""
WITH batch AS (
  SELECT f.pair, o.order_id, o.user_name, o.order_time, o.order_type, o.quantity, o.price,
         false AS is_book
  FROM fx_orders o JOIN order_files f ON o.file_id = f.file_id
  WHERE f.kind = 'typed'
), book AS (
  SELECT pair, order_id, user_name, order_time, order_type, quantity, price, true AS is_book
  FROM book_orders WHERE {book}
), tagged AS (
  SELECT pair, order_id, user_name, order_time, order_type, quantity, price, bool_or(is_book) AS is_book
  FROM (SELECT * FROM book UNION ALL SELECT * FROM batch)
  GROUP BY ALL
), conflicts AS (
  SELECT pair, order_id
  FROM (SELECT DISTINCT pair, order_id, user_name, order_time, order_type, quantity, price FROM tagged)
  GROUP BY pair, order_id HAVING count(*) > 1
), clean AS MATERIALIZED (
  SELECT t.* FROM tagged t
  WHERE NOT EXISTS (SELECT 1 FROM conflicts c WHERE c.pair = t.pair AND c.order_id = t.order_id)
), book_q AS (
  SELECT *, row_number() OVER (PARTITION BY pair, order_type, quantity ORDER BY {_AGE}) AS rno
  FROM clean WHERE is_book AND order_type IN ('BUY', 'SELL') AND quantity IS NOT NULL
), buy_q AS (
  SELECT *, row_number() OVER (PARTITION BY pair, quantity
           ORDER BY price DESC NULLS LAST, {incoming_time}, {_ID}) AS rno
  FROM clean WHERE NOT is_book AND order_type = 'BUY' AND quantity IS NOT NULL
), sell_q AS (
  SELECT *, row_number() OVER (PARTITION BY pair, quantity
           ORDER BY price ASC NULLS FIRST, {incoming_time}, {_ID}) AS rno
  FROM clean WHERE NOT is_book AND order_type = 'SELL' AND quantity IS NOT NULL
), phase1 AS (
  SELECT k.pair, 1 AS phase, k.order_type AS queue, k.quantity,
         k.order_id AS a_id, k.order_time AS a_time, k.price AS a_price,
         i.order_id AS b_id, i.order_time AS b_time, i.price AS b_price
  FROM book_q k JOIN sell_q i ON k.pair = i.pair AND k.quantity = i.quantity AND k.rno = i.rno
  WHERE k.order_type = 'BUY'
  UNION ALL
  SELECT k.pair, 1, k.order_type, k.quantity, k.order_id, k.order_time, k.price,
         i.order_id, i.order_time, i.price
  FROM book_q k JOIN buy_q i ON k.pair = i.pair AND k.quantity = i.quantity AND k.rno = i.rno
  WHERE k.order_type = 'SELL'
), closed1 AS (
  SELECT pair, a_id AS order_id FROM phase1 UNION ALL SELECT pair, b_id FROM phase1
), leftover AS (
  SELECT c.* FROM clean c
  WHERE NOT c.is_book AND c.order_type IN ('BUY', 'SELL') AND c.quantity IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM closed1 x WHERE x.pair = c.pair AND x.order_id = c.order_id)
), left_q AS (
  SELECT *, row_number() OVER (PARTITION BY pair, order_type, quantity ORDER BY {_AGE}) AS rno
  FROM leftover
), phase2 AS (
  SELECT u.pair, 2 AS phase, NULL AS queue, u.quantity,
         u.order_id AS a_id, u.order_time AS a_time, u.price AS a_price,
         s.order_id AS b_id, s.order_time AS b_time, s.price AS b_price
  FROM left_q u JOIN left_q s
    ON u.pair = s.pair AND u.quantity = s.quantity AND u.rno = s.rno
  WHERE u.order_type = 'BUY' AND s.order_type = 'SELL'
), couples AS (
  SELECT * FROM phase1 UNION ALL SELECT * FROM phase2
), trades AS MATERIALIZED (
  SELECT pair, phase, queue, a_id, b_id,
         CASE WHEN a_time > b_time THEN a_id ELSE b_id END AS match_order_id,
         CASE WHEN a_time > b_time THEN b_id ELSE a_id END AS first_order_id,
         CASE WHEN a_time IS NULL THEN b_time WHEN b_time IS NULL THEN a_time
              ELSE greatest(a_time, b_time) END AS order_time_matched,
         quantity AS quantity_matched,
         CASE WHEN phase = 1 THEN a_price WHEN a_time > b_time THEN b_price ELSE a_price END
           AS order_price
  FROM couples
)"""


_TRADE_COLS = "pair, match_order_id, first_order_id, order_time_matched, quantity_matched, order_price"
_LATEST = "order_time DESC NULLS LAST"
_EARLIEST = "order_time ASC NULLS FIRST"

# Every trade of both phases, per pair.
MATCH_ORDERS = _couples(_LATEST, "true") + f"\nSELECT {_TRADE_COLS} FROM trades"

# The same with equal incoming prices queued oldest first.
MATCH_ORDERS_EARLIEST_TIES = _couples(_EARLIEST, "true") + f"\nSELECT {_TRADE_COLS} FROM trades"

# Phase 1 trades only.
MATCH_AGAINST_BOOK = _couples(_LATEST, "true") + f"\nSELECT {_TRADE_COLS} FROM trades WHERE phase = 1"

# The batch matched against itself with no book.
MATCH_WITHIN_BATCH = _couples(_LATEST, "false") + f"\nSELECT {_TRADE_COLS} FROM trades"

# Cleaned orders that no trade closes.
NEXT_BOOK = (
    _couples(_LATEST, "true")
    + """
, closed AS (SELECT pair, a_id AS order_id FROM trades UNION ALL SELECT pair, b_id FROM trades)
SELECT c.pair, c.order_id, c.user_name, c.order_time, c.order_type, c.quantity, c.price
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM closed x WHERE x.pair = c.pair AND x.order_id = c.order_id)"""
)

# Per pair and traded quantity: count, volume and price range.
TRADE_VOLUME_BY_PAIR = (
    _couples(_LATEST, "true")
    + """
SELECT pair, quantity_matched, count(*) AS trades, sum(quantity_matched::BIGINT) AS total_quantity,
       min(order_price) AS min_price, max(order_price) AS max_price
FROM trades GROUP BY pair, quantity_matched"""
)

# The two ids each trade closes.
CLOSED_ORDER_IDS = (
    _couples(_LATEST, "true")
    + """
SELECT pair, match_order_id AS order_id FROM trades
UNION ALL SELECT pair, first_order_id FROM trades"""
)

_LEGS = """
, with_a AS MATERIALIZED (
  SELECT t.*, a.order_type AS a_side, a.user_name AS a_user, a.price AS a_price, a.order_time AS a_time,
         a.is_book AS a_book
  FROM trades t JOIN clean a ON a.pair = t.pair AND a.order_id = t.a_id
), with_b AS MATERIALIZED (
  SELECT w.*, b.user_name AS b_user, b.price AS b_price, b.order_time AS b_time, b.is_book AS b_book
  FROM with_a w JOIN clean b ON b.pair = w.pair AND b.order_id = w.b_id
), legs AS (
  SELECT pair, phase, quantity_matched, order_price, order_time_matched,
         CASE WHEN a_side = 'BUY' THEN a_id ELSE b_id END AS buy_order_id,
         CASE WHEN a_side = 'BUY' THEN b_id ELSE a_id END AS sell_order_id,
         CASE WHEN a_side = 'BUY' THEN a_user ELSE b_user END AS buy_user_name,
         CASE WHEN a_side = 'BUY' THEN b_user ELSE a_user END AS sell_user_name,
         CASE WHEN a_side = 'BUY' THEN a_price ELSE b_price END AS buy_price,
         CASE WHEN a_side = 'BUY' THEN b_price ELSE a_price END AS sell_price,
         CASE WHEN a_side = 'BUY' THEN a_time ELSE b_time END AS buy_time,
         CASE WHEN a_side = 'BUY' THEN b_time ELSE a_time END AS sell_time,
         CASE WHEN a_side = 'BUY' THEN a_book ELSE b_book END AS buy_from_book,
         CASE WHEN a_side = 'BUY' THEN b_book ELSE a_book END AS sell_from_book
  FROM with_b
)"""

# Trades with both orders' side, account, price and origin.
TRADE_LEGS = (
    _couples(_LATEST, "true")
    + _LEGS
    + """
SELECT pair, phase, buy_order_id, sell_order_id, buy_user_name, sell_user_name, buy_price, sell_price,
       buy_from_book, sell_from_book, quantity_matched, order_price
FROM legs"""
)

# Trades with one account on both sides.
SELF_TRADES = (
    _couples(_LATEST, "true")
    + _LEGS
    + """
SELECT pair, buy_order_id, sell_order_id, buy_user_name AS user_name, quantity_matched, order_price
FROM legs WHERE buy_user_name = sell_user_name"""
)

# Trades whose BUY bid below the SELL's ask.
NON_CROSSING_TRADES = (
    _couples(_LATEST, "true")
    + _LEGS
    + """
SELECT pair, phase, buy_order_id, sell_order_id, buy_price, sell_price, order_price,
       sell_price - buy_price AS gap
FROM legs WHERE buy_price < sell_price"""
)

# Each trade's time next to both orders' times.
MATCH_TIME = (
    _couples(_LATEST, "true")
    + _LEGS
    + """
SELECT pair, buy_order_id, sell_order_id, buy_time, sell_time, order_time_matched FROM legs"""
)

_CLOSED = """
, closed AS (SELECT pair, a_id AS order_id FROM trades UNION ALL SELECT pair, b_id FROM trades)
, marked AS (
  SELECT c.*, EXISTS (SELECT 1 FROM closed x WHERE x.pair = c.pair AND x.order_id = c.order_id) AS traded
  FROM clean c
)"""

# Next book per pair, side and quantity.
BOOK_DEPTH = (
    _couples(_LATEST, "true")
    + _CLOSED
    + """
SELECT pair, order_type, quantity, count(*) AS orders,
       CASE WHEN order_type = 'BUY' THEN max(price) ELSE min(price) END AS best_price,
       min(order_time) AS oldest_time
FROM marked
WHERE NOT traded AND order_type IN ('BUY', 'SELL') AND quantity IS NOT NULL
GROUP BY pair, order_type, quantity"""
)

# Per account: cleaned orders, traded and still open.
USER_ACTIVITY = (
    _couples(_LATEST, "true")
    + _CLOSED
    + """
SELECT user_name, count(*) AS orders, count(*) FILTER (WHERE traded) AS traded,
       count(*) FILTER (WHERE NOT traded) AS open_orders
FROM marked GROUP BY user_name"""
)

# Share of matchable incoming orders that traded, per pair and quantity.
FILL_RATE_BY_QUANTITY = (
    _couples(_LATEST, "true")
    + _CLOSED
    + """
SELECT pair, quantity, count(*) AS orders, count(*) FILTER (WHERE traded) AS matched,
       (count(*) FILTER (WHERE traded))::DOUBLE / count(*) AS fill_rate
FROM marked
WHERE NOT is_book AND order_type IN ('BUY', 'SELL') AND quantity IS NOT NULL
GROUP BY pair, quantity"""
)

# Orders that can never trade.
UNMATCHABLE_ORDERS = (
    _couples(_LATEST, "true")
    + """
SELECT pair, CASE WHEN is_book THEN 'book' ELSE 'batch' END AS source, order_id, order_type, quantity,
       CASE WHEN order_type IS NULL OR order_type NOT IN ('BUY', 'SELL') THEN 'side' ELSE 'quantity' END AS reason
FROM clean
WHERE order_type IS NULL OR order_type NOT IN ('BUY', 'SELL') OR quantity IS NULL"""
)

# Incoming rows delivered more than once.
REDELIVERED_ORDERS = """
SELECT order_id, user_name, order_time, order_type, quantity, price, file_id, count(*) AS copies
FROM fx_orders GROUP BY ALL HAVING count(*) > 1"""

# Distinct incoming rows timed before their file's hour.
LATE_ORDERS = """
SELECT o.file_id, f.pair, o.order_id, o.order_time, epoch_ms(f.window_start) AS window_start_ms,
       epoch_ms(f.window_start) - o.order_time AS late_ms
FROM (SELECT DISTINCT * FROM fx_orders) o JOIN order_files f ON o.file_id = f.file_id
WHERE o.order_time < epoch_ms(f.window_start)"""

# Ids with two or more different rows in one pair's book plus batch.
ORDER_ID_CONFLICTS = """
WITH rows AS (
  SELECT pair, order_id, user_name, order_time, order_type, quantity, price, true AS is_book FROM book_orders
  UNION ALL
  SELECT f.pair, o.order_id, o.user_name, o.order_time, o.order_type, o.quantity, o.price, false
  FROM fx_orders o JOIN order_files f ON o.file_id = f.file_id WHERE f.kind = 'typed'
), versions AS (
  SELECT pair, order_id, user_name, order_time, order_type, quantity, price,
         count(*) AS n, bool_or(is_book) AS in_book
  FROM rows GROUP BY ALL
)
SELECT pair, order_id, count(*) AS versions, sum(n)::BIGINT AS row_count, bool_or(in_book) AS in_book
FROM versions GROUP BY pair, order_id HAVING count(*) >= 2"""

# Per typed file, the defects a run must handle.
BATCH_QUALITY_REPORT = """
WITH files AS (
  SELECT file_id, pair, epoch_ms(window_start) AS ws FROM order_files WHERE kind = 'typed'
), d AS (
  SELECT order_id, user_name, order_time, order_type, quantity, price, file_id, count(*) AS copies
  FROM fx_orders GROUP BY ALL
), per_file AS (
  SELECT d.file_id, sum(copies)::BIGINT AS row_count, (sum(copies) - count(*))::BIGINT AS repeats,
         count(*) FILTER (WHERE order_type IS NULL OR order_type NOT IN ('BUY', 'SELL')) AS bad_side,
         count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
         count(*) FILTER (WHERE price IS NULL) AS null_price,
         count(*) FILTER (WHERE order_time < f.ws) AS late
  FROM d JOIN files f ON d.file_id = f.file_id GROUP BY d.file_id
), conflicts AS (
  SELECT file_id, count(*) AS conflicting_ids
  FROM (SELECT file_id, order_id FROM d GROUP BY file_id, order_id HAVING count(*) >= 2)
  GROUP BY file_id
)
SELECT f.file_id, f.pair, coalesce(p.row_count, 0) AS row_count, coalesce(p.repeats, 0) AS repeats,
       coalesce(c.conflicting_ids, 0) AS conflicting_ids, coalesce(p.bad_side, 0) AS bad_side,
       coalesce(p.null_quantity, 0) AS null_quantity, coalesce(p.null_price, 0) AS null_price,
       coalesce(p.late, 0) AS late
FROM files f LEFT JOIN per_file p ON f.file_id = p.file_id LEFT JOIN conflicts c ON f.file_id = c.file_id"""

# Each pair's typed files numbered by arrival, with their row counts.
RUN_SCHEDULE = """
SELECT f.file_id, f.pair, timezone('UTC', f.window_start) AS window_start,
       timezone('UTC', f.arrived_at) AS arrived_at,
       row_number() OVER (PARTITION BY f.pair ORDER BY f.arrived_at, f.file_id) AS run_seq,
       count(o.file_id) AS orders
FROM order_files f LEFT JOIN fx_orders o ON o.file_id = f.file_id
WHERE f.kind = 'typed'
GROUP BY f.file_id, f.pair, f.window_start, f.arrived_at"""

# Incoming rows whose side is exactly BUY.
SIDE_FILTER = """
SELECT order_id, user_name, order_time, order_type, quantity, price, file_id
FROM fx_orders WHERE order_type = 'BUY'"""

# Per pair and quantity: raw orders, share of the pair, size rank; hot above 2,000,000 rows.
HOT_QUANTITIES = """
WITH rows AS (
  SELECT pair, quantity FROM book_orders
  UNION ALL
  SELECT f.pair, o.quantity FROM fx_orders o JOIN order_files f ON o.file_id = f.file_id WHERE f.kind = 'typed'
), sizes AS (
  SELECT pair, quantity, count(*) AS orders FROM rows WHERE quantity IS NOT NULL GROUP BY pair, quantity
)
SELECT pair, quantity, orders, orders / sum(orders) OVER (PARTITION BY pair) AS share_of_pair,
       row_number() OVER (PARTITION BY pair ORDER BY orders DESC, quantity ASC) AS rank_in_pair,
       orders > 2000000 AS hot
FROM sizes"""

# Per pair and traded quantity: how long the earlier order waited for its counterparty.
MATCH_WAIT_BY_QUANTITY = (
    _couples(_LATEST, "true")
    + _LEGS
    + """
SELECT pair, quantity_matched, count(*) AS trades,
       avg(order_time_matched - least(buy_time, sell_time)) AS mean_wait_ms,
       max(order_time_matched - least(buy_time, sell_time)) AS max_wait_ms
FROM legs WHERE buy_time IS NOT NULL AND sell_time IS NOT NULL
GROUP BY pair, quantity_matched"""
)
