"""A direct, list-based statement of the matching rules, for tests only.

It sorts plain Python lists with the queue orders and pairs the n-th with
the n-th, then removes closed orders by id, the way the rules are written.
Orders are tuples (order_id, user_name, order_time, order_type, quantity,
price); the result is (trades, next book) for one book.
"""

from __future__ import annotations

from collections import defaultdict


def _asc_nulls_first(v):
    return (0, 0) if v is None else (1, v)


def _desc_nulls_last(v):
    return (1, 0) if v is None else (0, -v)


def _id_key(oid):
    return (len(oid), oid)


def _time_key(o):
    return (_asc_nulls_first(o[2]), _id_key(o[0]))


def _incoming_key(o, ties):
    price = _desc_nulls_last(o[5]) if o[3] == "BUY" else _asc_nulls_first(o[5])
    t = _desc_nulls_last(o[2]) if ties == "latest" else _asc_nulls_first(o[2])
    return (price, t, _id_key(o[0]))


def _later(a, b):
    return a is not None and b is not None and a > b


def _greatest(a, b):
    vals = [v for v in (a, b) if v is not None]
    return max(vals) if vals else None


def _dedupe(rows):
    seen, out = set(), []
    for r in rows:
        if r not in seen:
            seen.add(r)
            out.append(r)
    return out


def clean(book, batch):
    """Repeats once (a row in both book and batch stays in the book); ids with
    two different rows are left out."""
    book = _dedupe(book)
    batch = [r for r in _dedupe(batch) if r not in set(book)]
    versions = defaultdict(set)
    for r in book + batch:
        versions[r[0]].add(r)
    ok = {i for i, v in versions.items() if len(v) == 1}
    return [r for r in book if r[0] in ok], [r for r in batch if r[0] in ok]


def match(book, batch, ties="latest"):
    book, batch = clean(book, batch)
    trades, closed = [], set()

    def queue(rows, side, key):
        by_q = defaultdict(list)
        for r in rows:
            if r[3] == side and r[4] is not None:
                by_q[r[4]].append(r)
        return {q: sorted(v, key=key) for q, v in by_q.items()}

    def inc(o):
        return _incoming_key(o, ties)

    for book_side, in_side in (("BUY", "SELL"), ("SELL", "BUY")):
        bq = queue(book, book_side, _time_key)
        iq = queue(batch, in_side, inc)
        for q in bq:
            for a, b in zip(bq[q], iq.get(q, [])):
                later = _later(a[2], b[2])
                trades.append(
                    (a[0] if later else b[0], b[0] if later else a[0], _greatest(a[2], b[2]), q, a[5])
                )
                closed.update({a[0], b[0]})
    left = [r for r in batch if r[0] not in closed]
    buys, sells = queue(left, "BUY", _time_key), queue(left, "SELL", _time_key)
    for q in buys:
        for u, s in zip(buys[q], sells.get(q, [])):
            later = _later(u[2], s[2])
            trades.append(
                (u[0] if later else s[0], s[0] if later else u[0], _greatest(u[2], s[2]), q, s[5] if later else u[5])
            )
            closed.update({u[0], s[0]})
    nxt = [r for r in book + batch if r[0] not in closed]
    return trades, nxt
