"""Sketch bounds against exact answers, and graph / assignment jobs against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

from settlekit.plans import estimates, resolution
from settlekit.plans.gold import GOLD_TABLES_SQL
from settlekit.plans.reconciliation import ANALYSIS_TABLES_SQL
from settlekit.sources.tables import table_path


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_daily_distinct_users_within_five_percent(spark, sf001, duck001):
    exact = dict(duck001.execute(f"""WITH {GOLD_TABLES_SQL}
        SELECT CAST(txn_time AS DATE), count(DISTINCT user_id) FROM fact_transactions
        WHERE status = 'SUCCESS' AND txn_time IS NOT NULL GROUP BY 1""").fetchall())
    got = estimates.approx_daily_distinct_users(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_distinct_users - exact[r.transaction_date]) <= 0.05 * exact[
            r.transaction_date]


def test_amount_quartiles_rank_bound(spark, sf001, duck001):
    rows = duck001.execute(f"""WITH {GOLD_TABLES_SQL}
        SELECT merchant_id, amount FROM fact_transactions
        WHERE status = 'SUCCESS' AND amount IS NOT NULL AND merchant_id IS NOT NULL""").fetchall()
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    got = estimates.approx_amount_quantiles_by_merchant(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        assert r.txn_count == len(groups[r.merchant_id])
        for q, est in ((0.25, r.p25_amount), (0.5, r.p50_amount), (0.75, r.p75_amount)):
            assert _rank_ok(groups[r.merchant_id], est, q)


def test_delay_percentiles_rank_bound(spark, sf001, duck001):
    rows = duck001.execute(f"""WITH {ANALYSIS_TABLES_SQL}
        SELECT reconciliation_status,
               (epoch_us(settled_time) - epoch_us(txn_time)) / 3600000000.0
        FROM analysis WHERE settled_time IS NOT NULL AND txn_time IS NOT NULL""").fetchall()
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    for r in estimates.approx_delay_percentiles(spark, sf001).collect():
        vals = groups[r.reconciliation_status]
        assert r.pairs == len(vals)
        for q, est in ((0.5, r.p50_lag_hours), (0.9, r.p90_lag_hours), (0.99, r.p99_lag_hours)):
            assert any(abs(est - v) < 1e-9 for v in vals)
            near = min(vals, key=lambda v: abs(v - est))
            assert _rank_ok(vals, near, q)


def test_heavy_merchants_bounds(spark, sf001, duck001):
    rows = duck001.execute(f"""WITH {GOLD_TABLES_SQL}
        SELECT merchant_id, count(*) FROM fact_transactions WHERE status = 'SUCCESS'
        GROUP BY 1""").fetchall()
    n = sum(c for _, c in rows)
    share = {k: c / n for k, c in rows if k is not None}
    got = {r.merchant_id: r.est_share for r in estimates.approx_heavy_merchants(
        spark, sf001).collect()}
    for k, s in share.items():
        if s >= 0.01:
            assert k in got
        if s < 0.009:
            assert k not in got
    for k, est in got.items():
        assert abs(est - share[k]) <= 0.001


def _clusters_brute(folder):
    con = duckdb.connect()
    users = [u for (u,) in con.execute(
        f"SELECT DISTINCT user_id FROM '{table_path(folder, 'user_feed')}'").fetchall()]
    edges = con.execute(f"""SELECT DISTINCT user_id, lower(trim(email, ' \t\r\n'))
        FROM '{table_path(folder, 'user_feed')}' WHERE email IS NOT NULL
          AND lower(trim(email, ' \t\r\n')) <> ''""").fetchall()
    parent = {u: u for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for u, e in edges:
        if e in first:
            a, b = find(u), find(first[e])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[e] = u
    members = defaultdict(list)
    for u in users:
        members[find(u)].append(u)
    return {u: (min(ms), len(ms)) for ms in members.values() for u in ms}


def test_identity_clusters_equal_union_find(spark, odd):
    # Every email a user ever had appears in its history, so the feed's emails
    # are the history's emails.
    want = _clusters_brute(odd)
    got = {r.user_id: (r.cluster_id, r.cluster_size)
           for r in resolution.user_identity_clusters(spark, odd).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_rematch_equals_sequential_greedy(spark, sf001, duck001):
    cands = duck001.execute(f"""WITH {ANALYSIS_TABLES_SQL},
      o AS (SELECT * FROM fact_settlements s WHERE status = 'SETTLED' AND amount IS NOT NULL
            AND settled_time IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM txn_feed t WHERE t.transaction_id = s.transaction_id)),
      ot AS (SELECT DISTINCT txn_id, Transaction_Amount AS amount, txn_time
             FROM current_analysis WHERE reconciliation_status = 'NO_MATCH_FOUND'
             AND Transaction_Amount IS NOT NULL AND txn_time IS NOT NULL)
      SELECT o.settlement_id, o.transaction_id, ot.txn_id, o.amount,
             epoch_us(o.settled_time) - epoch_us(ot.txn_time) AS gap
      FROM o JOIN ot ON o.amount = ot.amount
      WHERE epoch_us(o.settled_time) - epoch_us(ot.txn_time) BETWEEN 0 AND 72 * 3600000000
      ORDER BY gap, o.settlement_id, o.transaction_id, ot.txn_id""").fetchall()
    used_o, used_t, want = set(), set(), set()
    for sid, otid, tid, amount, gap in cands:
        if (sid, otid) in used_o or tid in used_t:
            continue
        used_o.add((sid, otid))
        used_t.add(tid)
        want.add((sid, otid, tid, amount))
    got = {(r.settlement_id, r.orphan_transaction_id, r.txn_id, r.amount)
           for r in resolution.orphan_settlement_rematch(spark, sf001).collect()}
    assert got == want and want


def test_split_assignment_parts_sum_to_amount(spark, sf001):
    rows = resolution.split_settlement_assignment(spark, sf001).collect()
    assert rows
    by_txn = defaultdict(list)
    for r in rows:
        by_txn[r.transaction_id].append(r)
    for parts in by_txn.values():
        total = sum(p.part_amount for p in parts)
        assert len(parts) >= 2 and parts[0].parts == len(parts)
        assert abs(total - parts[0].amount) <= 0.05 and total == parts[0].parts_total
