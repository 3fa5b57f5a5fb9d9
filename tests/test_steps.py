"""Mark and landing steps over the feed tables."""

from __future__ import annotations

from settlekit.plans import steps
from settlekit.sources.tables import table_path


def test_marks_read_back_as_stored(spark, sf001, duck001):
    got = {r.table_name: r.cdc_timestamp for r in steps.stored_marks(spark, sf001).collect()}
    want = dict(duck001.execute("SELECT table_name, cdc_timestamp FROM load_specs").fetchall())
    assert got == want


def test_cursor_maxima_and_advanced_marks_agree(spark, sf001, duck001):
    maxima = {r.table_name: r.cdc_timestamp for r in steps.cursor_maxima(spark, sf001).collect()}
    stored = {r.table_name: r.cdc_timestamp for r in steps.advanced_marks(spark, sf001).collect()}
    assert maxima == stored
    want = dict(duck001.execute(steps.CURSOR_MAXIMA_SQL).fetchall())
    # Text forms differ in trailing zeros only; compare the values they denote.
    for k, v in want.items():
        assert stored[k].rstrip("0").rstrip(".") == v.rstrip("0").rstrip(".")


def test_second_load_finds_nothing(spark, sf001):
    for r in steps.repeated_load(spark, sf001).collect():
        assert r.second_rows == 0 and r.second_landed is False
    assert table_path(sf001, "txn_feed").endswith("txn_feed.parquet")


def test_multi_table_load_report(spark, sf001, duck001):
    from settlekit.plans.ingest import multi_table_incremental_load

    got = {r.table_name: r for r in multi_table_incremental_load(spark, sf001).collect()}
    specs = duck001.execute(
        "SELECT table_name, cursor_column, cdc_timestamp FROM load_specs").fetchall()
    for table, cursor, mark in specs:
        cast = "DATE" if cursor == "created_date" else "TIMESTAMP"
        bound = f"{cursor} > CAST('{mark}' AS {cast})" if mark else f"{cursor} IS NOT NULL"
        n, top = duck001.execute(f"SELECT count(*), max({cursor}) FROM {table} "
                                 f"WHERE {bound}").fetchone()
        r = got[table]
        assert r.rows_loaded == n and r.old_mark == mark
        if n == 0:
            assert r.new_mark == mark
        else:
            back = duck001.execute(f"SELECT CAST('{r.new_mark}' AS {cast})").fetchone()[0]
            assert back == top


def test_staging_view_stamps_every_row(spark, sf001, duck001):
    rows = steps.stamped_users(spark, sf001).collect()
    assert len(rows) == duck001.execute("SELECT count(*) FROM user_feed").fetchone()[0]
    assert all(r.processed_timestamp is not None and r.user_key for r in rows)
