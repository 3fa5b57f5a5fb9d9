"""Merging landed files, over made-up landings."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from settlekit.sources import compaction
from settlekit.sources.compaction import LandedFiles
from settlekit.streaming.silver import to_silver
from settlekit.workspace import new_workdir

JAN, FEB = dt.datetime(2024, 1, 30, 2), dt.datetime(2024, 2, 1, 2)


def land(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def files_under(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


@pytest.fixture
def landed(spark):
    work = new_workdir(spark, "compaction-test")
    for i in range(3):
        land(spark, f"{work}/landing/a b{i}", [(1, "x", JAN), (1, "x", JAN), (None, None, JAN)],
             "id int, name string, landed_at timestamp_ntz")
    land(spark, f"{work}/landing/c", [(2, None, None, FEB)], "id int, name string, late double, landed_at timestamp_ntz")
    land(spark, f"{work}/landing/d", [(3, None)], "id int, landed_at timestamp_ntz")
    land(spark, f"{work}/landing/e", [], "id int, landed_at timestamp_ntz")
    return work


def content(table):
    rows = table.read()
    return {f.name: f.dataType for f in rows.schema}, Counter(map(tuple, rows.select(sorted(rows.columns)).collect()))


def test_rows_stay_and_files_merge(spark, landed):
    table = LandedFiles(spark, f"{landed}/landing", f"{landed}/merged")
    before, old_files = content(table), files_under(f"{landed}/landing")
    report = {tuple(r) for r in table.compact().collect()}
    assert report == {(dt.date(2024, 1, 1), 3, 1, 9), (dt.date(2024, 2, 1), 1, 1, 1), (None, 1, 1, 1)}
    assert content(table) == before and sum(before[1].values()) == 11
    assert files_under(f"{landed}/landing") == old_files and len(table.replaced()) == 3

    files = files_under(landed)
    assert {r.files_before for r in table.compact().collect()} == {1}
    assert files_under(landed) == files  # nothing landed, nothing changed

    land(spark, f"{landed}/landing/f", [(4, JAN)], "id int, landed_at timestamp_ntz")
    assert (dt.date(2024, 1, 1), 2, 1, 10) in {tuple(r) for r in table.compact().collect()}
    assert table.read().count() == 12 and len(table.replaced()) == 5


def test_large_months_take_several_files(spark, landed):
    table = LandedFiles(spark, f"{landed}/landing", f"{landed}/merged", file_bytes=1500)
    before = content(table)
    for r in table.compact().collect():
        assert 1 <= r.files_after <= r.files_before
    assert content(table) == before
    files = files_under(landed)
    table.compact()
    assert files_under(landed) == files


def test_streams_take_no_merged_rows(spark, landed):
    def drained():
        return to_silver(spark, f"{landed}/landing", f"{landed}/silver", f"{landed}/checkpoint").count()

    assert drained() == 11
    LandedFiles(spark, f"{landed}/landing", f"{landed}/merged").compact()
    assert drained() == 11


def test_differing_rows_replace_nothing(spark, landed, monkeypatch):
    table = LandedFiles(spark, f"{landed}/landing", f"{landed}/merged")
    before = content(table)
    # Made up: a hash that differs at each reading stands for rows that were written wrongly.
    monkeypatch.setattr(compaction, "row_hash", lambda columns: compaction.F.xxhash64("_metadata.file_path").cast("decimal(38,0)"))
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        table.compact()
    assert content(table) == before and table.replaced() == []
