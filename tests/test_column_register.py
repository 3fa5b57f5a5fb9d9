"""The register of landed columns, over made-up landings whose old files are taken away."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from settlekit.streaming.columns import ColumnRegister
from settlekit.streaming.silver import to_silver
from settlekit.workspace import new_workdir

DAYS = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def land(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(path)


def test_columns_outlive_their_files(spark):
    work = new_workdir(spark, "register-test")
    landing, register = f"{work}/landing", ColumnRegister(spark, f"{work}/columns")

    def drain():
        return to_silver(spark, landing, f"{work}/silver", f"{work}/checkpoint", register=register)

    land(spark, f"{landing}/a", [(1, "x", DAYS[0]), (2, None, DAYS[1])], "id int, old string, landed_at timestamp_ntz")
    assert drain().count() == 2
    os.renames(landing, f"{work}/archive")
    land(spark, f"{landing}/b", [(3, 1.5, DAYS[2])], "id int, new double, landed_at timestamp_ntz")
    land(spark, f"{landing}/c", [(3, DAYS[4]), (4, DAYS[3])], "id int, landed_at timestamp_ntz")
    silver = drain()
    assert sorted(map(tuple, silver.select("id", "old", "new").collect()), key=str) == [
        (1, "x", None), (2, None, None), (3, None, 1.5), (3, None, None), (4, None, None)]
    assert {tuple(r) for r in register.lives(silver, ["id", "old", "new", "never"]).collect()} == {
        ("id", DAYS[0], DAYS[4], 5), ("old", DAYS[0], DAYS[1], 1), ("new", DAYS[2], DAYS[2], 1), ("never", None, None, 0)}
    known = register.rows().count()
    assert drain().count() == 5 and register.rows().count() == known  # nothing new landed

    land(spark, f"{landing}/d", [(5, 7, DAYS[4])], "id int, old int, landed_at timestamp_ntz")
    with pytest.raises(ValueError, match="column old"):
        drain()
    assert spark.read.parquet(f"{work}/silver").count() == 5 and register.rows().count() == known
