"""Copies of a made-up table are compared by their checksums first."""

from __future__ import annotations

from pyspark.sql import functions as F

from settlekit.operators.checksums import audit_copy, differing_ranges, range_bits, store_ranged
from settlekit.workspace import new_workdir


def test_only_ranges_that_differ_are_read(spark):
    work, bits = new_workdir(spark, "checksums-test"), 8
    source = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("a"),
                                      F.when(F.col("id") % 3 == 0, F.col("id")).alias("b"))
    swapped = F.when(F.col("key") == "k7", F.col("b")), F.when(F.col("key") == "k7", F.col("a"))
    copy = source.where("key <> 'k42'").select("key", F.coalesce(F.when(F.col("key") != "k7", F.col("a")), swapped[0]).alias("a"),
                                               F.coalesce(F.when(F.col("key") != "k7", F.col("b")), swapped[1]).alias("b"))
    extra = spark.createDataFrame([("new", 1, None)], "key string, a long, b long")
    for name, rows in (("source", source), ("same", source.repartition(3)), ("copy", copy.unionByName(extra))):
        store_ranged(rows, "key", f"{work}/{name}", bits)
    assert differing_ranges(spark, f"{work}/source", f"{work}/same", bits) == []
    assert audit_copy(spark, f"{work}/source", f"{work}/same", "key", bits, []).isEmpty()
    assert len(differing_ranges(spark, f"{work}/source", f"{work}/copy", bits)) <= 3
    found = audit_copy(spark, f"{work}/source", f"{work}/copy", "key", bits, ["a"])
    assert {tuple(r) for r in found.collect()} == {
        ("k42", "MISSING", None, None, None), ("k7", "CHANGED", "a,b", 7, None), ("new", "EXTRA", None, None, 1)}


def test_the_number_of_ranges_grows_with_the_table():
    assert [range_bits(n) for n in (0, 10 ** 6, 10 ** 7, 10 ** 9, 10 ** 13)] == [4, 4, 8, 12, 16]
