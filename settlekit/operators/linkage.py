"""Finds records of one person although they are spelt differently.

Only records that share a block are compared: equal on a date, and on a name with
up to one letter left out or on an address without its digits. Each comparison
gives a level of agreement per field. How often true pairs reach a level is learned
from the data by expectation maximisation, without known pairs; how often strangers
do is counted on records that chance brings together. Both give the probability that
a pair is one person.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame, functions as F

from settlekit.operators.proposals import shortened_forms
from settlekit.operators.quality import normalised_text

MISSING = -1
ROUNDS = 200


@dataclass(frozen=True)
class Field:
    """A compared column: its value as compared, and tests of agreement, the strictest first."""

    name: str
    value: Column
    tests: Sequence[Callable[[Column, Column], Column]]

    def level(self, a: Column, b: Column) -> Column:
        """How many tests the weakest agreement leaves out; 0 is none, and ``MISSING`` if a side is NULL."""
        found = F.when(a.isNull() | b.isNull(), MISSING)
        for i, test in enumerate(self.tests):
            found = found.when(test(a, b), len(self.tests) - i)
        return found.otherwise(0)


def within_edits(n: int) -> Callable[[Column, Column], Column]:
    return lambda a, b: F.levenshtein(a, b, n) >= 0


def without_digits(text: Column) -> Column:
    return F.translate(text, "0123456789", "")


def _levels(pairs: DataFrame, fields: Sequence[Field]) -> DataFrame:
    return pairs.select("a.id", F.col("b.id").alias("other"), *[
        f.level(F.col(f"a.{f.name}"), F.col(f"b.{f.name}")).alias(f.name) for f in fields])


def _pairs(blocks: DataFrame) -> DataFrame:
    """Pairs of records that share a block, each once."""
    return (blocks.alias("l").join(blocks.alias("r"), "block").where("l.record.id < r.record.id")
            .select(F.col("l.record").alias("a"), F.col("r.record").alias("b")).dropDuplicates(["a", "b"]))


def _rates(counts: dict[tuple[int, ...], float], fields: Sequence[Field]) -> list[dict[int, float]]:
    """Per field, the share of each level among pairs where it is known; no level is impossible."""
    rates = []
    for i, field in enumerate(fields):
        seen = {level: 0.5 for level in range(len(field.tests) + 1)}
        for levels, n in counts.items():
            if levels[i] != MISSING:
                seen[levels[i]] += n
        rates.append({level: n / sum(seen.values()) for level, n in seen.items()})
    return rates


def match_probabilities(pairs: dict[tuple[int, ...], int], strangers: dict[tuple[int, ...], int],
                        fields: Sequence[Field]) -> dict[tuple[int, ...], float]:
    """The probability of being one person for each combination of levels, from counts of combinations."""
    apart = _rates(strangers, fields)
    same = [{level: 0.9 if level == len(f.tests) else 0.1 / len(f.tests) for level in range(len(f.tests) + 1)} for f in fields]
    share, chance = 0.5, {}

    def likelihood(rates, levels):
        return prod(r[level] for r, level in zip(rates, levels) if level != MISSING)

    for _ in range(ROUNDS):
        chance = {v: share * likelihood(same, v) / (share * likelihood(same, v) + (1 - share) * likelihood(apart, v)) for v in pairs}
        expected = {v: n * chance[v] for v, n in pairs.items()}
        same, last = _rates(expected, fields), share
        share = (sum(expected.values()) + 0.5) / (sum(pairs.values()) + 1)
        if abs(share - last) < 1e-9:
            break
    return chance


def link_users(users: DataFrame, least: float) -> DataFrame:
    """Pairs of user records that are one person with a probability of at least ``least``.

    Compares ``user_name``, ``email`` and ``country`` of records with the same
    ``created_date``, or without one. Of records that are equal in all four, the
    first is linked to each other one, and stands for them in all other pairs. Returns ``user_id`` (the lesser), ``other_user_id``
    and ``match_probability``. The ids and the order of rows play no part in it.
    """
    fields = (Field("user_name", normalised_text(F.col("user_name")), (F.equal_null, within_edits(1), within_edits(3))),
              Field("email", normalised_text(F.col("email")),
                    (F.equal_null, within_edits(1), lambda a, b: without_digits(a) == without_digits(b))),
              Field("country", F.col("country"), (F.equal_null,)))
    names = [f.name for f in fields]
    told = users.select(F.col("user_id").alias("id"), *[f.value.alias(f.name) for f in fields],
                        F.coalesce(F.col("created_date").cast("string"), F.lit("")).alias("date")).checkpoint()
    # Records with the same content are compared as one, however many they are, and linked to the first of them.
    first = told.groupBy(*names, "date").agg(F.min("id").alias("id"))
    records = first.select(F.struct("id", *names).alias("record"), "date")
    same = reduce(Column.__and__, [F.col(f"t.{n}").eqNullSafe(F.col(f"f.{n}")) for n in (*names, "date")])
    copies = told.alias("t").join(first.alias("f"), same).where(
        (F.col("f.id") < F.col("t.id")) & F.coalesce("t.user_name", "t.email").isNotNull()).select(
        F.struct("f.id", *[f"f.{n}" for n in names]).alias("a"), F.struct("t.id", *[f"t.{n}" for n in names]).alias("b"))
    name, email = F.col("record.user_name"), without_digits(F.col("record.email"))
    forms = F.coalesce(shortened_forms(name), F.array().cast("array<bigint>"))
    keys = F.array_union(F.transform(forms, lambda form: F.xxhash64(form, F.lit("name"))),
                         F.array_compact(F.array(F.when(email.isNotNull(), F.xxhash64(email, F.lit("email"))))))
    blocks = records.select("record", F.explode(keys).alias("key"), "date").select("record", F.struct("date", "key").alias("block"))
    pairs = _levels(_pairs(blocks).unionByName(copies), fields).checkpoint()
    # Groups of about two records that have nothing to do with each other.
    groups = max(1, records.count() // 2)
    content = F.xxhash64(*[F.col(f"record.{f.name}") for f in fields], "date")
    strangers = _levels(_pairs(records.select("record", F.pmod(content, F.lit(groups)).alias("block"))), fields)
    counts = [{tuple(r[n] for n in names): r["count"] for r in df.groupBy(*names).count().collect()} for df in (pairs, strangers)]
    chances = [(*levels, p) for levels, p in match_probabilities(*counts, fields).items() if p >= least]
    known = users.sparkSession.createDataFrame(chances, ", ".join([*(f"{n} int" for n in names), "match_probability double"]))
    return pairs.join(known, names).select(F.col("id").alias("user_id"), F.col("other").alias("other_user_id"), "match_probability")
