"""Finds what a row without a partner most likely belongs to.

- :func:`nearly_equal_ids`: ids that one slip of the keyboard turns into another.
- :func:`nearest_amounts`: rows of nearly the same amount shortly before.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from settlekit.functions.temporal import MICROS_PER_HOUR, ntz


def shortened_forms(text: Column) -> Column:
    """The text, and the text with each of its characters left out, as hashes."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)),
                          lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.transform(F.concat(F.array(text), F.when(F.length(text) > 0, shorter)
                                                 .otherwise(F.array().cast("array<string>"))),
                                         lambda form: F.xxhash64(form)))


def nearly_equal_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Pairs of a distinct ``text`` and a distinct ``id`` at most one character apart.

    Two such strings become equal when at most one character is left out of each,
    so both are looked up by all their shortened forms. Ids that share no form with
    a text are never compared with it. NULLs pair with nothing. Both sides are many
    times larger than the ids they come from, so neither is sent whole to every task.
    """
    t, i = (df.where(F.col(c).isNotNull()).select(c).distinct().withColumn("form", F.explode(shortened_forms(F.col(c))))
            for df, c in ((texts, "text"), (ids, "id")))
    return t.join(i.hint("merge"), "form").where(F.levenshtein("text", "id") <= 1).select("text", "id").distinct()


def nearest_amounts(probes: DataFrame, rows: DataFrame, tolerance: Decimal, hours: int) -> DataFrame:
    """For each probe, how many rows fit it, and which fits best, without listing the fitting pairs.

    Both have ``id``, ``amount`` (two decimals) and ``at``. A row fits if its amount
    differs by at most ``tolerance`` and it lies 0 to ``hours`` before the probe, all
    inclusive. Best is the smallest difference, then the shortest gap, then the
    least id. Returns ``id``, ``candidates`` and ``best`` for probes that any row fits.

    A probe looks at each amount in reach. There, rows up to its own instant, less
    those before the earliest one that fits, are its candidates, and the last row is
    the nearest. Both are running figures over the rows of one amount in one stretch
    of time, so many equal amounts do not multiply.
    """
    span = hours * MICROS_PER_HOUR
    micros = F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), F.col("at"))
    cents = (F.col("amount") * 100).cast("long")
    complete = F.col("amount").isNotNull() & F.col("at").isNotNull()
    known = rows.where(complete).select(cents.alias("cents"), micros.alias("at"), F.col("id").alias("row"))
    # A row can fit probes of its own stretch of time and of the next one.
    known = known.withColumn("stretch", F.explode(F.array(F.floor(F.col("at") / span), F.floor(F.col("at") / span) + 1)))
    reach = int(tolerance * 100)
    asked = probes.where(complete).select(F.col("id").alias("probe"), cents.alias("own"), micros.alias("until"))
    asked = asked.select("probe", "own", F.explode(F.sequence(F.col("own") - reach, F.col("own") + reach)).alias("cents"),
                         F.floor(F.col("until") / span).alias("stretch"), "until")
    # Of equal instants: the start of a search, then rows from the greatest id down, then its end.
    edges = F.explode(F.array(F.struct((F.col("until") - span).alias("at"), F.lit(0).alias("kind")),
                              F.struct(F.col("until").alias("at"), F.lit(2).alias("kind")))).alias("edge")
    events = known.select("cents", "stretch", "at", F.lit(1).alias("kind"), "row").unionByName(
        asked.select("cents", "stretch", "probe", "own", edges).select("cents", "stretch", "probe", "own", "edge.*"),
        allowMissingColumns=True)
    so_far = (Window.partitionBy("cents", "stretch").orderBy("at", "kind", F.col("row").desc())
              .rowsBetween(Window.unboundedPreceding, 0))
    seen = events.select("*", F.count("row").over(so_far).alias("n"),
                         F.last(F.when(F.col("kind") == 1, F.struct("at", "row")), True).over(so_far).alias("last"))
    per_amount = seen.where("kind <> 1").groupBy("probe", "own", "cents").agg(
        F.sum(F.when(F.col("kind") == 2, F.col("n")).otherwise(-F.col("n"))).alias("n"),
        F.max(F.when(F.col("kind") == 2, F.struct("at", "last"))).alias("end")).where("n > 0")
    best = F.min(F.struct(F.abs(F.col("cents") - F.col("own")), F.col("end.at") - F.col("end.last.at"), F.col("end.last.row").alias("row")))
    return per_amount.groupBy(F.col("probe").alias("id")).agg(F.sum("n").alias("candidates"), best.getField("row").alias("best"))
