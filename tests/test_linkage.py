"""Records of one person among made-up strangers, and the learned probabilities."""

from __future__ import annotations

import datetime as dt
import random

from settlekit.operators.linkage import Field, link_users, match_probabilities

SCHEMA = "user_id string, user_name string, email string, country string, created_date date"


def people(rng, n):
    out = []
    for i in range(n):
        name = "".join(rng.choices("abcdefghijklmnop", k=9))
        out.append((f"u{i}", name, f"{name}{i}@mail.test", rng.choice(["DE", "FR", None]), dt.date(2024, 1, 1 + rng.randrange(28))))
    return out


def test_misspelt_twins_are_found_among_strangers(spark):
    rows = people(random.Random(5), 400)
    rows += [(f"x{i}", name[:4] + "z" + name[4:], email.replace("@", "7@"), country, day)
             for i, (_, name, email, country, day) in enumerate(rows[:150])]
    rows += [("c1", *rows[0][1:]), ("c2", *rows[0][1:]), ("n1", None, None, None, None), ("n2", None, None, None, None)]
    got = link_users(spark.createDataFrame(rows, SCHEMA), 0.9).collect()
    pairs = {(r.user_id, r.other_user_id) for r in got}
    assert len(pairs) == len(got) and all(a < b for a, b in pairs)
    want = {(f"u{i}", f"x{i}") for i in range(1, 150)} | {("c1", "c2"), ("c1", "u0"), ("c1", "x0")}
    assert pairs == want
    renamed = [(f"{'ba'[i % 2]}{i}", *r[1:]) for i, r in enumerate(rows)]
    again = link_users(spark.createDataFrame(renamed[::-1], SCHEMA), 0.9).collect()
    assert sorted(r.match_probability for r in again) == sorted(r.match_probability for r in got)


def test_agreement_that_strangers_share_counts_for_little():
    fields = [Field(n, None, (None,)) for n in ("rare", "common")]
    strangers = {(0, 1): 900, (0, 0): 100, (1, 1): 1}
    chance = match_probabilities({(1, 1): 50, (0, 1): 40, (0, 0): 10, (1, -1): 5}, strangers, fields)
    assert chance[1, 1] > 0.95 and chance[1, -1] > 0.9 and chance[0, 1] < 0.2 and chance[0, 0] < 0.2
