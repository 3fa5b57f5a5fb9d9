"""Near duplicates, repeated passages and near-equal vectors against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from settlekit.llm import buckets, embeddings, repeats, simhash
from tests.llm.rows import documents

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november".split()


def _least(n, linked):
    least = list(range(n))
    for _ in range(n):
        new = [min([least[j] for j in range(n) if linked[i][j]] + [least[i]]) for i in range(n)]
        if new == least:
            return least
        least = new
    return least


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    texts = [None, "", "one", "ONE", "two words"]
    for _ in range(12):
        words = rng.choices(WORDS, k=300)
        texts.append(" ".join(words))
        for _ in range(3):
            words[rng.randrange(300)] = rng.choice(WORDS)
            texts.append("  ".join(words).upper())
    plain = []
    for text in texts:
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        plain.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    linked = [[(a ^ b).bit_count() <= 4 for b in plain] for a in plain]
    got = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [int(r.fingerprint, 16) for r in got] == plain
    assert [r.component_id for r in got] == _least(len(texts), linked)
    assert len({r.component_id for r in got}) < len(texts) - 10


def test_tiles_link_what_all_pairs_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64))
                                               for _ in range(5))]))
    links = buckets.Links(len(prints))
    simhash.close_pairs(prints, np.zeros(len(prints)), 4, links, 0, tile=16)
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    assert links.least.tolist() == _least(len(prints), linked.tolist())


def test_rows_of_split_buckets_meet_exactly_once(spark):
    rows = spark.range(300).selectExpr("id", "if(id < 290, 0, 1) as bucket")
    parts = buckets.split_buckets(rows, ["bucket"], "id", part_rows=60).collect()
    meets = {}
    for r in parts:
        meets.setdefault((r.bucket, r.part_a, r.part_b), []).append((r.id, r.part))
    seen = {}
    for (_, a, b), members in meets.items():
        for i, p in members:
            for j, q in members:
                if i < j and (a == b or p != q):
                    seen[i, j] = seen.get((i, j), 0) + 1
    assert len(seen) == 290 * 289 // 2 + 45 and set(seen.values()) == {1}


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(200):
        text = bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(1, 60)))
        array = np.frombuffer(text, np.uint8)
        order = repeats.suffix_array(array, 64)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = repeats.common_prefixes(array, order, 64).tolist()
        for k, i, j in zip(shared[1:], order[1:], order[:-1]):
            assert text[i:i + k] == text[j:j + k] and text[i:i + k + 1] != text[j:j + k + 1] or k == len(text) - max(i, j)


def test_repeats_equal_a_scan_of_all_strings(spark):
    rng = random.Random(9)
    passages = [" ".join(rng.choices(WORDS, k=40)) for _ in range(6)]
    texts = [None, "", "é" * 400, "ab" * 300, passages[0][:99], passages[0][:100], passages[0]]
    for _ in range(40):
        parts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 30))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages)[rng.randint(0, 60):])
        texts.append(" ".join(parts))
    texts += texts[-5:]
    seen = set()
    got = repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    for text, r in zip(texts, got):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        assert r.kept == bytes(c for c, g in zip(data, gone) if not g)
        assert (r.n_bytes, r.n_removed) == (len(data), sum(gone))
        assert r.n_spans == (b"\0" + gone).count(b"\0\1")


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_ROWS", 20)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base, base[:10], base[:20] + 0.04 * rng.standard_normal((20, 16)), 3 * base[5:9]])
    rows = [(i, v.astype(np.float32).tolist(), int(i % 7 == 0)) for i, v in enumerate(vectors)]
    sound = len(rows)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(sound + i, v, 0) for i, v in enumerate(odd)] + [(sound + len(odd), rows[0][1], None)]
    got = embeddings.near_equal_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int")).orderBy("vec_id").collect()
    unit = np.array([r[1] for r in rows[:sound]], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:sound]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    assert [r.n_links for r in got] == [*(linked.sum(1) - 1).tolist(), *[0] * 7]
    assert [r.component_id for r in got] == [*_least(sound, linked.tolist()), *range(sound, len(rows))]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
