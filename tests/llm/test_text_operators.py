"""Text operators against plain versions, round trips and held-out rows."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import pytest
import zstandard
from tokenizers import Tokenizer

from settlekit.llm import bpe, language, licenses, packing, pseudonyms, quality_model, quality_rules
from settlekit.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents
from tests.llm.test_odd_rows import vocabulary


def _texts(spark, root, n):
    return [r.text for r in read_table(spark, root, "documents").orderBy("doc_id").limit(n).collect()]


def test_ids_and_decoded_texts_equal_the_tokenizers_library(spark, sf0001):
    rng = random.Random(5)
    parts = ["an", "th", "ing", "ss", "aaa", "'s", "12", " ", "é", "漢", "!?", "\n", "<|", "\x1c", "Σ"]
    texts = [*ODD_TEXTS, *_texts(spark, sf0001, 60),
             *("".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(3000))]
    plain = Tokenizer.from_file(vocabulary())
    encoded = bpe.encode_documents(documents(spark, texts), vocabulary())
    for r in bpe.decode_documents(encoded, vocabulary()).collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids, r.text
        assert r.decoded == plain.decode(ids, skip_special_tokens=False)


def test_a_long_word_comes_back_after_the_cache_is_cut(monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_WORDS", 5)
    encoder, plain = bpe.WordBpe(vocabulary()), Tokenizer.from_file(vocabulary())
    for text in ("river " + "stone" * 20, "one two three four five " + "stone" * 20 + " a-b river"):
        assert encoder.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_short_words_are_encoded_together(monkeypatch):
    encoder, plain = bpe.WordBpe(vocabulary()), Tokenizer.from_file(vocabulary())
    monkeypatch.setattr(encoder, "encode_words", lambda words: dict.fromkeys(words) if not words else pytest.fail("one by one"))
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("abeinrst'12é漢!", k=rng.randint(1, 12))) for _ in range(200)) for _ in range(20)]
    ids, starts = encoder.encode(["", *texts, ""])
    expected = [plain.encode(t, add_special_tokens=False).ids for t in ["", *texts, ""]]
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected


def test_special_tokens_are_told_by_case():
    encoder, plain = bpe.WordBpe(vocabulary()), Tokenizer.from_file(vocabulary())
    for text in ("<|ENDOFTEXT|> end", "a<|endoftext|><|startoftext|>b <|endoftext|>", "<|endoftext|>"):
        assert encoder.encode([text])[0].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_quality_counts_equal_plain_ones(spark, sf0001):
    texts = [*ODD_TEXTS, *_texts(spark, sf0001, 80), "a b c d e a b c d e f", "x y\nx y\n\n \nx y"]
    for r in quality_rules.judge_quality(documents(spark, texts)).collect():
        text = r.text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_compression_rejects_repetition_and_noise(spark, sf0001):
    rng = random.Random(1)
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789+/", k=60)) for _ in range(99))
    near_same = " ".join(f"buy now {i} cheap" for i in range(900))
    good = max(_texts(spark, sf0001, 20), key=len)
    got = quality_rules.judge_quality(documents(spark, [noise, near_same, good])).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in got] == [(False, False), (False, False), (False, True)]


def test_encoded_text_is_rejected_at_any_length_and_at_the_end(spark, sf0001):
    rng = random.Random(2)
    prose = max(_texts(spark, sf0001, 200), key=len).encode()
    # Made-up encoded data, in words of 16 letters.
    encoded = b" ".join(base64.b64encode(rng.randbytes(12)) for _ in range(400))
    compressor = zstandard.ZstdCompressor(level=quality_rules.LEVEL)
    fits = lambda text: quality_rules.compression(text, compressor)[3]
    for size in (200, 300, 512, 700, 1024, 2000, 4095, 4096):
        assert fits(prose[:size]) and not fits(encoded[:size]), size
    assert fits(prose[:8191]) and not fits(prose[:4096] + encoded[:4095])


def test_language_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    held_out = language.remainder("doc_id", 5) == 0
    found = language.identify(docs.where(held_out), language.train(docs.where(~held_out)))
    assert found.where("lang != lang_pred").count() <= 0.01 * found.count()
    odd = language.identify(documents(spark, [None, "12 !", "²"]), language.train(docs)).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_copies_of_a_text_count_once_in_training(spark):
    texts = {"en": ["the river ran under old bridges", "people sang about winter"], "fr": ["le pain et la rue", "une nuit"]}
    once = [(t, lang) for lang, ts in texts.items() for t in ts]
    many = [*once, *[once[0]] * 300, *[once[2]] * 400]
    one, two = (language.train(documents(spark, *map(list, zip(*rows))), rows=2) for rows in (once, many))
    assert (one.weights == two.weights).all() and (one.priors == two.priors).all()


def test_the_shape_covers_the_whole_word():
    assert quality_model.shape("漢" * 70 + "12!") == "a0!"


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    held_out = language.remainder("doc_id", 4) == 2
    model = quality_model.train(docs, labels.where(~held_out))
    rows = quality_model.score_quality(docs.where(held_out), model).join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = sum(g > b for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.95
    assert sum(g >= 0.7 for g in good) >= 0.95 * len(good)


@pytest.mark.parametrize("value", [
    "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32", "2024-02-29", "31.12.2020", "123-45-6789", "192.168.1.77",
    "+1 (614) 555-8001", "jane.doe@mail.example.org"])  # made-up values with valid checks
def test_pseudonyms_keep_format_and_links(value):
    move = pseudonyms.Permutation(b"test")
    (one, kinds), (two, _) = (pseudonymised(f"{a} {value} {a}", move) for a in ("x", "y"))
    new = one[2:-2]
    assert value not in one and len(kinds) == 1 and two[2:-2] == new
    assert pseudonymised(new, move)[1] == kinds  # valid as the same kind again
    if kinds != ["ip"]:
        assert re.sub("[0-9]", "0", re.sub("[a-z]", "a", new)) == re.sub("[0-9]", "0", re.sub("[a-z]", "a", value))


pseudonymised = pseudonyms.pseudonymise


@pytest.mark.parametrize("value, behind", [
    ("4111 1111 1111 1111", "12/27"), ("4111 1111 1111 1111", "123"), ("4111-1111-1111-1111", "12 27"),
    ("4111111111111111", "123"), ("3782 822463 10005", "1234"), ("AT61 1904 3002 3457 3201", "BAWA"),
    ("AT61 1904 3002 3457 3201", "2024"), ("DE89 3704 0044 0532 0130 00", "EUR"), ("+1 (614) 555-8001", "12"),
    ("+44 20 7946 0958", "123"), ("+49 151 2345 6789", "12")])  # made-up values with valid checks
def test_what_stands_behind_a_value_does_not_change_its_pseudonym(value, behind):
    move = pseudonyms.Permutation(b"test")
    alone, kinds = pseudonymised(value, move)
    assert alone != value and len(kinds) == 1
    assert pseudonymised(f"{value} {behind}", move) == (f"{alone} {behind}", kinds)


@pytest.mark.parametrize("forms", [
    ("+49 151 2345 6789", "+4915123456789", "+49-151-2345-6789"), ("+1 (614) 555-8001", "+16145558001", "(614) 555-8001",
    "614-555-8001", "614.555.8001"), ("+353 86 123 4567", "+353861234567")])  # made-up numbers
def test_a_phone_number_has_one_pseudonym_in_every_format(forms):
    move = pseudonyms.Permutation(b"test")
    found = [pseudonymised(f"call {f}, please", move) for f in forms]
    assert all(kinds == ["phone"] for _, kinds in found)
    digits = [re.sub("[^0-9]", "", text) for text, _ in found]
    assert len({d[-10:] for d in digits}) == 1 and digits[0] != re.sub("[^0-9]", "", forms[0])
    assert found[0][0][5:].startswith(forms[0].split()[0])


def test_permutations_are_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        move = pseudonyms.Permutation(b"test")
        assert sorted(move(i, size, "x") for i in range(size)) == list(range(size))


def test_invalid_numbers_stay():
    text = "4111 1111 1111 1112, 2023-02-29, 999.1.1.1 and version 1.2.3.4.5"
    assert pseudonymised(text, pseudonyms.Permutation(b"test")) == (text, [])


def test_license_phrases_and_templates(spark):
    mit = licenses.TEMPLATES["mit"][0]
    half = " ".join(mit.split()[:12])
    texts = ["Under the MIT-License, or under the mit license.", f"so: {mit.replace('software', 'Software,', 2)}!",
             half, "licensed under CC BY-NC 4.0", "nothing here", None]
    got = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (2, 0, 5, "mit", "mit"), (0, None, None, "", "mit"), (0, None, None, "", ""),
        (1, 2, 2, "cc-by-nc", "cc-by-nc"), (0, None, None, "", ""), (0, None, None, "", "")]
    assert got[1].spans[0].first_word == 1


def test_licenses_are_told_from_their_neighbours_and_by_later_parts(spark):
    gpl = licenses.TEMPLATES["gpl-3"][0]
    by = licenses.TEMPLATES["cc-by"][0]
    texts = {
        gpl: "gpl-3", gpl.replace("version 3", "version 2"): "gpl-2", by: "cc-by",
        gpl.replace("general", "lesser general"): "lgpl-3",
        by.replace("attribution", "attribution sharealike"): "cc-by-sa",
        by.replace("attribution", "attribution noncommercial"): "cc-by-nc",
        licenses.all_templates()["mit"][-1]: "mit",
        **{" ".join(licenses.all_templates()[x][-40:]): x for x in ("apache-2", "mpl-2")}}
    got = licenses.scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(texts.values())


def test_matching_statistics_of_the_automaton():
    rng = random.Random(2)
    for _ in range(200):
        texts = [[rng.randrange(3) for _ in range(rng.randint(1, 9))] for _ in range(2)]
        words = [rng.randrange(3) for _ in range(12)]
        machine = licenses.Automaton(texts)
        for start, length, state in machine.matches(words, 1):
            ends = {(t, i + length - 1) for t, seq in enumerate(texts) for i in range(len(seq))
                    if seq[i:i + length] == words[start:start + length]}
            assert ends and machine.ends[state] == ends


def test_every_piece_is_packed_once_and_without_gaps(spark):
    rng = random.Random(3)
    texts = [None, "", *("word " * rng.choice([1, 3, 9, 20, 33, 70]) for _ in range(300))]
    pieces = packing.token_pieces(documents(spark, texts), vocabulary(), 32, 1)
    rows = packing.pack(pieces, 32, ["doc_id", "piece"]).orderBy("sequence_id", "offset").collect()
    plain = Tokenizer.from_file(vocabulary())
    whole, filled = {}, Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id] and len(r.ids) == 4 * r.length
        filled[r.sequence_id] += r.length
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, []))
        whole[r.doc_id] += memoryview(r.ids).cast("I").tolist()
    assert max(filled.values()) <= 32
    assert whole == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_packing_stays_near_the_least_number_of_sequences():
    rng = random.Random(4)
    lengths = Counter(min(4096, int(rng.lognormvariate(6.5, 1.1)) + 1) for _ in range(20_000))
    places = packing.plan(lengths, 4096)
    assert {n: int(places[places[:, 0] == n, 2].sum()) for n in lengths} == lengths
    sequences = int((places[:, 3] + places[:, 2]).max())
    assert sequences <= 1.005 * sum(n * k for n, k in lengths.items()) / 4096 + 1


def test_vocabulary_path_comes_from_the_environment():
    assert os.path.dirname(vocabulary()) == os.environ["TOKENIZER_DIR"]
