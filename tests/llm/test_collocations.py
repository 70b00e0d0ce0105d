"""Mined phrases against a plain count of every phrase."""

import random
import re
from collections import Counter

from tidemark.llm import collocations

SCHEMA = "doc_id long, lang string, text string, n int, phrase string"  # two clashing names


def plain(rows, at_least, most):
    langs = {}
    for lang, text in rows:
        counts = langs.setdefault(lang or "und", [Counter(), 0])
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            counts[1] += len(words)
            counts[0].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, (f, total) in langs.items():
        found = {p: a for p, a in f.items() if a >= at_least and len(p) > 1}
        ranked = []
        for p, a in found.items():
            inside = any(100 * n >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                         for q, n in found.items() if len(q) > len(p))
            if not inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    return sorted(map(tuple, collocations.mine_collocations(table, **options).collect()))


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_CHUNK_BYTES", 300)  # shorter than some texts
    rng = random.Random(5)
    words = ["The", "the", "a", "b", "c", "É", "é", "new", "york", "x\x1cy", "\x01", *(f"w{i}" for i in range(60))]
    def text():
        out = []
        while len(out) < 40:
            out += rng.choice([["New", "York", "City", "hall"], ["a", "a", "a"], [rng.choice(words)], [rng.choice(words[:6])]])
            out[-1] += rng.choice(["", "", "", ".", "\n", " \t ", "?!", ",x"])
        return " ".join(out)
    rows = [(rng.choice(["en", "en", "de", None, "und", "t\tb"]), text()) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("fr", "one two three"), (None, " \n "), ("en", "long " * 3000), rows[0], rows[0]]
    got = mined(spark, rows, at_least=12, most=150)
    assert got == plain(rows, 12, 150)
    assert {r[0] for r in got} == {"en", "de", "und", "t\tb"}


def test_counts_are_exact_when_the_table_of_slots_is_full(spark, monkeypatch):
    rng = random.Random(6)
    rows = [("en", " ".join(rng.choice("abcdefgh") for _ in range(30))) for _ in range(100)]
    monkeypatch.setattr(collocations, "_slots_taken", lambda phrases, n: phrases.count() >= 0 and collocations.np.ones(n, bool))
    assert mined(spark, rows, at_least=10, most=500) == plain(rows, 10, 500)


def test_counts_are_exact_when_phrases_share_slots(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_MOST_SLOTS", 256)
    rows = [("en", f"w{i} " * 20) for i in range(60)]
    assert mined(spark, rows, at_least=12, most=500) == plain(rows, 12, 500)


def test_languages_with_spaces_in_their_name(spark):
    rows = [(lang, "one two three four five") for lang in ("en", "en us", "a b c d")] * 12
    assert mined(spark, rows, at_least=12) == plain(rows, 12, 2000)


def test_no_phrases(spark):
    assert mined(spark, []) == []
    assert mined(spark, [("en", "few words"), (None, None)]) == []
