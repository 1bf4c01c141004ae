"""Both reports against a plain version, on made-up rows with ties, and large counts by hand."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from wxlake.llm import source_divergence as D


def expected(rows, top):
    """rows: (lang, source, text)."""
    docs = [(lang or "", source or "", [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for lang, source, text in rows]
    out = []
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        found = Counter(w for d in mine for w in set(d[2]))
        kept = sorted(w for w, n in found.items() if n >= 3)

        def weigh(words):
            times = Counter(w for w in words if found[w] >= 3)
            return times, {w: 1 + 10**9 * (times[w] + 1) // (sum(times.values()) + len(kept)) for w in kept}

        whole = weigh(w for d in mine for w in d[2])[1]
        groups = {s: weigh(w for d in mine if d[1] == s for w in d[2]) for s in {d[1] for d in mine}}
        for source, (times, p) in groups.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), s.encode()) for s, (_, q) in groups.items() if s != source]
            terms = [(-((p[w] - whole[w]) ** 2 // whole[w]), w.encode()) for w in kept if times[w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 200])
def test_reports_equal_plain_version(spark, top):
    rng = random.Random(3)
    words = [f"w{chr(97 + i)}" for i in range(20)] + ["É", "é", "ñu", "Ab", "aB", "x1y", "_", "日本", "."]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "", None]),
             " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(30)))) for _ in range(80)]
    rows += [("xx", "a", "once only"), ("xx", "b", None), ("yy", "a", ""), ("en", "silent", None)] + [("en", "a", "same row")] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(5)
    got = D.audit_sources(docs, top=top)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, top)
    assert D.audit_sources(docs.limit(0)).collect() == []


def test_long_flushes_and_many_sources(spark, monkeypatch):
    """The same reports when tasks pass counts on early and compare few words at once."""
    monkeypatch.setattr(D, "HELD_WORDS", 5)
    monkeypatch.setattr(D, "COMPARED_SHARES", 7)
    rows = [("en", f"s{i % 9}", f"tick tock {'boom ' * (i % 4)} z{'abcdef'[i % 6]}") for i in range(60)]
    got = D.audit_sources(spark.createDataFrame(rows, "lang string, source string, text string"))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 200)


def test_shares_of_huge_counts(spark):
    counts = [(10**14, 10**15, 10**6), (0, 1, 1), (0, 0, 1), (7, 10**15, 3)]
    want = [1 + 10**9 * (n + 1) // (words + v) for n, words, v in counts]
    rows = spark.createDataFrame(counts, "n long, words long, vocabulary long")
    assert [r[0] for r in rows.select(D.share("n", "words")).collect()] == want
    n, words, v = (np.array(c, np.int64) for c in zip(*counts))
    assert D.shares(n, words + v).tolist() == want
