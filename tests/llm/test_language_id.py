"""Held-out accuracy on made-up languages, backoff for unseen words, and odd rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wxlake.llm import language_id as L


def test_predictions(spark):
    rng = random.Random(8)
    parts = {"aa": ["ka", "mo", "ri", "ta"], "bb": ["schi", "un", "ver", "eit"], "cc": ["ñe", "ción", "lla", "os"]}
    rows = []
    for i in range(300):
        lang = rng.choice(list(parts))
        rows.append((i, " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(8)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    model = L.learn(docs.filter("doc_id < 200"))
    found = L.identify(docs, model, ["doc_id", "lang"]).filter("doc_id >= 200").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    odd = spark.createDataFrame([(1, None), (2, " 12 !"), (3, "schischiveritunverun"), (3, "日本"), (4, "² ½ 3ⅷ")], "doc_id long, text string")
    got = [(r.doc_id, r.lang_pred) for r in L.identify(odd, model, ["doc_id"]).collect()]
    assert got[:3] == [(1, "und"), (2, "und"), (3, "bb")] and len(got) == 5 and got[4] == (4, "und")
    none = L.learn(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in L.identify(odd, none, ["doc_id"]).collect()} == {("und", 0.0)}


def test_model_equals_a_plain_count():
    """Made-up words; each table holds what occurs twice, as shares of its language."""
    rows = [("bb", "été", 2), ("aa", "kamo", 1), ("aa", "ka", 3), ("bb", "kamo", 1), ("aa", "x", 1)]
    model = L.Model(pa.table(dict(zip(["lang", "word", "n"], map(list, zip(*rows))))))
    assert model.langs == ["aa", "bb"]
    for size in range(L.LONGEST_GRAM + 1):
        want = {}
        for lang, word, n in rows:
            for entry in L.grams(word, size) if size else [word]:
                want.setdefault(entry, [0.1, 0.1])[lang == "bb"] += n
        want = {entry: n for entry, n in want.items() if sum(n) > 2}
        whole = np.sum(list(want.values()), axis=0)
        assert model.places[size].keys() == want.keys()
        for entry, row in model.places[size].items():
            assert np.allclose(model.tables[size][1][row], np.log(want[entry] / whole), atol=1e-5)
