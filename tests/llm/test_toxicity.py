"""Restored spelling, and held-out accuracy on made-up documents."""

import math
import random

from pyspark.sql import functions as F

from wxlake.llm import toxicity as X


def made_up(spark, n=600):
    """Harmless random words; a third of the texts has an invented insult, some of them disguised."""
    rng = random.Random(2)
    plain = ["".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(2, 5))) for _ in range(300)]
    insults = ["grobnikel", "stumpfart", "wortlosser"]
    rows = []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(60)]
        if i % 3 == 0:
            word = rng.choice(insults)
            disguise = [word, word, word.replace("o", "0"), " ".join(word), word.replace("r", "rrrr", 1)][rng.randrange(5)]
            words[rng.randrange(60)] = disguise
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text", F.lit("x").alias("hits")), table.select("doc_id", "toxic")


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = made_up(spark)
    learnable = X.part("doc_id", 5) != 0
    X.checkpoint_root(spark)
    model = X.learn(docs, labels, learnable)
    restore = X.Restorer(model).text
    assert restore("a gr0bnikel") == "a grobnikel" and restore("s t u m p f a r t") == "stumpfart"
    assert restore("wortlosser fine words, here 1234") == "wortlosser fine words here 1234"
    scored = X.score_toxicity(docs, model).join(labels, "doc_id").filter(~learnable).collect()
    right = sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    assert len(scored) > 80 and right / len(scored) > 0.95
    odd = spark.createDataFrame([(1, None, 0.0), (2, "", 1.0), (None, " ", 1.0), (2, "", 1.0)], "doc_id long, text string, toxicity double")
    rows = X.score_toxicity(odd, model).collect()
    assert len(rows) == 4 and all(0 <= r[3] < 0.5 for r in rows)


def test_disguises_score_like_the_plain_word(spark):
    """Invented insults with a look-alike first letter, spaced out after other letters, and deep in long runs."""
    docs, labels = made_up(spark)
    X.checkpoint_root(spark)
    model = X.learn(docs, labels, F.lit(True))
    calm = "dafo dake dali " * 20
    forms = ["stumpfart", "$tumpfart", "stumpfart!", "(stumpfart)", "5tumpf@rt", "a s t u m p f a r t", "b a s t u m p f a r t d o",
             "a " * 200 + "s t u m p f a r t", "s t u m p f a r t" + " o" * 3000]
    rows = [(i, f"{calm}{form} {calm}") for i, form in enumerate(forms)] + [(99, f"{calm} (dake) $dali {calm}"), (98, "a b " * 300)]
    got = {r.doc_id: r.toxicity for r in X.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert all(abs(got[i] - got[0]) < 0.05 for i in range(len(forms))), got
    assert got[0] > 0.5 and got[99] < 0.1 and got[98] < 0.1
    restore = X.Restorer(model).text
    assert restore("such a s t u m p f a r t") == "such a stumpfart" and restore("hey (dake)!") == "hey dake"


def test_without_labels_nothing_is_dropped(spark):
    docs, labels = made_up(spark, 12)
    kept = X.drop_toxic(docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.count() == 12
    assert X.drop_toxic(docs.limit(0), labels).collect() == []


def test_every_labelled_document_is_learnt_from(spark):
    """Made-up texts; the weight of an invented insult tells how many other texts were counted."""
    X.checkpoint_root(spark)
    toxic = F.col("id") % 100 == 0
    rows = spark.range(80_000).select(F.col("id").alias("doc_id"), F.when(toxic, "a grobnikel").otherwise("fine words").alias("text"),
                                      toxic.cast("int").alias("toxic"))
    model = X.learn(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), F.lit(True))
    assert abs(math.exp(model.lexicon["grobnikel"]) / 2 / (0.8 * 79_200) - 1) < 0.05


def test_units_are_counted_once_a_text(spark):
    """Made-up words, against a plain count."""
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["do", "dak", "dako", "dakol", "dakolimor", "Dakolimora,", "dakolimu", "été", "a1", "(x)"])
                      for _ in range(rng.randrange(8))) for _ in range(80)]
    rows = spark.createDataFrame([(i, t, i % 3 == 0) for i, t in enumerate(texts)], "doc_id long, text string, toxic boolean")
    words = X.plain_words(rows).join(rows.select("doc_id", "toxic"), "doc_id")
    want = {}
    for i, text in enumerate(texts):
        plain = {w for t in text.lower().split() if (w := t.strip(X.STRIP)).isalpha()}
        for unit in {u for w in plain for u in X.beginnings(w)}:
            want.setdefault(unit, [0, 0])[i % 3 != 0] += 1
    counts = X.units_by_label(words).collect()
    assert {r.unit: [r.toxic, r.other] for r in counts if not r.spelling} == want
    assert {r.unit for r in counts if r.spelling} >= {X.EDGE * 2 + "d", "dak", "mor", "oli", "té" + X.EDGE}
    assert X.units_by_label(words.limit(0)).collect() == []


def test_distinct_words_are_those_of_the_restored_text(spark):
    """Made-up disguises, marks and tripled letters."""
    own = X.Restorer(X.Model({}, -9.0, {"stumpf": 2.0}))
    for text in ["Fine, words (here)! st0mpf $tumpf", "daaake aaa dake. ... 12,5", "s t u m p f o !", ""]:
        assert own.words(own.joined(text)) - {""} == set(own.text(text).split())
