"""Held-out accuracy on made-up documents, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from wxlake.llm import quality_model as Q


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(30, 120))]
        good = rng.random() < 0.6
        text = " ".join(words) + "." if good else " ".join(f"{w}##" if rng.random() < 0.5 else words[0] for w in words)
        rows.append((i, text, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(2000, None), (2001, ""), (2001, ""), (None, "a b")], "doc_id long, text string")
    docs = table.select("doc_id", "text").unionByName(odd).withColumn("stats", F.lit(1))
    got = Q.score_quality(docs, table, F.col("doc_id") % 3 != 1).collect()
    assert len(got) == 904 and all(0 <= r.score <= 1 for r in got)
    truth = {i: y for i, _, y in rows}
    held = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 1]
    assert sum((r.score >= 0.5) == truth[r.doc_id] for r in held) / len(held) > 0.95
    assert {r.score for r in Q.score_quality(docs.limit(3), table.limit(0), F.lit(True)).collect()} == {0.5}
    assert Q.score_quality(docs.limit(0), table, F.lit(True)).collect() == []


def test_isotonic_pools_neighbours_out_of_order():
    steps, shares = Q.isotonic(np.array([0.0, 1, 2, 3]), np.array([1.0, 1, 1, 1]), np.array([0.0, 1, 0, 1]))
    assert shares.tolist() == [0, 0.5, 1] and steps.tolist() == [0, 1.5, 3]
