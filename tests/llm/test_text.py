"""Whole texts through a small function, in parts of a batch."""

from pyspark.sql import functions as F

from wxlake.llm.text import map_texts


def test_results_of_long_texts_are_passed_on_early(spark):
    """Each result tells how many a task held when it was made."""

    def make():
        alive = []

        class Held(int):
            def __del__(self):
                alive.pop()

        def work(text: bytes) -> tuple:
            alive.append(text)
            return len(text), Held(len(alive))

        return work

    docs = spark.range(0, 20, 1, 1).withColumn("text", F.when(F.col("id") > 0, F.repeat(F.lit("a"), 1_500_000)))
    rows = map_texts(docs, "text", ["id"], {"size": "long", "held": "long"}, make).collect()
    assert [(r.id, r["size"]) for r in rows] == [(0, 0), *((i, 1_500_000) for i in range(1, 20))]
    assert max(r.held for r in rows) < 5
