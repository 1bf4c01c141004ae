"""Removed bytes against a brute-force search of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from corpus_pipeline import without_repeated_passages
from wxlake.llm import repeated_passages as R


def brute(texts: list[str | None], span: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    times = Counter(t[i:i + span] for t in data for i in range(len(t) - span + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - span + 1):
            if times[t[i:i + span]] > 1:
                gone[i:i + span] = b"\1" * span
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts() -> list[str | None]:
    """Random letters around shared passages that overlap, touch, repeat and have small edits."""
    rng = random.Random(11)

    def noise(n: int) -> str:
        return "".join(rng.choice("abcdé ") for _ in range(n))

    passages = [noise(n) for n in (400, 450, 900, 2000, 395)]
    texts: list[str | None] = [noise(rng.randrange(50)) + rng.choice(passages) + noise(rng.randrange(90)) for _ in range(25)]
    texts += [passages[3][300:1200] + passages[2], passages[2][:500] + passages[1] + passages[1], "for " * 400, "for " * 300 + "x",
              passages[3][:600] + "!" + passages[3][601:], passages[3][100:700] + noise(9) + passages[3][:800], None, "", "a" * 399,
              noise(700), "日本語の" * 120]
    return texts + [texts[30], texts[-2], texts[30]]


@pytest.mark.parametrize("together", [1000, 5, 1])
def test_matches_brute_force(spark, together, monkeypatch):
    texts = made_up_texts()
    monkeypatch.setattr(R.repeated_spans, "__defaults__", (R.SPAN, R.GRAM, together))
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id long, text string, text_a long")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in R.repeat_report(docs).collect())
    assert got == sorted((i // 2, *row) for i, row in enumerate(brute(texts, R.SPAN)))


def test_a_passage_in_many_texts_makes_one_range_for_each(spark):
    """Made-up letters: 60 texts share 300 bytes, and what stands around these differs."""
    rng = random.Random(5)

    def noise(n: int) -> bytes:
        return bytes(rng.choice(b"abcdefgh") for _ in range(n))

    passage = noise(300)
    rows = [(7, i, 200, noise(100) + passage + noise(100)) for i in range(60)]
    parts = spark.createDataFrame(rows, "key long, content long, anchor long, data binary")
    small, found = R.parted(parts, 150, 37, 10)
    whole = [(r.first, r.last) for df in found for r in df.collect() if r.first <= 100 and r.last >= 250]
    assert len(whole) >= 60 and sum(df.count() for df in found) <= 60 * 10
    assert sum(df.count() for df in small) <= 60 * 4


def test_cleaned_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b " * 200, "x"), (2, None, "y"), (3, "short", None)], "doc_id long, text string, spans string")
    clean = R.drop_repeats(docs)
    assert clean.columns == docs.columns
    assert {(r.doc_id, r.text, r.spans) for r in clean.collect()} == {(1, "", "x"), (2, None, "y"), (3, "short", None)}
    assert R.repeat_report(docs.limit(0)).collect() == []


def test_the_corpus_loses_repeats_of_over_50_words(spark):
    """Made-up words: 52 shared ones in under 400 bytes go, 40 shared ones stay."""
    rng = random.Random(3)

    def words(n: int) -> str:
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))

    long, short = words(52), words(40)
    texts = [f"{words(20)} {part} {words(20)}" for part in (long, long, short, short)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in without_repeated_passages(spark, docs, "").collect()}
    assert all(long not in kept[i] and 230 <= len(kept[i]) <= 240 for i in (0, 1))
    assert kept[2] == texts[2] and kept[3] == texts[3]


def test_blocks_do_not_change_the_result(monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 64)
    text = (made_up_texts()[26] or "").encode()
    covered = [s + i for _, _, s, n, _ in R.segments(text, R.SPAN, R.GRAM) for i in range(n)]
    assert covered == list(range(len(text) - R.SPAN + 1))
