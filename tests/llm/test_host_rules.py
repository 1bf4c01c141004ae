"""Text counts by hand, and host verdicts on small made-up tables."""

from wxlake.llm import host_rules as H


def test_text_counts():
    assert H.text_counts(b"") == (0, 0, 0, 0, 0)
    assert H.text_counts("é b\nc*\nc*\n \n \n".encode()) == (4, 6, 2, 1, 0)
    # a b c stands at 0 and 3; the windows cover six words.
    assert H.text_counts(b"a b c a b c d")[4] == 6
    assert H.text_counts(b"a a a a")[4] == 4


def test_host_verdict_reaches_documents(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, good, "clean", 1) for i in range(40)] + [(100 + i, bad, "junk", 1) for i in range(40)]
    rows += [(200, good, "junk", 1), (300, good, None, 1), (301, None, "clean", 1), (400, bad, "new", 1), (401, good, "new", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    got = {r.doc_id: r for r in H.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(40)) and got[300].kept
    assert not got[200].kept and not got[200].base_failed
    assert got[301].base_failed and got[301].n_words == 0 and not got[301].kept
    assert 0.45 < got[401].host_failure_rate < 0.55
    assert H.judge_documents(docs.limit(0)).collect() == []
