"""Tree encoding gives the tokens of the whole text, and decoding gives its bytes back."""

import hashlib
import random

import pytest

from wxlake.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def odd_texts():
    """Made-up texts whose halves meet inside words, numbers, contractions and runs of spaces."""
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n\n", "it's", "we'll", "é", "日本語", "123", "#$", "'", "\t ", "🙂", "x" * 40, " " * 30]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 90))) for _ in range(150)] + [
        "", " ", "a" * 500, " " * 500, "ab'" * 200]


def test_tree_equals_whole_encoding(ranks):
    small, whole = byte_bpe.Codec(ranks, leaf=7), byte_bpe.Codec(ranks, leaf=1 << 20)
    for text in odd_texts():
        ids = small.encode(text)
        assert ids == whole.bpe.encode_ordinary(text)
        assert small.decode(ids) == text.encode()


def test_documents(spark, ranks):
    docs = spark.createDataFrame([(1, "it's here", "a"), (2, None, "b"), (3, "", "c"), (1, "it's here", "a")],
                                 "doc_id long, text string, token_ids string")
    rows = byte_bpe.round_trip(docs, ranks, ["doc_id"]).collect()
    none = hashlib.sha256(b"").hexdigest()
    assert sorted((r.doc_id, r.n_tokens, r.decoded_sha256) for r in rows) == sorted([
        (1, 3, hashlib.sha256(b"it's here").hexdigest())] * 2 + [(2, 0, none), (3, 0, none)])
    tokens = byte_bpe.encode_documents(docs, ranks)
    assert tokens.columns[:3] == docs.columns
    back = byte_bpe.decode_documents(tokens, ranks, ids=tokens.columns[3])
    assert {(r.text or "", r.decoded) for r in back.collect()} == {("it's here", "it's here"), ("", "")}
    assert byte_bpe.round_trip(docs.limit(0), ranks, ["doc_id"]).collect() == []
