"""Byte-level BPE encoding and decoding as a reduction over a tree of text pieces.

Long texts are encoded in halves.  Two neighbours are joined by encoding a window around their
border anew; the window grows until both its edges lie where a word meets the white space after
it.  No match of the split pattern spans such a place, so the tokens outside the window are
those that the whole text has.  Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.text import fresh, map_texts, read_table

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Where a match always ends: after a word, before white space.
BORDER = re.compile(r"(?<=\S)(?=[ \t-\r])")


class Codec:
    """Encodes and decodes with one rank file's content."""

    def __init__(self, ranks: bytes, leaf: int = 1 << 16):
        import tiktoken

        table = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.width = {r: len(t) for t, r in table.items()}
        self.digits = {r: str(r) for r in table.values()}
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.bpe.encode_ordinary(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """The ids of ``left + right`` from those of both."""
        reach = 64
        while True:
            start = max(len(left) - reach, 0)
            # The look-behind sees one character more; at a half's own end nothing lies beyond.
            cut = 0 if not start else next((m.start() for m in BORDER.finditer(left, start)), None)
            end = len(right) if reach >= len(right) else next(
                (m.start() for m in BORDER.finditer(right, 0, reach)), None)
            if cut is not None and end is not None:
                break
            reach *= 2
        window = self.bpe.encode_ordinary(left[cut:] + right[:end])
        keep, skip = len(left_ids), 0
        spare = len(left[cut:].encode())
        while spare > 0:
            keep -= 1
            spare -= self.width[left_ids[keep]]
        spare = len(right[:end].encode())
        while spare > 0:
            spare -= self.width[right_ids[skip]]
            skip += 1
        return left_ids[:keep] + window + right_ids[skip:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.bpe.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> Codec:
    """One codec per Python worker and rank file."""
    return Codec(ranks)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder`` (by default the one TOKENIZER_DIR names), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` and the token ids of each whole text (none for NULL or empty)."""
    made = fresh(docs, ids)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encode = codec(shared.value).encode
        return lambda t: (encode(t.decode("utf-8", "replace")),)

    return map_texts(docs, text, docs.columns, {made: "longs"}, make)


def decode_documents(tokens: DataFrame, ranks: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """All columns of ``tokens`` and the text that the ids stand for (NULL for NULL ids)."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("string")
    def decoded(column):
        import pyarrow as pa

        decode = codec(shared.value).decode
        return pa.array([None if x is None else decode(x).decode("utf-8", "replace") for x in column.to_pylist()],
                        pa.string())

    return tokens.withColumn(fresh(tokens, text), decoded(F.col(f"`{ids}`")))


def round_trip(docs: DataFrame, ranks: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """Per document ``n_tokens``, a digest of its ids and one of the bytes they decode to.

    A NULL text counts as empty: no tokens, and the digests of no bytes.  Repeated rows give
    repeated rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        own = codec(shared.value)
        digits = own.digits.__getitem__

        def digest(t: bytes) -> tuple[int, str, str]:
            ids = own.encode(t.decode("utf-8", "replace"))
            return (len(ids), hashlib.sha256(",".join(map(digits, ids)).encode()).hexdigest(),
                    hashlib.sha256(own.decode(ids)).hexdigest())

        return digest

    return map_texts(docs, text, keep, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, make)


def byte_bpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again, as digests."""
    return round_trip(read_table(spark, root, "documents"), read_ranks(), ["doc_id"])
