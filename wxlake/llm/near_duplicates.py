"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` of 64 bits agree on one of ``radius + 1`` groups
of bits, and, among the bits left, on one of ``radius + 1`` groups again.  So each fingerprint goes
to the shards of the bit groups it could share with a neighbour, and every link lies inside some
shard.  A shard's members form a BK-tree: a node's children are keyed by their Hamming distance
to it, and a search follows only edges within the radius of the distance found.  The shards'
trees are built where their members meet instead of being broadcast, because all trees together
grow with the corpus.  Shards that are still large are divided by further bit groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.text import map_texts, read_table
from wxlake.operators.geo import min_label_components
from wxlake.session import checkpoint_root

BITS = 64


def simhash(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a text, as the signed number that has its 64 bits.

    A bit is set if over half the hashes of the lower-cased text's word shingles have it, repeats
    counted.  A text of fewer words has one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    windows = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in windows), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


class BKTree:
    """Unsigned numbers under Hamming distance."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def near(self, value: int, radius: int) -> list[int]:
        """All members within ``radius`` of ``value``."""
        found, todo = [], [self.root]
        while todo:
            node = todo.pop()
            far = (node ^ value).bit_count()
            if far <= radius:
                found.append(node)
            todo += [child for edge, child in self.children[node].items() if abs(edge - far) <= radius]
        return found

    def add(self, value: int) -> None:
        node = self.root
        while (far := (node ^ value).bit_count()) and far in self.children[node]:
            node = self.children[node][far]
        if far:
            self.children[node][far] = value
            self.children[value] = {}


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the same members as all pairs within ``radius`` would, one less than
    members for each group."""
    tree, leader, links = BKTree(members[0]), {members[0]: members[0]}, []

    def lead(x: int) -> int:
        while leader[x] != x:
            leader[x] = x = leader[leader[x]]
        return x

    for value in members[1:]:
        leader[value] = value
        for other in tree.near(value, radius):
            if (a := lead(other)) != (b := lead(value)):
                leader[b] = a
                links.append((other, value))
        tree.add(value)
    return links


def bit_groups(fixed: int, radius: int) -> list[int]:
    """``fixed`` with each of ``radius + 1`` groups of the other bits added, as signed masks."""
    free = [b for b in range(BITS) if not fixed >> b & 1]
    masks = {fixed % (1 << BITS) | sum(1 << b for b in free[i::radius + 1]) for i in range(radius + 1)}
    return sorted(m - (1 << BITS) if m >> (BITS - 1) else m for m in masks)


def fingerprint_links(prints: DataFrame, radius: int, shard_limit: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``radius`` bits."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, []

        def linked() -> pa.RecordBatch:
            found = shard_links(members, radius) if len(members) > 1 else []
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            mask, value, fp = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero((mask[1:] != mask[:-1]) | (value[1:] != value[:-1])) + 1
            for at, own in zip((0, *starts.tolist()), np.split(fp.view(np.uint64), starts)):
                if (mask[at], value[at]) != key:
                    if len(members) > 1:
                        yield linked()
                    key, members = (mask[at], value[at]), []
                members += own.tolist()
        yield linked()

    def shared(rows: DataFrame) -> DataFrame:
        return rows.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))

    masks = [m for first in bit_groups(0, radius) for m in bit_groups(first, radius)]
    rows = shared(prints.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask")))
    links = None
    while True:
        sizes = rows.groupBy("mask", "value").count().filter("count > 1").checkpoint()
        large = sizes.filter(F.col("count") > shard_limit).select("mask", "value")
        again = [r.mask for r in large.select("mask").distinct().collect()]  # at most one per mask made above
        own = rows.join(sizes.filter(F.col("count") <= shard_limit), ["mask", "value"], "left_semi")
        made = (own.select("mask", "value", "fp").repartition("mask", "value")
                .sortWithinPartitions("mask", "value").mapInArrow(shards, "a long, b long"))
        links = made if links is None else links.unionByName(made)
        if not again:
            return links
        deeper = F.create_map(*(x for m in again for x in (F.lit(m), F.array(*map(F.lit, bit_groups(m, radius))))))
        rows = shared(rows.join(large, ["mask", "value"], "left_semi")
                      .select("fp", F.explode(deeper[F.col("mask")]).alias("mask")))


def _grouped(docs: DataFrame, doc: str, text: str, shingle: int, radius: int, shard_limit: int) -> DataFrame:
    """``doc_id``, a hash of the text ``text_key``, fingerprint ``fp``, its group's ``label``, and ``component_id`` per document."""
    checkpoint_root(docs.sparkSession)
    own = docs.select(F.col(f"`{doc}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"))
    marked = map_texts(own, "text", ["doc_id", "text_key"], {"fp": "long"}, lambda: lambda t: (simhash(t, shingle),)).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(prints.select("fp"), radius, shard_limit).distinct().checkpoint()
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = min_label_components(ends, links).withColumnRenamed("node", "fp")
    groups = (prints.join(labels, "fp", "left")
              .select("fp", "first", F.coalesce("label", "fp").alias("label")).checkpoint())
    smallest = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    return marked.join(groups.join(smallest, "label").select("fp", "label", "component_id"), "fp")


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3, shard_limit: int = 4096) -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id that links reach, the document's own included.  NULL,
    empty and blank texts have fingerprint zero and are linked like any other.  Repeated rows give
    repeated rows.  A document without an id takes part, but never names a component.
    """
    return _grouped(docs, doc, text, shingle, radius, shard_limit).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = 3,
                         radius: int = 3) -> DataFrame:
    """The columns of ``docs`` for one document of each group of near-duplicates: the smallest id.

    Different texts under one id are judged apart: each stays unless its own group has another.  Rows
    that repeat both id and text are one document.  Rows without an id can't be told apart and stay.
    """
    key = max(docs.columns, key=len) + "_key"  # longer than any name in use
    texts = (_grouped(docs, doc, text, shingle, radius, 4096).filter("doc_id IS NOT NULL")
             .select("doc_id", "text_key", "label", "component_id").distinct())
    chosen = F.min("text_key").over(Window.partitionBy("doc_id", "label"))
    others = (texts.withColumn("chosen", chosen).filter((F.col("doc_id") != F.col("component_id")) | (F.col("text_key") != F.col("chosen")))
              .select(F.col("doc_id").alias(doc), F.col("text_key").alias(key)))
    without = F.when(F.col(f"`{doc}`").isNull(), F.monotonically_increasing_id())
    kept = docs.withColumn(key, F.xxhash64(F.col(f"`{text}`"))).join(others, [doc, key], "left_anti")
    return kept.withColumn(f"{key}_row", without).dropDuplicates([doc, key, f"{key}_row"]).select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
