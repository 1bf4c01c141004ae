"""Merkle manifest of a table: one root digest, and for every row a proof that it belongs to it.

The rows of each group (a source, say) form a tree: sorted by key, every 16 consecutive nodes are
hashed to one until a single node, the group's subroot, remains.  The subroots form a tree in
the same way, whose top is the root.  Whoever holds the root can check any row without the others.

Every node is labelled with the interval of leaf ranks that it covers.  A node's parent is the
node one level up whose interval contains its own, and its siblings cover what is left of that
interval.  Nodes of a level meet their parents by the block of ranks they lie in, so each join
key has at most 16 rows however large a group is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.llm.text import saved

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: What every node carries: its tree, the leaves of that tree, the leaf ranks it covers, its digest, the
#: joined digests of its children, and, for a leaf, the row it stands for.
NODE = ("tree", "size", "lo", "hi", "digest", "children", "row")


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 (hex) of the values, each as byte count, ``:`` and value, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Leaves of the trees that the column ``tree`` names: ``rows`` with their rank among ``order`` as interval.

    The rows are sorted over all tasks.  A tree's part in each task is counted, and the counts of
    the tasks before give the rank there, so a tree of any size is spread over many tasks.
    """
    keys = ["tree", *order]
    laid = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("at", F.monotonically_increasing_id()), "manifest-leaves").withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = laid.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts = saved(parts.select("tree", "task", F.sum("n").over(tree).alias("size"),
                               (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift")), "manifest-parts")
    rank = F.col("at") + F.col("shift")
    return laid.join(parts, ["tree", "task"]).select(
        "tree", "size", rank.alias("lo"), rank.alias("hi"), "digest", F.lit(None).cast("string").alias("children"), "row")


def grown(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level, leaves first; a tree ends at the level where one node covers it."""
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        runs = levels[-1].filter(F.col("size") > width).groupBy(
            "tree", "size", F.expr(f"lo div {width * FAN_OUT}").alias("block"))
        nodes = runs.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                         F.array_sort(F.collect_list(F.struct("lo", "digest")))["digest"].alias("parts"))
        nodes = nodes.withColumn("children", F.array_join("parts", "")).withColumn("digest", F.sha2("children", 256))
        levels.append(saved(nodes.withColumn("row", F.lit(None).cast(leaves.schema["row"].dataType)).select(*NODE), "manifest-level"))
        width *= FAN_OUT
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """The node that covers its whole tree, for every tree, with its ``level``."""
    return reduce(DataFrame.unionByName, (
        nodes.filter((F.col("lo") == 0) & (F.col("hi") == F.col("size") - 1)
                     & (F.col("size") > (FAN_OUT ** (level - 1) if level else 0))).withColumn("level", F.lit(level))
        for level, nodes in enumerate(levels)))


def descended(levels: list[DataFrame], heads: DataFrame) -> DataFrame:
    """All leaves with their ``path``, given the top node of each tree with its own.

    A path lists, from the leaf upwards, the digests ``left`` and ``right`` of the node within its
    parent.  Columns of ``heads`` beyond those of a node reach every leaf of its tree.
    """
    extra = [c for c in heads.columns if c not in (*NODE, "level", "path")]
    head = heads.select(*NODE, *extra, "path", "level")
    placed = head.filter(F.col("level") == len(levels) - 1).drop("level")
    for level in reversed(range(len(levels) - 1)):
        width = FAN_OUT ** level
        block = F.expr(f"lo div {width * FAN_OUT}")
        parents = placed.select("tree", block.alias("block"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                                F.col("children").alias("family"), *extra, F.col("path").alias("above"))
        inside = levels[level].filter(F.col("size") > width).withColumn("block", block).join(parents, ["tree", "block"]).filter(
            (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to")))
        before = f"64 * int((lo - from) div {width})"
        siblings = F.struct(F.expr(f"substring(family, 1, {before})").alias("left"),
                            F.expr(f"substring(family, {before} + 65)").alias("right"))
        placed = inside.select(*NODE, *extra, F.concat(F.array(siblings), "above").alias("path")).unionByName(
            head.filter(F.col("level") == level).drop("level"))
    return placed


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 (hex) of all sibling digests on a path, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def build_manifest(docs: DataFrame, key: str = "doc_id", group: str = "source", fields: tuple[str, ...] = FIELDS,
                   received: dict[str, str] | None = None) -> DataFrame:
    """One row per document: its key and group, ``leaf``, ``subroot``, ``root`` and ``path``.

    ``received`` maps fields to columns that hold them as another party received them; the digest
    of the row with these values is then added as ``received_leaf`` (else it equals ``leaf``).

    Groups are ordered by their UTF-8 bytes, NULL first, and rows by key, NULL first.  Rows that
    share a key are ordered by digest, so repeated rows are separate leaves.  NULL values differ from
    empty ones.  An empty table gives no rows, and other columns are ignored.
    """
    received = received or {}
    column = {name: F.col(f"`{name}`") for name in {key, group, *fields, *received.values()}}
    # A key that keeps the order of groups and is never NULL, as joins need it.
    tree = F.coalesce(F.concat(F.lit("+"), column[group].cast("string")), F.lit(""))
    rows = saved(docs.select(
        tree.alias("tree"), row_digest([column[f] for f in fields]).alias("digest"),
        F.struct(column[key].alias("key"), column[group].alias("group"),
                 row_digest([column[received.get(f, f)] for f in fields]).alias("received")).alias("row")), "manifest-rows")
    levels = grown(ranked(rows, ["row.key", "digest"]))

    # The subroots are the leaves of one more tree, whose rows are the nodes that they stand for.
    heads = saved(tops(levels), "manifest-subroots")
    groups = ranked(heads.select(F.lit("").alias("tree"), "digest", F.struct(*heads.columns).alias("row")), ["row.tree"])
    above = grown(groups)
    root = tops(above).withColumns({"root": F.col("digest"), "path": F.array().cast("array<struct<left:string,right:string>>")})
    placed = saved(descended(above, root).select("row.*", F.col("digest").alias("subroot"), "root", "path"), "manifest-groups")

    return descended(levels, placed).select(
        F.col("row.key").alias(key), F.col("row.group").alias(group), F.col("digest").alias("leaf"),
        F.col("row.received").alias("received_leaf"), "subroot", "root", "path")


def verified_rows(manifest: DataFrame) -> DataFrame:
    """``manifest`` with ``folded_root``, recomputed from the received rows, and whether it equals the root."""
    return manifest.withColumn("folded_root", folded(F.col("received_leaf"), F.col("path"))).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
