"""Removal of long byte strings that occur more than once in the corpus.

Equal strings must meet in one place without sending every suffix of the corpus there.  Each
window of ``SPAN`` bytes is therefore keyed by its smallest gram of ``GRAM`` bytes, by hash: equal
windows have equal keys, at the same place inside them.  Neighbouring windows with one key form a
segment.  Segments that occur twice as a whole are settled by counting.  The others with a common
key are compared as a suffix array: a mergesort of suffixes, where a binary search over prefix
polynomial hashes finds how far two suffixes agree, checked on the bytes themselves.  In sorted
order the longest agreement of a suffix is with a neighbour.  Where very many segments share a key,
they are first parted by where they differ from one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key, lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.llm.text import fresh, read_table, saved
from wxlake.session import checkpoint_root

SPAN, GRAM = 400, 100
#: Windows handled at a time, so that memory is bounded for texts of any length.
BLOCK = 1 << 20
#: An odd base and its inverse modulo 2**64, for hashes of all grams at once.
BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 31) - 1)
WORD = (1 << 64) - 1
#: Two hashes that identify a text.
TEXT_ID = ["text_a", "text_b"]


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def power_list(size: int) -> list[int]:
    return powers(BASE, size).tolist()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes, modulo 2**64."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, room(len(data)))[:len(data)], out=total[1:])
    return total


def room(size: int) -> int:
    """A size from a short list of powers of two, so that tables of powers are shared."""
    return max(1 << size.bit_length(), 1 << 12)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A well-mixed hash of the ``gram`` bytes from each position on."""
    total = prefix_hashes(data)
    x = (total[gram:] - total[:-gram]) * powers(pow(BASE, -1, 1 << 64), room(len(data)))[:len(total) - gram]
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def segments(text: bytes, span: int, gram: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(key, content, start, windows, anchor)`` of each segment of a text.

    The segment's windows start at ``start`` and the positions after it; ``anchor`` is how far
    behind ``start`` their common smallest gram lies; ``content`` identifies all of this.
    """
    for base in range(0, len(text) - span + 1, BLOCK):
        own = text[base:base + BLOCK + span - 1]
        grams = gram_hashes(np.frombuffer(own, np.uint8), gram)
        # The leftmost smallest gram of each window: hash in the high bits, position in the low.
        least, width, wanted = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), 1, span - gram + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least & PLACE).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
        ends = np.concatenate((starts[1:], [len(anchors)]))
        at = anchors[starts]
        for key, a, n, anchor in zip(grams[at].view(np.int64).tolist(), starts.tolist(), (ends - starts).tolist(),
                                     (at - starts).tolist()):
            content = xxhash.xxh3_64_intdigest(own[a:a + n - 1 + span], n << 32 | anchor)
            yield key, content - (1 << 63), base + a, n, anchor


def agreeing(s: bytes, t: bytes) -> int:
    """How many bytes two strings share from their start on."""
    return len(s) if s == t else next((n for n, (p, q) in enumerate(zip(s, t)) if p != q), min(len(s), len(t)))


class Suffixes:
    """Segments around a common gram, compared by prefix hashes."""

    def __init__(self, texts: list[bytes], anchors: list[int], span: int):
        self.texts, self.anchors, self.span = texts, anchors, span
        joined = b"".join(texts)
        self.begin = list(accumulate(map(len, texts), initial=0))
        self.hashes = prefix_hashes(np.frombuffer(joined, np.uint8)).tolist()
        self.power = power_list(room(len(joined)))

    def equal(self, x: int, y: int, size: int) -> bool:
        """Whether the hashes of ``size`` bytes from two places of the joined texts are equal."""
        if x > y:
            x, y = y, x
        h = self.hashes
        return not ((h[x + size] - h[x]) * self.power[y - x] - h[y + size] + h[y]) & WORD

    def right(self, i: int, j: int, depth: int) -> int:
        """How many bytes agree from ``depth`` bytes before the anchors on."""
        x, y = self.anchors[i] - depth, self.anchors[j] - depth
        low, high = 0, min(len(self.texts[i]) - x, len(self.texts[j]) - y)
        while low < high:
            mid = (low + high + 1) // 2
            if self.equal(self.begin[i] + x, self.begin[j] + y, mid):
                low = mid
            else:
                high = mid - 1
        return agreeing(self.texts[i][x:x + low], self.texts[j][y:y + low])

    def left(self, i: int, j: int) -> int:
        """How many bytes before the anchors agree."""
        x, y = self.anchors[i], self.anchors[j]
        low, high = 0, min(x, y)
        while low < high:
            mid = (low + high + 1) // 2
            if self.equal(self.begin[i] + x - mid, self.begin[j] + y - mid, mid):
                low = mid
            else:
                high = mid - 1
        return agreeing(self.texts[i][x - low:x][::-1], self.texts[j][y - low:y][::-1])

    def ordered(self, members: list[int], agree, byte) -> tuple[list[int], list[int]]:
        """``members`` sorted by their suffixes, and the agreement of each with the next."""
        def compare(i: int, j: int) -> int:
            n = agree(i, j)
            return byte(i, n) - byte(j, n)

        order = sorted(members, key=cmp_to_key(compare))
        return order, [agree(i, j) for i, j in zip(order, order[1:])]

    def repeated(self) -> Iterator[tuple[int, int, int]]:
        """``(segment, first, last)``: starts within a segment whose window another one has too.

        Two segments share a window only as far to the left as they agree there.  Those
        agreements are minima of neighbours' in backward order, so only these depths need sorting.
        """
        def before(i: int, n: int) -> int:
            return self.texts[i][self.anchors[i] - 1 - n] if n < self.anchors[i] else -1

        order, agree = self.ordered(list(range(len(self.texts))), self.left, before)
        reach = dict.fromkeys(order, 0)
        for i, j, n in zip(order, order[1:], agree):
            reach[i], reach[j] = max(reach[i], n), max(reach[j], n)
        for depth in sorted(set(agree)):
            def after(i: int, n: int, depth: int = depth) -> int:
                at = self.anchors[i] - depth + n
                return self.texts[i][at] if at < len(self.texts[i]) else -1

            rows, same = self.ordered([i for i in order if reach[i] >= depth],
                                      lambda i, j, depth=depth: self.right(i, j, depth), after)
            for i, j, n in zip(rows, rows[1:], same):
                if n >= self.span:
                    for k in (i, j):
                        first = self.anchors[k] - depth
                        yield k, first, first + n - self.span


RANGES = "key long, content long, first long, last long"


def compared(parts: DataFrame, span: int) -> DataFrame:
    """Repeated starts of segments, each group's segments sorted together in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle() -> pa.RecordBatch:
            names = list(members)
            both = Suffixes([members[n][0] for n in names], [members[n][1] for n in names], span)
            skipped = [members[n][2] for n in names]
            found = {(*names[i], skipped[i] + first, skipped[i] + last) for i, first, last in both.repeated()} if len(members) > 1 else ()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or
                                              [pa.array([], pa.int64())] * 4, names=["key", "content", "first", "last"])

        group, members = None, {}
        for batch in batches:
            for g, key, content, anchor, data, skipped in zip(*(c.to_pylist() for c in batch.columns)):
                if g != group:
                    if len(members) > 1:
                        yield settle()
                    group, members = g, {}
                members[key, content] = (data, anchor, skipped)
        yield settle()

    return (parts.select("group", "key", "content", "anchor", "data", "skipped").repartition("group").sortWithinPartitions("group")
            .mapInArrow(run, RANGES))


def counterpart(agree):
    """A column function: how many bytes two columns of strings share, as ``agree`` counts them."""
    return F.arrow_udf(lambda s, t: pa.array(map(agree, s.to_pylist(), t.to_pylist()), pa.int32()), T.IntegerType())


same_start = counterpart(agreeing)
same_end = counterpart(lambda s, t: agreeing(s[::-1], t[::-1]))


def parted(parts: DataFrame, span: int, gram: int, together: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Groups of at most ``together`` segments for those of larger groups, and the ranges found on the way.

    All segments of a group share some bytes, at first their gram, and only windows around these
    are sought.  One segment of a crowded group is its model.  A window that agrees with the model is
    repeated, so all of these make one range.  Any other window reaches the byte where its segment first differs from
    the model, on the left or else on the right.  Segments that differ at the same place by the same byte
    share all bytes up to it, and form a new group.  So a passage that many texts share is settled at once,
    and each window is sought in one group.
    """
    small, found = [], []
    rows = parts.select("key", "content", F.col("key").alias("group"), "data", F.col("anchor").cast("int").alias("anchor"),
                        F.lit(gram).alias("shared"), F.lit(0).alias("skipped"))
    while True:
        # The draw is random, so that a model is likely to be like many others.  Few groups are crowded, so this list is short.
        crowded = saved(rows.groupBy("group").agg(F.count("*").alias("members"), F.min(F.struct(
            F.xxhash64("content"), "content", "data", "anchor", "skipped")).alias("model")).filter(F.col("members") > together), "passages")
        small.append(rows.join(crowded, "group", "left_anti"))
        if crowded.isEmpty():
            return small, found
        end, model_end = F.col("anchor") + F.col("shared"), F.col("model.anchor") + F.col("shared")
        beside = saved(rows.join(crowded, "group").withColumns({
            "left": same_end(F.substring("data", F.lit(1), F.col("anchor")), F.substring("model.data", F.lit(1), F.col("model.anchor"))),
            "right": same_start(F.substring("data", end + 1, F.octet_length("data")),
                                F.substring("model.data", model_end + 1, F.octet_length("model.data")))}), "passages")
        more = F.col("left") + F.col("shared") + F.col("right") - span
        ranges = F.array(*(F.struct(F.col(f"{of}content").alias("content"), (F.col(f"{of}skipped") + F.col(f"{of}anchor") - F.col("left"))
                                    .cast("long").alias("first")) for of in ("", "model.")))
        found.append(beside.filter((F.col("content") != F.col("model.content")) & (more >= 0))
                     .select("key", F.explode(ranges).alias("range"), more.alias("more")).groupBy("key", "range")
                     .agg(F.max("more").alias("more")).select("key", "range.*", (F.col("range.first") + F.col("more")).alias("last")))
        first, last = F.col("anchor") - F.col("left"), end + F.col("right")
        sides = F.array(
            F.when(first > 0, F.struct(
                F.xxhash64("group", F.lit("left"), "left", F.substring("data", first, F.lit(1))).alias("group"),
                F.lit(0).alias("cut"), (first - 1).alias("from"), end.alias("to"))),
            F.when(last < F.octet_length("data"), F.struct(
                F.xxhash64("group", F.lit("right"), "right", F.substring("data", last + 1, F.lit(1))).alias("group"),
                first.alias("cut"), F.col("anchor").alias("from"), (last + 1).alias("to"))))
        # Bytes too far from the shared ones to be in a window with all of them are cut off.
        cut = F.greatest("side.cut", F.col("side.to") - span)
        rows = saved(beside.withColumn("side", F.explode(F.array_compact(sides))).select(
            "key", "content", "side.group", F.substring("data", cut + 1, F.col("side.from") + span - cut).alias("data"),
            (F.col("side.from") - cut).alias("anchor"), (F.col("side.to") - F.col("side.from")).alias("shared"),
            (F.col("skipped") + cut).alias("skipped")).filter(F.octet_length("data") >= span), "passages")


def repeated_spans(texts: DataFrame, span: int = SPAN, gram: int = GRAM, together: int = 1000) -> DataFrame:
    """Per text with repeats, ``TEXT_ID`` and ``spans``: start and length, packed as ``start << 32 | length``.

    ``texts`` holds ``TEXT_ID``, which rows with the same text share, and ``text``.  Up to
    ``together`` different segments of a key are sorted in one task.
    """
    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(2).cast(pa.binary())):
                own = list(segments(text.as_py(), span, gram))
                rows += [row] * len(own)
                found += own
            if rows:
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows),
                                                  *(pa.array(c, pa.int64()) for c in zip(*found))], names=names)

    names = [*TEXT_ID, "key", "content", "start", "windows", "anchor"]
    runs = saved(texts.filter(F.octet_length("text") >= span).select(*TEXT_ID, "text").mapInArrow(
        cut_up, ", ".join(f"{n} long" for n in names)), "passages")
    # Most keys occur once.  Counting the keys alone leaves little to carry any further.
    often = runs.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    runs = saved(runs.join(often, "key", "left_semi"), "passages")
    # All firsts come from one row, and any row with the content will do.
    classes = runs.groupBy("key", "content").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in (*TEXT_ID, "start", "windows", "anchor")))
    keys = classes.groupBy("key").agg(F.count("*").alias("classes"), F.min("copies").alias("least"))
    shared = saved(classes.join(keys.filter("classes > 1 OR least > 1"), "key"), "passages")

    wanted = (shared.filter("classes > 1 AND least = 1").groupBy(*TEXT_ID).agg(F.collect_list(
        F.struct("key", "content", "classes", "start", "windows", "anchor")).alias("parts")))
    # Copies of a text would give the same parts again, so one of them is enough.
    cut = (texts.join(wanted, TEXT_ID).select(F.encode("text", "UTF-8").alias("bytes"), F.explode("parts").alias("p"))
           .select("p.*", F.substring("bytes", F.col("p.start").cast("int") + 1,
                                      (F.col("p.windows") + span - 1).cast("int")).alias("data")))
    parts = saved(cut.groupBy("key", "content").agg(*(F.min(c).alias(c) for c in ("classes", "windows", "anchor", "data"))),
                  "passages")
    small, found = parted(parts.filter(F.col("classes") > together), span, gram, together)
    groups = reduce(DataFrame.unionByName, [df.select("group", "key", "content", "anchor", "data", "skipped") for df in (
        parts.filter(F.col("classes") <= together).withColumns({"group": F.col("key"), "skipped": F.lit(0)}), *small)])
    ranges = reduce(DataFrame.unionByName, found, compared(groups, span)).unionByName(shared.filter("copies > 1").select(
        "key", "content", F.lit(0).cast("long").alias("first"), (F.col("windows") - 1).alias("last")))
    start = F.col("start") + F.col("first")
    packed = F.shiftleft(start, 32) + (F.col("last") - F.col("first") + span)
    return (runs.join(ranges, ["key", "content"]).select(*TEXT_ID, packed.alias("span"))
            .groupBy(*TEXT_ID).agg(F.collect_set("span").alias("spans")))


def merged(spans: list[int] | None) -> list[tuple[int, int]]:
    """Maximal runs ``(start, end)`` of the packed spans."""
    out: list[tuple[int, int]] = []
    for packed in sorted(spans or ()):
        start, end = packed >> 32, (packed >> 32) + (packed & 0xFFFFFFFF)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(text: bytes, gone: list[tuple[int, int]]) -> bytes:
    return b"".join(text[a:b] for a, b in zip([0, *(e for _, e in gone)], [*(s for s, _ in gone), len(text)]))


def with_spans(docs: DataFrame, text: str, span: int) -> tuple[DataFrame, str]:
    """``docs`` with a column of the spans to remove, and that column's name."""
    checkpoint_root(docs.sparkSession)
    own, spans = [fresh(docs, c) for c in TEXT_ID], fresh(docs, "spans")
    value = F.col(f"`{text}`")
    marked = docs.withColumns({own[0]: F.xxhash64(value), own[1]: F.xxhash64(F.lit("second"), value)})
    found = repeated_spans(marked.select(*(F.col(o).alias(c) for o, c in zip(own, TEXT_ID)), value.alias("text")), span, span // 4)
    renamed = found.select(*(F.col(c).alias(o) for o, c in zip(own, TEXT_ID)), F.col("spans").alias(spans))
    return marked.join(renamed, own, "left"), spans


def drop_repeats(docs: DataFrame, text: str = "text", span: int = SPAN, words: int = 0) -> DataFrame:
    """``docs`` with every repeated passage of at least ``span`` bytes and ``words`` words cut out of its texts.

    Passages that touch or overlap count as one.
    A character that a cut goes through is removed.  NULL texts stay NULL; repeated rows repeat
    each other, so long ones lose all their text.
    """
    joined, spans = with_spans(docs, text, span)

    @F.arrow_udf("string")
    def cut(texts, gone):
        return pa.array([t if not g else cleaned(t.encode(), merged(g)) for t, g in zip(texts.to_pylist(), gone.to_pylist())],
                        pa.string())

    def cleaned(data: bytes, found: list[tuple[int, int]]) -> str:
        return without(data, [(s, e) for s, e in found if len(data[s:e].split()) >= words]).decode("utf-8", "ignore")

    return joined.withColumn(text, cut(F.col(f"`{text}`"), F.col(spans))).select(*docs.columns)


def repeat_report(docs: DataFrame, doc: str = "doc_id", text: str = "text", span: int = SPAN) -> DataFrame:
    """Per document: bytes, bytes removed, maximal removed runs, and a digest of what is kept.

    NULL texts count as empty.
    """
    joined, spans = with_spans(docs.select(F.col(f"`{doc}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), "text", span)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, g in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                t, gone = t or b"", merged(g)
                rows.append((len(t), sum(e - s for s, e in gone), len(gone), hashlib.sha256(without(t, gone)).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema[doc].dataType.simpleString()
    return joined.select("doc_id", "text", spans).mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of every document."""
    return repeat_report(read_table(spark, root, "documents"))
