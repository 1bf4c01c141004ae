"""How the sources of each language differ in their words.

For every source, two reports: how far its word shares lie from those of each other source of its
language, and which words it uses more than the language as a whole.  A share is smoothed by one
occurrence a word and counted in whole billionths, so every figure is exact: with shares p and q,
the divergence of a word is ``floor((p - q)^2 / q)``.

Words with the same counts in a source and in its language diverge equally.  They are grouped into
cells by these two counts; divergence is computed and ranked by cell, and only cells that reach the
top are expanded to their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.llm.text import read_table, saved

#: Letters A-Z lower-cased, other letters and all non-ASCII bytes kept, the rest made spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))

#: Words a task holds before it passes their counts on.
HELD_WORDS = 300_000

#: Shares (words times sources) that a task compares at once.
COMPARED_SHARES = 2_000_000


def words_of(text: bytes) -> list[bytes]:
    """The runs of letters of a text."""
    return text.translate(LETTERS).split()


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and word, summed over many texts at a time."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in held.items():
            yield pa.RecordBatch.from_arrays([
                pa.repeat(lang, len(times)), pa.repeat(source, len(times)), pa.array(list(times), pa.binary()).cast(pa.string()),
                pa.array(list(times.values()), pa.int64()), pa.array([docs[w] for w in times], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        held.clear()

    size = 0
    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            times, docs = held.setdefault((lang, source), (Counter(), Counter()))
            before, words = len(times), words_of(text.as_py())
            times.update(words)
            docs.update(set(words))
            size += len(times) - before
            if size > HELD_WORDS:
                yield from passed_on()
                size = 0
    yield from passed_on()


def kept_terms(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """Per language, each word found in ``least_docs`` or more of its documents.

    ``docs`` has ``lang``, ``source`` and ``text`` without NULLs.  ``lang_n`` counts the word's
    occurrences in the language, ``by`` those in each source that has it.
    """
    counted = docs.select("lang", "source", "text").mapInArrow(_count_batches, "lang string, source string, term string, n long, docs long")
    # Both sums below share this one shuffle.
    sums = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = sums.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("by"))
    return terms.filter(F.col("docs") >= least_docs).drop("docs")


def group_sizes(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every source of every language: ``words`` counts its kept words, ``lang_words`` those of the
    language and ``vocabulary`` the different ones; zero where there are none."""
    words = terms.select("lang", F.inline("by")).groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_words"), F.count("*").alias("vocabulary"))
    return docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)


def share(n: str, words: str) -> Column:
    """The smoothed share of a word among ``words`` and the vocabulary, in billionths and at least 1."""
    return F.expr(f"1 + (1000000000BD * ({n} + 1)) div ({words} + vocabulary)")


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``share`` for arrays.  The billionths come in three steps, so that no product overflows."""
    whole, rest = np.divmod(n + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def source_distances(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each two sources of a language, the divergence of ``source`` from ``item`` over all kept words.

    The result has a row for every such pair, so the list of sources is small beside it and every
    task gets a copy.  Tasks sum over many words at once and pass on one row per pair.
    """
    known: dict[str, tuple[list[str], np.ndarray]] = {}
    for row in sizes.filter("vocabulary > 0").select("lang", "source", F.expr("words + vocabulary").alias("total")).toLocalIterator():
        known.setdefault(row["lang"], ([], []))
        known[row["lang"]][0].append(row["source"])
        known[row["lang"]][1].append(row["total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                sources, total = known[lang][0], np.array(known[lang][1], np.int64)
                by = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                names = pa.array(sources, pa.string())
                for start in range(0, len(by), step := max(1, COMPARED_SHARES // len(sources))):
                    part = by.slice(start, step)
                    n = np.zeros((len(part), len(sources)), np.int64)
                    held = part.flatten()
                    n[pc.list_parent_indices(part).to_numpy(), pc.index_in(held.field(0), names).to_numpy()] = held.field(1).to_numpy()
                    p = shares(n, total)
                    for at, source in enumerate(sources):
                        gap = p[:, at:at + 1] - p
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(sources)), pa.repeat(source, len(sources)), names, pa.array((gap * gap // p).sum(axis=0))],
                            names=["lang", "source", "item", "value"])

    sums = terms.select("lang", "by").mapInArrow(run, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    return pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])


def distinctive_terms(terms: DataFrame, sizes: DataFrame, top: int = 200) -> DataFrame:
    """The ``top`` words that each source uses more than its language, by divergence and then by UTF-8 bytes."""
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    rows = terms.select("lang", "term", "lang_n", F.inline("by"))
    cells = rows.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("held"))
    cells = cells.join(sizes, ["lang", "source"]).withColumns({"p": share("n", "words"), "q": share("lang_n", "lang_words")}).filter(
        "p > q").select("lang", "source", "n", "lang_n", "held", F.expr("(p - q) * (p - q) div q").alias("value"))

    # Equal values merge.  Each holds a word at least, so only the first ``top`` values can matter.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("held").alias("held")).withColumn(
        "nth", F.row_number().over(group)).filter(F.col("nth") <= top)
    before = F.sum("held").over(group.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("held")
    values = values.withColumn("before", before).filter(F.col("before") < top).select("lang", "source", "value", "before")

    chosen = cells.drop("held").join(values, ["lang", "source", "value"])
    nth = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    return rows.join(chosen, ["lang", "source", "n", "lang_n"]).withColumn("nth", nth).filter(F.col("nth") <= top).withColumn(
        "rank", (F.col("before") + F.col("nth")).cast("int")).filter(F.col("rank") <= top).select(
        "lang", "source", F.col("term").alias("item"), "value", "rank")


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 3,
                  top: int = 200) -> DataFrame:
    """Both reports: ``part`` is ``pair`` (``item`` is another source) or ``term`` (``item`` is a word).

    NULL texts, languages and sources count as empty ones.  Sources without kept words still have
    rows in ``pair``; without any kept word in the language their values are 0.  Repeated rows
    count as separate documents.  An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    terms = saved(kept_terms(docs, least_docs), "divergence-terms")
    sizes = saved(group_sizes(docs, terms), "divergence-sizes")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = source_distances(terms, sizes).withColumn("rank", rank)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        distinctive_terms(terms, sizes, top).withColumn("part", F.lit("term")).select(*columns))


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the words of all sources over every document."""
    return audit_sources(read_table(spark, root, "documents"))
