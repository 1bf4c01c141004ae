"""Benchmark decontamination by templates.

Numbers, names and units become typed placeholders, so that a question asked again with other
values has the same template.  Documents' five-token template windows are joined with those of the
benchmark by hash.  The values that stood in the placeholders are then compared: a leaked
question replaces each value by the same other value throughout.  A document may ask a question
several times, so this is judged for each place where it stands.

Items without a window of enough plain words are found as they are, by a hash of all their words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.repeated_passages import BASE, powers, room
from wxlake.llm.text import read_table
from wxlake.session import checkpoint_root

WINDOW, LEAST_LITERALS = 5, 3
NUMBER = re.compile(r"[^\w\s]*\d[\d.,:/]*\W*")
UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce
    ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours
    day days week weeks month months year years meter meters metre metres kilometer kilometers percent dollar dollars
    euro euros cent cents degree degrees kmh mph watt watts volt volts""".split())
EDGES = ".,;:!?\"'()[]{}«»¿¡…|*#%&$"
LINE = "\0"
#: What a token's code says in its lowest bits; the other bits are a hash of the plain word.
CAPITAL, CLOSES, IS_NUMBER, IS_UNIT, IS_LINE = (np.uint64(1 << b) for b in range(5))
KINDS = np.uint64(31)
NUM, NAME, UNIT = (np.uint64(n << 5) for n in (1, 2, 3))
#: Bits of the filter that tells which windows the benchmark may have; its size is fixed.
FILTER_BITS = 22
#: By how many tokens an occurrence may be shifted within itself; less than the shortest item's length.
SHIFT = WINDOW - 1


class Codes(dict):
    """The code of each token seen, at most ``remember`` of them at a time."""

    remember = 500_000

    def __missing__(self, token: str) -> int:
        if len(self) >= self.remember:
            self.clear()
        plain = token.strip(EDGES).lower()
        code = xxhash.xxh3_64_intdigest(plain) & ~31 | 1 << 40
        code |= token.lstrip(EDGES)[:1].isupper() * int(CAPITAL) | (token == LINE) * int(IS_LINE | CLOSES)
        code |= (token.rstrip("\"')]»")[-1:] in tuple(".!?:")) * int(CLOSES)
        code |= bool(NUMBER.fullmatch(token)) * int(IS_NUMBER) | (plain in UNITS) * int(IS_UNIT)
        self[token] = code
        return code


def template(text: str, codes: Codes) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The template's tokens, where each begins among the words, and the words.

    A name is a run of capitalised words that don't begin a sentence or line; a unit follows a number.
    """
    words = text.replace("\n", f" {LINE} ").split()
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    where = np.flatnonzero((code & IS_LINE) == 0)
    opens = np.ones(len(code), bool)
    opens[1:] = (code[:-1] & CLOSES) != 0
    code, opens = code[where], opens[where]
    number = (code & IS_NUMBER) != 0
    name = ((code & CAPITAL) != 0) & ~opens & ~number
    unit = (code & IS_UNIT) != 0
    unit[1:] &= number[:-1]
    unit[:1] = False
    out = np.where(number, NUM, np.where(unit, UNIT, np.where(name, NAME, code & ~KINDS)))
    first = np.ones(len(out), bool)
    first[1:] = ~(name[1:] & name[:-1])
    return out[first], where[first], words


def windows(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each window with enough plain words, and its first token's place."""
    n = max(len(tokens) - WINDOW + 1, 0)
    total, plain = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for i in range(WINDOW):
        own = tokens[i:i + n]
        total = (total + own) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        plain += own > UNIT
    at = np.flatnonzero(plain >= LEAST_LITERALS)
    return total[at], at


def slots(tokens: np.ndarray, where: np.ndarray, words: list[str], at: int) -> list[str]:
    """The values in a window's placeholders, in order."""
    ends = [*where[at + 1:at + WINDOW + 1].tolist(), len(words)]
    return [" ".join(w.strip(EDGES).lower() for w in words[where[k]:end] if w != LINE)
            for k, end in zip(range(at, at + WINDOW), ends) if tokens[k] <= UNIT]


def let_through(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The places of the hashes that the filter may have."""
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero(sieve[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))


def word_codes(text: str, codes: Codes) -> np.ndarray:
    """The text's plain words; punctuation that stands alone is none."""
    words = text.split()
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)) & ~KINDS
    return code[code != np.uint64(codes[""]) & ~KINDS]


def runs_of_words(code: np.ndarray, sizes: list[int]) -> np.ndarray:
    """A hash of each run of as many words as one of ``sizes``."""
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * powers(BASE, room(len(code)))[:len(code)], out=total[1:])
    back, out = powers(pow(BASE, -1, 1 << 64), room(len(code))), [np.zeros(0, np.uint64)]
    for size in sizes:
        if size <= len(code):
            x = (total[size:] - total[:-size]) * back[:len(code) - size + 1] + np.uint64(size)
            for _ in range(2):
                x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            out.append(x ^ (x >> np.uint64(32)))
    return np.concatenate(out)


def whole_texts(texts: DataFrame, sizes: list[int] | None = None, known: np.ndarray | None = None) -> DataFrame:
    """``id, window, size``: a hash of all words of each text that has no template window.

    With ``sizes``, the texts' runs of so many words that ``known`` lets through instead.
    ``size`` is the text's number of words.
    """
    kind = texts.schema["id"].dataType.simpleString()
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sieve = Codes(), shared.value
        for batch in batches:
            ids, found, lengths = [], [np.zeros(0, np.uint64)], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                code = word_codes(text, codes)
                if sizes is None:
                    whole = len(code) and not len(windows(template(text, codes)[0])[0])
                    hashes = runs_of_words(code, [len(code)] if whole else [])
                else:
                    hashes = np.unique(runs_of_words(code, sizes))
                    hashes = hashes[let_through(sieve, hashes)]
                ids += [row] * len(hashes)
                lengths += [len(code)] * len(hashes)
                found.append(hashes)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(np.concatenate(found).view(np.int64)),
                                              pa.array(lengths, pa.int64())], names=["id", "window", "size"])

    return texts.filter("text IS NOT NULL").select("id", "text").mapInArrow(run, f"id {kind}, window long, size long")


def template_windows(texts: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """``id, window, place, slots`` for each template window of ``id, text``; only those ``known`` lets through."""
    kind = texts.schema["id"].dataType.simpleString()
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sieve = Codes(), shared.value
        for batch in batches:
            ids, found, places, values = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                tokens, where, words = template(text, codes)
                hashes, at = windows(tokens)
                if sieve is not None:
                    hit = let_through(sieve, hashes)
                    hashes, at = hashes[hit], at[hit]
                ids += [row] * len(at)
                found.append(hashes.view(np.int64))
                places += at.tolist()
                values += [slots(tokens, where, words, k) for k in at.tolist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(ids, pa.int64())), pa.array(np.concatenate(found or [np.zeros(0, np.int64)])),
                pa.array(places, pa.int64()), pa.array(values, pa.list_(pa.string()))], names=["id", "window", "place", "slots"])

    return texts.filter("text IS NOT NULL").select("id", "text").mapInArrow(
        run, f"id {kind}, window long, place long, slots array<string>")


def window_filter(items: DataFrame) -> np.ndarray:
    """One bit per possible window prefix, set if the benchmark has it: always 2**FILTER_BITS bits."""
    rows = (items.withColumn("place", F.shiftrightunsigned("window", 64 - FILTER_BITS))
            .selectExpr("place >> 6 AS word", "1L << int(place & 63) AS bit")
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).collect())
    sieve = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in rows:
        sieve[row.word] = row.bits
    return sieve.view(np.uint64)


def best_agreement(matches: list[dict]) -> tuple[int, bool]:
    """The best agreement of one occurrence, or of all matches together, as an edited copy may be spread out."""
    aligned: dict[int, list[dict]] = defaultdict(list)
    for match in matches:
        aligned[match["place"] - match["item_place"]].append(match)
    found = [agreement(matches)]
    if len(aligned) > 1:
        found += [agreement([m for k in range(at, at + SHIFT + 1) for m in aligned.get(k, ())]) for at in list(aligned)]
    return max(found)


def agreement(matches: list[dict]) -> tuple[int, bool]:
    """How many of an item's windows match with values replaced alike throughout, and whether none changed."""
    votes: dict[str, Counter] = defaultdict(Counter)
    for match in matches:
        for ours, theirs in zip(match["asked"], match["slots"]):
            votes[ours][theirs] += 1
    chosen = {ours: max(seen.items(), key=lambda x: (x[1], x[0] == ours, x[0]))[0] for ours, seen in votes.items()}
    fitting = {m["item_place"] for m in matches if all(chosen[a] == b for a, b in zip(m["asked"], m["slots"]))}
    return len(fitting), all(a == b for a, b in chosen.items())


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, matched_windows, item_windows, verbatim`` for each item that a document leaks.

    A document leaks an item if it has at least ``share`` of the item's template windows with
    consistently replaced values; ``verbatim`` tells that no value was replaced.  NULL and empty
    texts leak nothing.  Items of fewer than five tokens, or mostly placeholders, have no template
    window; they count as one, which a document has if it holds all their words in a row.  Repeated rows of a document or item count once; rows without an id are one.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(f"`{item}`").alias("id"), F.col(f"`{item_text}`").alias("text"))
    texts = docs.select(F.col(f"`{doc}`").alias("id"), F.col(f"`{text}`").alias("text"))
    asked = template_windows(items).select(
        F.col("id").alias("item_id"), "window", F.col("place").alias("item_place"), F.col("slots").alias("asked")).distinct().checkpoint()
    sizes = asked.groupBy("item_id").agg(F.countDistinct("item_place").alias("item_windows"))
    found = template_windows(texts, window_filter(asked))

    @F.arrow_udf("struct<matched_windows: long, verbatim: boolean>")
    def judged(column):
        rows = [best_agreement(m) for m in column.to_pylist()]
        return pa.array([{"matched_windows": n, "verbatim": same} for n, same in rows],
                        pa.struct([("matched_windows", pa.int64()), ("verbatim", pa.bool_())]))

    pairs = (found.join(asked, "window").groupBy(F.col("id").alias("doc_id"), "item_id")
             .agg(F.collect_set(F.struct("item_place", "place", "asked", "slots")).alias("matches"))
             .join(sizes, "item_id").filter(F.size("matches") >= share * F.col("item_windows"))
             .withColumn("found", judged("matches")))
    leaks = (pairs.select("doc_id", "item_id", "found.matched_windows", "item_windows", "found.verbatim")
             .filter(F.col("matched_windows") >= share * F.col("item_windows")))
    whole = whole_texts(items).distinct().checkpoint()
    sizes = [r["size"] for r in whole.select("size").distinct().collect()]
    if not sizes:
        return leaks
    one = F.lit(1).cast("long")
    return leaks.unionByName(
        whole_texts(texts, sizes, window_filter(whole)).select(F.col("id").alias("doc_id"), "window")
        .join(whole.select(F.col("id").alias("item_id"), "window"), "window").select("doc_id", "item_id").distinct()
        .select("doc_id", "item_id", one.alias("matched_windows"), one.alias("item_windows"), F.lit(True).alias("verbatim")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that leak an item; those without an id stay."""
    leaking = find_leaks(docs, benchmark, doc, text).select(F.col("doc_id").alias(doc)).distinct()
    return docs.join(leaking, doc, "left_anti").select(*docs.columns)


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it leaks."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
