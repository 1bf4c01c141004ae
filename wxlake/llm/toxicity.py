"""Toxicity scores that see through disguised spelling.

Words written with look-alike symbols, spaced-out letters or repeated letters are read as a noisy
copy of a plain word.  Each character offers several readings; the Viterbi path through that
lattice, under a character trigram model of plain words, is the restored word.  A word with one
reading is left as it is.  A lexicon of word beginnings typical of toxic texts and a logistic
model over a text's hits then score the restored text.  The lexicon also settles what spelling can't
tell: where words begin in a run of spaced-out letters, and whether a mark at a word's end is a letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.text import fresh, map_texts, read_table, saved
from wxlake.session import checkpoint_root

#: Letters that each look-alike character can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a",
              "$": "s", "!": "il", "|": "li", "+": "t", "(": "c", "€": "e"}
#: Characters put between letters to break a word up.
FILLERS = "._-*~'^"
EDGE = "\x02"
#: Log-probabilities of the disguises.
SWAPPED, LITERAL, DROPPED, MERGED = -1.5, -9.0, -1.0, -0.7

SPACED = re.compile(r"(?<!\S)[^\W_](?:[ ._*-]+(?:[^\W_]|[@$!|+])){2,}(?!\S)")
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0134578@$!|+(€9]|.*[^\W_][._\-*~^]+[^\W_]|.*([^\W\d_])\1\1)", re.S)
TRIPLED = re.compile(r"(.)\1\1", re.S)
#: Marks around words, and those of them that can't be a letter.
STRIP = " \t\n.,;:!?\"'()[]{}<>#*%&$|-_~^+=/\\`…«»¿¡"
MARKS = "".join(c for c in STRIP if c not in LOOKALIKES)
LONGEST_WORD = 64
#: Sizes of the word beginnings that stand for a word.
BEGINNINGS = range(4, 9)


@dataclass
class Model:
    """What is learnt: the spelling model, weights of word beginnings, and the logistic weights."""

    trigrams: dict[str, float] = field(default_factory=dict)
    floor: float = -9.0
    lexicon: dict[str, float] = field(default_factory=dict)
    weights: list[float] = field(default_factory=lambda: [-30.0, 0.0, 0.0, 0.0])


def restore_word(word: str, model: Model, after: str = EDGE * 2, end: str = EDGE) -> str:
    """The likeliest plain word behind ``word``, by Viterbi over the lattice of its readings.

    ``after`` are the two letters before it and ``end`` what follows, if it is part of a longer one.
    """
    step, floor = model.trigrams.get, model.floor
    best: dict[str, tuple[float, tuple | None]] = {after: (0.0, None)}
    before = ""
    for char in word:
        readings = [(letter, SWAPPED) for letter in LOOKALIKES.get(char, "")]
        readings.append((char, 0.0 if char.isalpha() else LITERAL))
        reached: dict[str, tuple[float, tuple | None]] = {}
        for state, (score, path) in best.items():
            if char in FILLERS or char.isspace():
                reached[state] = max(reached.get(state, (-math.inf, None)), (score + DROPPED, path), key=lambda x: x[0])
            elif char == before:
                reached[state] = max(reached.get(state, (-math.inf, None)), (score + MERGED, path), key=lambda x: x[0])
            for letter, cost in readings:
                if letter.isspace():
                    continue
                total = score + cost + (step(state + letter, floor) if letter.isalpha() else 0.0)
                to = state[1] + letter
                if total > reached.get(to, (-math.inf, None))[0]:
                    reached[to] = (total, (path, letter))
        best, before = reached, char
    _, path = max(((score + (step(state + end, floor) if end else 0.0), path) for state, (score, path) in best.items()), key=lambda x: x[0])
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


class Restorer:
    """Restores words, remembering the ones seen by this task."""

    def __init__(self, model: Model, remember: int = 200_000):
        self.model, self.seen, self.remember = model, {}, remember

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a text from ``joined``."""
        found = {w.strip(MARKS) for w in set(text.split())}
        plain = set(filter(str.isalpha, found))
        if any(c * 3 in text for c in set(text) if c.isalpha()):
            plain = {w for w in plain if not TRIPLED.search(w)}
        return plain | {self.word(w) for w in found - plain}

    def word(self, word: str) -> str:
        """A mark at the word's ends is read as a letter only if that gives a word of the lexicon."""
        plain, whole = word.strip(STRIP), word.strip(MARKS)
        restored = self.letters(plain)
        if plain and plain != whole and not self.listed(restored):
            other = self.letters(whole)
            return other if self.listed(other) else restored
        return restored

    def listed(self, word: str) -> bool:
        return any(unit in self.model.lexicon for unit in beginnings(word))

    def letters(self, word: str) -> str:
        if word.isalpha() and not (len(word) > 3 and TRIPLED.search(word)):
            return word
        if not DISGUISED.match(word):
            return word
        if word not in self.seen:
            if len(self.seen) >= self.remember:
                self.seen.clear()
            parts = [word[i:i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]
            self.seen[word] = "".join(restore_word(p, self.model) for p in parts)
        return self.seen[word]

    def run(self, run: str) -> str:
        """The words behind a run of spaced-out letters: one begins wherever the lexicon has one."""
        letters, parts = "", range(0, len(run), 4 * LONGEST_WORD)
        for i in parts:
            letters += restore_word(run[i:i + 4 * LONGEST_WORD], self.model, (EDGE * 2 + letters)[-2:], EDGE if i == parts[-1] else "")
        out, at, begun = [], 0, 0
        while at < len(letters):
            size = next((n for n in reversed(BEGINNINGS) if at + n <= len(letters) and letters[at:at + n] in self.model.lexicon), 0)
            if size and at > begun:
                out.append(letters[begun:at])
                begun = at
            at += size or 1
        return " ".join([*out, letters[begun:]])

    def joined(self, text: str) -> str:
        """The lower-cased text with spaced-out words closed up."""
        return SPACED.sub(lambda m: self.run(m[0]), text.lower())

    def text(self, text: str) -> str:
        """The whole restored text."""
        return re.sub(r"\S+", lambda m: self.word(m[0]), self.joined(text))


def beginnings(word: str) -> list[str]:
    """The units a word is looked up by: itself and its first four to eight letters."""
    return [word, *(word[:n] for n in BEGINNINGS if n < len(word))]


def evidence(words: set[str], heads: set[str], weigh: Callable[[str], float]) -> list[float]:
    """Constant, strongest unit, log of the summed weights, and hits for each root of the words.

    Only words that begin with one of ``heads``, as all units do, are weighed.
    """
    hits = [weight for w in words if w[:BEGINNINGS[0]] in heads and (weight := weigh(w))]
    return [1.0, max(hits, default=0.0), math.log1p(math.fsum(hits)), len(hits) / math.sqrt(len(words) or 1)]


def fit_logistic(rows: DataFrame, size: int, ridge: float = 1.0) -> list[float]:
    """Weights of a logistic regression of ``toxic`` on the ``size`` numbers in ``hits``, by Newton steps to its optimum.

    Each step adds up the slope and curvature of all rows where they lie.
    """
    x = [F.col("hits")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    weights, before = np.zeros(size), None
    while before is None or np.abs(weights - before).max() > 1e-6:
        before = weights
        logit = sum((v * float(w) for v, w in zip(x, weights)), F.lit(0.0))
        share = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), logit))))
        sums = rows.withColumn("share", share).agg(
            *(F.sum((F.col("share") - F.col("toxic")) * v) for v in x),
            *(F.sum(F.col("share") * (1 - F.col("share")) * x[i] * x[j]) for i, j in pairs)).first()
        slope, curve = np.array(sums[:size]) + ridge * weights, ridge * np.eye(size)
        for (i, j), total in zip(pairs, sums[size:]):
            curve[i, j] += total
            curve[j, i] = curve[i, j]
        move = np.linalg.solve(curve, slope)
        weights = weights - move / max(1.0, np.abs(move).max())
    return weights.tolist()


def plain_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the distinct plain words of each text, sorted and joined by spaces."""

    def words(raw: bytes) -> tuple[str]:
        found = {t.strip(STRIP) for t in set(raw.decode("utf-8", "replace").lower().split())}
        return (" ".join(sorted(w for w in found if w.isalpha() and len(w) <= LONGEST_WORD)),)

    return map_texts(docs, "text", ["doc_id"], {"words": "string"}, lambda: words)


def units_by_label(rows: DataFrame) -> DataFrame:
    """How many toxic and other texts of ``rows`` hold each unit, and the trigrams of their words.

    ``rows`` has the ``words`` of each text, as ``plain_words`` gives them, and whether it is ``toxic``.
    """

    def tally(units: pa.Array, at: np.ndarray, toxic: np.ndarray) -> pa.RecordBatch:
        every = np.bincount(at, minlength=len(units))
        bad = np.bincount(at[toxic], minlength=len(units))
        used = every > 0
        return pa.RecordBatch.from_arrays(
            [units.filter(pa.array(used)), pa.array(np.zeros(used.sum(), bool)), pa.array(bad[used]), pa.array((every - bad)[used])],
            names=["unit", "spelling", "toxic", "other"])

    def count(batches):
        for batch in batches:
            lists = pc.split_pattern(batch.column(0), " ")
            text, words = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).dictionary_encode()
            at, names = words.indices.to_numpy(), words.dictionary
            size, toxic = pc.utf8_length(names).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)[text]
            whole = (size > 0) & ((size < BEGINNINGS[0]) | (size > BEGINNINGS[-1]))
            yield tally(names, at[whole[at]], toxic[whole[at]])
            for n in BEGINNINGS:
                begun = size[at] >= n
                starts = pc.utf8_slice_codeunits(names, 0, n).dictionary_encode()
                unit, own = starts.indices.to_numpy()[at[begun]], text[begun]
                # A text's words are sorted, so those with the same beginning follow each other.
                first = np.ones(len(unit), bool)
                first[1:] = (unit[1:] != unit[:-1]) | (own[1:] != own[:-1])
                yield tally(starts.dictionary, unit[first], toxic[begun][first])
            padded = pc.binary_join_element_wise(EDGE * 2, names, EDGE, "")
            parts = [pc.utf8_slice_codeunits(padded.filter(pa.array((size > 0) & (size >= i))), i, i + 3) for i in range(size.max(initial=0) + 1)]
            times = pa.chunked_array(parts, pa.string()).value_counts()
            yield pa.RecordBatch.from_arrays(
                [times.field(0), pa.array(np.ones(len(times), bool)), times.field(1), pa.array(np.zeros(len(times), np.int64))],
                names=["unit", "spelling", "toxic", "other"])

    counted = rows.select("words", "toxic").mapInArrow(count, "unit string, spelling boolean, toxic long, other long")
    return counted.groupBy("unit", "spelling").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn(docs: DataFrame, labels: DataFrame, learnable: Column) -> Model:
    """Fit a model on all labelled documents for which ``learnable`` holds.

    A fifth of them, by hash of the id, fits the logistic weights; the others give the spelling
    model and the lexicon, which keeps the units that are significantly more frequent in toxic
    texts.  Labels meet only the plain words of a text or its evidence, never the text, and only the
    spelling model and the lexicon are gathered.  Without toxic or without other examples every score is near zero or the share of toxic ones.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.filter(learnable)
    rows = docs.filter("text IS NOT NULL").select("doc_id", "text").filter(learnable)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(5))
    # The labels grow with the documents, so they are never sent whole to every task.
    marked = plain_words(rows.filter(fold > 0)).join(known.hint("shuffle_hash"), "doc_id")
    counts = units_by_label(marked.select("words", (F.col("toxic").cast("int") != 0).alias("toxic"))).checkpoint()
    seen = {bool(r.toxic): r["n"] for r in known.filter(fold > 0).groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    positive, negative = seen.get(True, 0) or 1, seen.get(False, 0) or 1
    model = Model()
    spelt = counts.filter("spelling").toPandas()
    ways = Counter()
    for unit, times in zip(spelt["unit"], spelt["toxic"]):
        ways[unit[:2]] += int(times)
    model.trigrams = {u: math.log((int(t) + 0.1) / (ways[u[:2]] + 3.0)) for u, t in zip(spelt["unit"], spelt["toxic"])}
    odds = F.log((F.col("toxic") + 0.1) / positive) - F.log((F.col("other") + 0.5) / negative)
    expected = (F.col("toxic") + F.col("other")) * (positive / (positive + negative))
    found = (counts.filter("NOT spelling").withColumn("weight", odds)
             .filter((F.col("toxic") >= 4) & (F.col("toxic") - expected > 4 * F.sqrt(expected)) & (F.col("weight") > 1.5))
             .select("unit", "weight").toPandas())
    model.lexicon = dict(zip(found["unit"], found["weight"]))
    scored = saved(hits(rows.filter(fold == 0), model, ["doc_id"]).join(known, "doc_id").select("toxic", "hits"), "toxicity")
    if scored.select("toxic").distinct().count() == 2:
        model.weights = fit_logistic(scored, len(model.weights))
    return model


def hits(docs: DataFrame, model: Model, keep: list[str], text: str = "text", name: str = "hits") -> DataFrame:
    """The evidence in each restored text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own, lexicon = Restorer(shared.value), shared.value.lexicon
        heads = {unit[:BEGINNINGS[0]] for unit in lexicon}
        weigh = lru_cache(100_000)(lambda word: max(lexicon.get(unit, 0.0) for unit in beginnings(word)))

        def score(raw: bytes) -> tuple[list[float]]:
            return (evidence(own.words(own.joined(raw.decode("utf-8", "replace"))) - {""}, heads, weigh),)

        return score

    return map_texts(docs, text, keep, {name: "doubles"}, make)


def probability(found: str, model: Model) -> Column:
    logit = sum((F.col(found)[i] * w for i, w in enumerate(model.weights)), F.lit(0.0))
    return 1 / (1 + F.exp(-logit))


def score_toxicity(docs: DataFrame, model: Model, score: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the probability that each whole text is toxic.

    NULL and empty texts are scored as texts without evidence; repeated rows stay repeated.
    """
    found = fresh(docs, "hits")
    return (hits(docs, model, docs.columns, name=found)
            .withColumn(fresh(docs, score), probability(found, model)).drop(found))


def part(doc: str, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc).cast("string").cast("binary")) % parts


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents whose probability of being toxic is below ``limit``."""
    checkpoint_root(docs.sparkSession)
    model = learn(docs, labels, part("doc_id", 5) != 0)
    score = fresh(docs, "toxicity")
    return score_toxicity(docs, model, score).filter(F.col(score) < limit).select(*docs.columns)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; labels of one fold in five are never learnt from."""
    checkpoint_root(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, root, "labels"), part("doc_id", 5) != 0)
    scored = hits(docs, model, ["doc_id"]).withColumn("score", probability("hits", model))
    return scored.select("doc_id", (part("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
