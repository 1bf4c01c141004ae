"""Language identification, words first.

A known word counts by its log frequency in each language.  An unseen word falls back to its
longest known character n-grams: five letters, then four, down to single ones.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.text import map_texts, read_table
from wxlake.session import checkpoint_root

#: Runs of letters; very long ones, as in scripts without spaces, are taken in parts.
WORD = re.compile(r"[^\W\d_]{1,40}")
#: Occurrences from which a word or n-gram counts by itself; parts of rarer ones say more.
LEAST = 2
LONGEST_GRAM = 5
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """The lower-cased words, without signs such as ``²`` or ``½`` that patterns take for letters."""
    words = WORD.findall(text.lower())
    return words if all(map(str.isalpha, words)) else [w for word in words if (w := "".join(filter(str.isalpha, word)))]


def grams(word: str, size: int) -> list[str]:
    padded = f"_{word}_"
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def word_counts(rows: DataFrame) -> DataFrame:
    """How often each word occurs in each language."""

    def run(batches):
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            langs, words = zip(*seen) if seen else ((), ())
            out = pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.string()),
                                              pa.array(seen.values(), pa.int64())], names=["lang", "word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.update((lang, w) for w in words_of(text))
                if len(seen) > 500_000:
                    yield flush()
        yield flush()

    return (rows.select("lang", "text").mapInArrow(run, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


class Model:
    """Log frequencies per language of words and of n-grams, by length.

    Entries are kept as columns, which take little memory; tasks look them up in ``places``.
    """

    def __init__(self, counts: pa.Table):
        """From the ``lang``, ``word`` and ``n`` of each word in each language."""
        langs = counts["lang"].combine_chunks().dictionary_encode()
        self.langs = sorted(langs.dictionary.to_pylist())
        lang = np.array([self.langs.index(x) for x in langs.dictionary.to_pylist()], np.int64)[langs.indices.to_numpy()]
        words, n = counts["word"].combine_chunks(), counts["n"].to_numpy()
        self.tables = [self.table(words, lang, n)]
        padded = pc.binary_join_element_wise("_", words, "_", "")
        length = pc.utf8_length(padded).to_numpy()
        for size in range(1, LONGEST_GRAM + 1):
            parts = [np.flatnonzero(length >= end) for end in range(size, length.max(initial=size) + 1)]
            cut = [pc.utf8_slice_codeunits(padded.take(pa.array(rows)), at, at + size) for at, rows in enumerate(parts)]
            rows = np.concatenate(parts)
            self.tables.append(self.table(pa.concat_arrays(cut), lang[rows], n[rows]))

    def table(self, entries: pa.Array, lang: np.ndarray, n: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The entries that occur often enough, and the matrix of their log frequencies."""
        coded, width = entries.dictionary_encode(), len(self.langs)
        size = len(coded.dictionary) * width
        times = np.bincount(coded.indices.to_numpy() * np.int64(width) + lang, n, size).reshape(-1, max(width, 1))
        often = times.sum(1) >= LEAST
        times = times[often] + 0.1
        return coded.dictionary.filter(pa.array(often)), np.log(times / times.sum(0)).astype(np.float32)

    @cached_property
    def places(self) -> list[dict[str, int]]:
        """Each entry's row in its matrix."""
        return [{entry: i for i, entry in enumerate(entries.to_pylist())} for entries, _ in self.tables]

    def word(self, word: str) -> np.ndarray:
        """The word's log frequency in each language, by itself or by its longest known n-grams."""
        rows, logs = self.places[0], self.tables[0][1]
        if word in rows:
            return logs[rows[word]]
        for size in range(LONGEST_GRAM, 0, -1):
            rows, logs = self.places[size], self.tables[size][1]
            known = [rows[g] for g in grams(word, size) if g in rows]
            if known:
                return logs[known].mean(0)
        return np.zeros(len(self.langs), np.float32)


def learn(rows: DataFrame, sample: int = 20_000) -> Model:
    """A model of about ``sample`` rows with ``doc_id``, ``text`` and ``lang``, chosen by hash.

    The sample bounds its size.
    """
    rows = rows.filter("text IS NOT NULL AND lang IS NOT NULL")
    share = int(min(1.0, sample / max(rows.count(), 1)) * 1_000_000)
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return Model(word_counts(chosen).toArrow())


def identify(docs: DataFrame, model: Model, keep: list[str], text: str = "text", remember: int = 200_000) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and its probability ``score`` for each whole text.

    A text without letters, or NULL, is ``und`` with score 0, as is every text if nothing was
    learnt.  Ties go to the language first in the alphabet; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own = shared.value
        places: dict[str, int] = {}
        table = np.zeros((remember, len(own.langs)), np.float32)

        def place(word: str) -> int:
            table[len(places)] = own.word(word)
            places[word] = len(places)
            return places[word]

        def predict(raw: bytes) -> tuple[str, float]:
            words = words_of(raw.decode("utf-8", "replace"))
            if not words or not own.langs:
                return UNKNOWN, 0.0
            total = np.zeros(len(own.langs))
            for at in range(0, len(words), 10_000):
                part = words[at:at + 10_000]
                if len(places) + len(part) > remember:
                    places.clear()
                at = [places[w] if w in places else place(w) for w in part]
                total += table[at].sum(0, dtype=float)
            share = np.exp(total - total.max())
            best = int(share.argmax())
            return own.langs[best], float(share[best] / share.sum())

        return predict

    return map_texts(docs, text, keep, {"lang_pred": "string", "score": "double"}, make)


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; one fold in five is never learnt from."""
    checkpoint_root(spark)
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify(docs, learn(docs.filter(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
