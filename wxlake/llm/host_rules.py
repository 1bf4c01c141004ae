"""Quality rules judged per document and per host.

A few documents say little about a host, so its share of failures is shrunk towards that of all
hosts: the prior is a beta distribution whose mean and strength are fitted to the hosts' own
shares.  Hosts whose shrunk share of any rule's failures exceeds a limit are rejected, and
their verdict is joined back to their documents.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.llm.text import SPACE, map_texts, read_table
from wxlake.session import checkpoint_root

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Rules a document can fail; the first two reject the document itself.
RULES: dict[str, Column | str] = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
}


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The five ``COUNTS`` of a text.

    ``n_repeat_words`` counts the words inside three-word windows that occur more than once.
    """
    words = text.split()
    bare = text.translate(None, SPACE)
    chars = len(bare) if bare.isascii() else len(bare.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = end = 0
    times = Counter(windows)
    if len(times) < len(windows):
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (len(words), chars, len(bare) - len(bare.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def shrunk_rates(failures: DataFrame, host: str, rules: list[str]) -> DataFrame:
    """Per host, ``<rule>_rate``: the posterior mean share of documents failing each rule.

    ``failures`` holds one row per document with a boolean column per rule.  The prior's
    strength follows from the variance between hosts beyond what sampling explains; without
    any, every host gets the common share.
    """
    hosts = failures.filter(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n"), *(F.sum(F.col(r).cast("long")).alias(r) for r in rules))
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"),
                      *(F.sum(r).alias(r) for r in rules),
                      *(F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_sq") for r in rules)).first()
    out = [F.col(host), F.col("n").alias("host_documents")]
    for r in rules:
        n = total["n"] or 1
        mean = (total[r] or 0) / n
        sampling = mean * (1 - mean)
        between = ((total[f"{r}_sq"] or 0) / n - mean * mean) - sampling * total["hosts"] / n
        strength = max(sampling / between - 1, 0.0) if between > 0 else None
        out.append((F.lit(mean) if strength is None else
                    (F.col(r) + strength * mean) / (F.col("n") + strength)).alias(f"{r}_rate"))
    return hosts.select(*out)


def judge_documents(docs: DataFrame, doc: str = "doc_id", text: str = "text", host: str = "source",
                    rules: dict[str, str] | None = None, limit: float = 0.5) -> DataFrame:
    """One row per document: ``COUNTS``, ``base_failed``, ``kept`` and the host's verdict.

    ``kept`` is false for documents that fail a base rule (under 50 words, or over half the
    words repeated) and for all documents of a host whose shrunk failure share of any rule
    exceeds ``limit``.  A NULL or empty text has no words and fails; a document without a host
    is judged alone; repeated rows are separate documents.
    """
    checkpoint_root(docs.sparkSession)
    rules = rules or RULES
    counted = map_texts(docs.select(F.col(doc).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text")),
                        "text", ["doc_id", "host"], dict.fromkeys(COUNTS, "long"), lambda: text_counts)
    judged = counted.withColumns({r: F.expr(rule) for r, rule in rules.items()}).checkpoint()
    rates = shrunk_rates(judged, "host", list(rules))
    worst = F.greatest(*(F.col(f"{r}_rate") for r in rules), F.lit(0.0))
    verdicts = rates.select("host", "host_documents", worst.alias("host_failure_rate"))
    base = F.col("too_short") | F.col("repetitive")
    return judged.join(verdicts, "host", "left").select(
        "doc_id", *COUNTS, base.alias("base_failed"),
        (~base & F.coalesce(F.col("host_failure_rate") <= limit, F.lit(True))).alias("kept"),
        "host_documents", "host_failure_rate")


def host_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by the rules and by its host's record."""
    return judge_documents(read_table(spark, root, "documents"))
