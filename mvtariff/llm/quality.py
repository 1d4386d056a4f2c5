"""Quality rules judged per document and per host.

Each document is measured once; rules that it fails are then counted for its
host.  A small host's failure rate says little, so rates are shrunk towards the
mean of all hosts by a beta prior whose strength is estimated from how much the
hosts differ.  A document is kept if it passes the base rule and its host
breaks no rule more often than not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mvtariff.llm.staging import staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document fails the symbol rule above this share of symbols among the characters of its words.
MAX_SYMBOL_SHARE = 0.1
#: A document fails the line rule if more than one in so many words comes with a repeated line.
WORDS_PER_REPEATED_LINE = 10
#: A host fails a rule if its shrunk failure rate is higher.
MAX_HOST_FAILURES = 0.5

_BLANK = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that stand twice or more in the text.

    Windows are sorted by their hash, so equal ones are neighbours; the cost
    grows with n log n even if a long text repeats all it says.
    """
    def window(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))

    def repeated(windows: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            before, after = F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
            return F.coalesce(before == window["hash"], F.lit(False)) | F.coalesce(after == window["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(windows, has_twin), lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda so_far, at: F.struct((so_far["n"] + F.least(F.lit(3), at - so_far["last"])).alias("n"), at.alias("last")),
            lambda so_far: so_far["n"],
        )

    windows = F.transform(F.slice(words, 1, F.size(words) - 2), window)
    return F.when(F.size(words) < 4, 0).otherwise(covered(_let(F.sort_array(windows), repeated)))


def measures(documents: DataFrame, host: str = "source") -> DataFrame:
    """Measure every row of ``documents (doc_id, text)`` and its host column.

    Returns ``doc_id``, ``host``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.  A missing text has
    no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    found = documents.select("doc_id", F.col(host).alias("host"), text.alias("text")).select(
        "doc_id",
        "host",
        (F.char_length("text") - F.regexp_count("text", F.lit(_BLANK))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _let(
            F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)),
            lambda words: F.struct(F.size(words).cast("long").alias("n"), _repeated_words(words).cast("long").alias("repeated")),
        ).alias("words"),
    )
    short = F.col("words.n") < MIN_WORDS
    repetitive = 100 * F.col("words.repeated") > MAX_REPEATED_PERCENT * F.col("words.n")
    return found.select(
        "doc_id", "host", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"), (short | repetitive).alias("base_failed"),
    )


def host_verdicts(measured: DataFrame) -> DataFrame:
    """``host`` and ``host_passed`` for the hosts of measured documents; null is a host of its own."""
    rules = {
        "base": F.col("base_failed"),
        "symbols": F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars"),
        "lines": F.col("n_dup_lines") * WORDS_PER_REPEATED_LINE > F.col("n_words"),
    }
    counts = measured.groupBy("host").agg(F.count("*").alias("n"), *(F.count_if(failed).alias(rule) for rule, failed in rules.items()))
    counts = staged(counts, "hosts")
    priors = []
    for rule in rules:
        rate = F.col(rule) / F.col("n")
        priors += [F.avg(rate).alias(f"{rule}_mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias(f"{rule}_spread")]
    judged = counts.crossJoin(F.broadcast(counts.agg(*priors)))
    passed = F.lit(True)
    for rule in rules:
        mean, spread = F.col(f"{rule}_mean"), F.greatest(F.col(f"{rule}_spread"), F.lit(1e-9))
        strength = F.greatest(mean * (1 - mean) / spread - 1, F.lit(0.0))
        passed = passed & ((F.col(rule) + strength * mean) / (F.col("n") + strength) <= MAX_HOST_FAILURES)
    return judged.select("host", passed.alias("host_passed"))


def quality_report(documents: DataFrame, host: str = "source") -> DataFrame:
    """Measures, base rule and final verdict (``kept``) of every row of ``documents``."""
    measured = staged(measures(documents, host), "measures")
    hosts = staged(host_verdicts(measured), "verdicts").withColumnRenamed("host", "name")
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("name")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_passed")).alias("kept"), "host", "host_passed",
    )
