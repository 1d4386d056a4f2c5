"""Find secrets: known forms by pattern, others by a battery of randomness tests.

Keys and tokens are random characters in some encoding.  For every long run of
letters and digits the encoding is inferred from the characters it uses; then a
chi-squared test of a uniform alphabet, a runs test and a serial-correlation
test ask whether the run could be random, and their p-values are combined by
Fisher's method.  Which runs are dismissed as not random is decided over the
whole corpus by the Benjamini-Hochberg procedure, separately for each encoding
and length class, since a test dismisses short runs less easily than long ones:
of the runs dismissed, at most ``FALSE_DISMISSALS`` are expected to be random.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mvtariff.llm.staging import staged

#: Known forms, in the order in which spans that start together are listed:
#: pattern, group whose length counts, and its least length.
KNOWN = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
#: A run that may be a secret: letters and digits together, 20 characters or more.
_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
_PART = r"^(?=.*[0-9])(?=.*[A-Za-z]).{20,}$"
#: Encodings by their alphabets in order, with the number of equal bins for the
#: chi-squared test; the first whose alphabet holds every character is inferred.
ENCODINGS = {
    "hex": ("0123456789abcdef", 8),
    "HEX": ("0123456789ABCDEF", 8),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 8),
    "base36": ("0123456789abcdefghijklmnopqrstuvwxyz", 6),
    "BASE36": ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 6),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 8),
    "base64url": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 8),
}
FALSE_DISMISSALS = 0.05

_BLOCK = 128
_SPAN = "array<struct<start: int, rank: int, kind: string, end: int, run: string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sums_before(lengths: Column) -> Column:
    """For every element of an array the sum of those before it.

    The array is cut into blocks, since taking a part of an array costs as much
    as the whole of it.
    """
    def before(some: Column, i: Column) -> Column:
        return F.aggregate(F.slice(some, F.lit(1), i), F.lit(0), lambda a, b: a + b)

    def placed(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: before(block, F.lit(_BLOCK)))
        offsets = _with(totals, lambda totals: F.transform(totals, lambda _, k: before(totals, k)))
        return _with(offsets, lambda offsets: F.flatten(F.transform(blocks, lambda block, k: F.transform(block, lambda _, i: offsets[k] + before(block, i)))))

    starts = F.sequence(F.lit(1), F.size(lengths), F.lit(_BLOCK))
    return _with(F.transform(starts, lambda start: F.slice(lengths, start, _BLOCK)), placed)


def _spans(kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches of a pattern in ``text`` whose group is long enough, with their places.

    What lies between the matches gives the places: a match starts after all
    the gaps and matches before it.
    """
    text, regex = F.col("text"), F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    matches = F.arrays_zip(F.regexp_extract_all(text, regex, F.lit(0)).alias("run"), F.regexp_extract_all(text, regex, F.lit(group)).alias("part"))

    def placed(gaps: Column, matches: Column) -> Column:
        lengths = F.transform(matches, lambda m, i: gaps[i] + F.char_length(m["run"]))
        return _with(lengths, lambda lengths: _with(_sums_before(lengths), lambda before: F.transform(matches, lambda m, i: F.struct(
            (before[i] + gaps[i]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (before[i] + lengths[i]).alias("end"),
            m["run"].alias("run"), m["part"].alias("part"),
        ))))

    spans = _with(gaps, lambda gaps: _with(matches, lambda matches: placed(gaps, matches)))
    long_enough = F.transform(F.filter(spans, lambda s: F.char_length(s["part"]) >= least), lambda s: s.dropFields("part"))
    return F.when(text.rlike(pattern), long_enough).otherwise(F.array()).cast(_SPAN)


def _parts(run: Column, separators: str) -> Column:
    """The parts of a run between separators that may be secrets, with their places."""
    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.char_length(part) + 1)
        spans = _with(lengths, lambda lengths: _with(_sums_before(lengths), lambda before: F.transform(parts, lambda part, i: F.struct(
            (run["start"] + before[i]).alias("start"), run["rank"].alias("rank"), run["kind"].alias("kind"),
            (run["start"] + before[i] + F.char_length(part)).alias("end"), part.alias("run"),
        ))))
        return F.filter(spans, lambda span: span["run"].rlike(_PART))

    return _with(F.split(run["run"], separators, -1), placed)


def _in_one_encoding(run: Column) -> Column:
    """A run, or its parts if it mixes the signs of both base64 alphabets, as a path around a key does.

    It is split at the signs of paths; if that leaves no part long enough, the
    key itself may hold them, and the run is split at the others.
    """
    mixed = run["run"].rlike("[+/]") & run["run"].rlike("[_-]")
    split = _with(_parts(run, "[+/]"), lambda at_slashes: F.when(F.size(at_slashes) > 0, at_slashes).otherwise(_parts(run, "[_-]")))
    return F.when(mixed, split).otherwise(F.array(run)).cast(_SPAN)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal for z of any sign (Abramowitz and Stegun, 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-z * z / 2) * 0.3989422804014327 * series
    return F.greatest(F.when(z >= 0, tail).otherwise(1 - tail), F.lit(1e-15))


def with_randomness(runs: DataFrame) -> DataFrame:
    """Add ``encoding``, ``n`` and ``p_random`` to a table of character ``run``s.

    ``p_random`` is the probability that random characters of the inferred
    encoding look as regular as this run; a run in no known encoding has none.
    """
    encoding = F.coalesce(*(F.when(F.translate("run", alphabet, "") == "", F.lit(name)) for name, (alphabet, _) in ENCODINGS.items()))
    alphabet = F.create_map(*(F.lit(x) for name, (letters, _) in ENCODINGS.items() for x in (name, letters)))
    n_bins = F.create_map(*(F.lit(x) for name, (_, bins) in ENCODINGS.items() for x in (name, bins)))
    known = runs.withColumn("encoding", encoding).withColumn("alphabet", alphabet[F.col("encoding")]).withColumn("bins", n_bins[F.col("encoding")])
    known = known.withColumn("codes", F.transform(F.split("run", ""), lambda c: (F.instr("alphabet", c) - 1).cast("double")))
    known = known.withColumn("n", F.char_length("run")).withColumn("size", F.char_length("alphabet"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    half, middle, variance = F.col("size") / 2, (F.col("size") - 1) / 2, (F.col("size") * F.col("size") - 1) / 12
    in_bin = F.transform(F.col("codes"), lambda v: F.floor(v * F.col("bins") / F.col("size")).cast("int"))
    pairs = F.arrays_zip(F.slice("codes", F.lit(1), F.col("n") - 1).alias("a"), F.slice("codes", F.lit(2), F.col("n") - 1).alias("b"))
    known = known.withColumn("in_bin", in_bin).withColumn("pairs", pairs)
    counts = F.transform(F.sequence(F.lit(0), F.col("bins") - 1), lambda k: F.size(F.filter("in_bin", lambda b: b == k)).cast("double"))
    known = known.select(
        *runs.columns, "encoding", "n", "bins",
        (total(F.transform(counts, lambda c: c * c)) * F.col("bins") / F.col("n") - F.col("n")).alias("chi2"),
        total(F.transform("pairs", lambda p: ((p["a"] >= half) != (p["b"] >= half)).cast("double"))).alias("changes"),
        (total(F.transform("pairs", lambda p: (p["a"] - middle) * (p["b"] - middle))) / variance).alias("products"),
    )
    free, steps = F.col("bins") - 1, F.col("n") - 1
    cube_root = (F.pow(F.greatest("chi2", F.lit(0.0)) / free, 1 / 3) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    both_sides = lambda z: F.least(2 * _upper_tail(F.abs(z)), F.lit(1.0))
    known = known.select(
        *runs.columns, "encoding", "n",
        _upper_tail(cube_root).alias("p_uniform"),
        both_sides((F.col("changes") - steps / 2) / F.sqrt(steps / 4)).alias("p_runs"),
        both_sides(F.col("products") / F.sqrt(steps)).alias("p_serial"),
    )
    logs = -(F.log("p_uniform") + F.log("p_runs") + F.log("p_serial"))
    return known.select(*runs.columns, "encoding", "n", (F.exp(-logs) * (1 + logs + logs * logs / 2)).alias("p_random"))


def dismissal_steps(tested: DataFrame) -> DataFrame:
    """For each ``test`` the first ``step`` from which its ``run``s are dismissed as not random.

    A step is half a power of two of the p-value, so the Benjamini-Hochberg
    procedure needs no more than a hundred counts for each test, however many
    runs there are.  Copies of a run count once.
    """
    counts = tested.groupBy("test", "step").agg(F.countDistinct("run").alias("n"))
    smaller, everyone = Window.partitionBy("test").orderBy(F.desc("step")), Window.partitionBy("test")
    ranked = counts.select("test", "step", F.sum("n").over(smaller).alias("rank"), F.sum("n").over(everyone).alias("m"))
    significant = F.pow(F.lit(2.0), -F.col("step") / 2) * F.col("m") <= FALSE_DISMISSALS * F.col("rank")
    return ranked.where(significant).groupBy("test").agg(F.min("step").alias("first"))


def unknown_runs(spans: DataFrame) -> DataFrame:
    """``(key, span, run)`` for the ``runs`` of each ``key`` that no ``known`` span touches.

    In the order of their starts, a run is touched if a known span before it
    ends inside or after it, or one after it starts before its end.
    """
    rising, falling = Window.partitionBy("key").orderBy("span.start", "span.rank"), Window.partitionBy("key").orderBy(F.desc("span.start"), F.desc("span.rank"))
    before, after = (order.rowsBetween(Window.unboundedPreceding, -1) for order in (rising, falling))
    is_run = F.col("span.kind") == RANDOM
    every = spans.select("key", F.explode(F.concat("known", "runs")).alias("span")).select(
        "key", "span", is_run.alias("is_run"),
        F.max(F.when(~is_run, F.col("span.end"))).over(before).alias("last_end"), F.min(F.when(~is_run, F.col("span.start"))).over(after).alias("next_start"),
    )
    free = (F.coalesce("last_end", F.lit(0)) <= F.col("span.start")) & F.coalesce(F.col("next_start") >= F.col("span.end"), F.lit(True))
    return every.where(F.col("is_run") & free).select("key", "span", "span.run")


def secrets(documents: DataFrame) -> DataFrame:
    """Find the secrets in every row of ``documents (doc_id, text)``.

    Returns ``doc_id`` and ``found``: the spans in order, each with ``start``
    and ``end`` (code points, end exclusive), ``kind`` (``assign``, ``access``,
    ``hex``, or ``random`` for what only the tests found) and ``run``, its text.
    A missing text has none.
    """
    kinds = [_spans(kind, rank, *how) for rank, (kind, how) in enumerate(KNOWN.items())]
    spans = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.array_sort(F.concat(*kinds)).alias("known"), _spans(RANDOM, len(KNOWN), _RUN, 0, 20).alias("runs")
    )
    spans = spans.withColumn("runs", F.flatten(F.transform("runs", _in_one_encoding))).withColumn("key", F.monotonically_increasing_id())
    spans = staged(spans, "spans")
    runs = unknown_runs(spans.where(F.size("runs") > 0))
    test = F.concat_ws(":", "encoding", F.floor(F.log2("n")))
    step = F.floor(-2 * F.log2(F.greatest("p_random", F.lit(1e-15)))).cast("int")
    tested = staged(with_randomness(runs).where("encoding is not null").select("key", "span", "run", test.alias("test"), step.alias("step")), "tests")
    dismissed = staged(dismissal_steps(tested), "dismissals")
    random = tested.join(dismissed, "test", "left").where("first is null or step < first").groupBy("key").agg(F.collect_list("span").alias("random"))
    return spans.join(random, "key", "left").select(
        "doc_id", F.array_sort(F.concat("known", F.coalesce("random", F.array().cast(_SPAN)))).alias("found")
    )


def secret_report(documents: DataFrame) -> DataFrame:
    """Count the known forms in each document and list all spans as ``kind:start:end``.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (of the comma-joined spans of known forms) and ``spans`` (all of them,
    comma-joined).
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s["kind"] != RANDOM)
    return secrets(documents).select("doc_id", *map(count, KNOWN), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
