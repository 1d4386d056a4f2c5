"""Mix sources to target weights by temperature.

The share of tokens of each source is raised to an exponent between 0 (all
sources alike) and 1 (shares as they are) and normalised.  Bisection finds the
exponent that meets a target: the least flattening that reaches an entropy, or
the most flattening that repeats no source more often than allowed.

The weights are realised by whole passes over each source, every pass a new
permutation of its documents, and by the first documents of one more
permutation, up to the token budget.  No document is left out: the source that
is weighted down most appears exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mvtariff.llm.staging import staged

MAX_REPEATS = 4.0
#: Bins of a permutation whose token totals locate the end of the budget.
BINS = 1 << 14

_TOKEN = r"[^\x20\x09-\x0D]+"


def _entropy(shares: DataFrame, exponent: float) -> float:
    """Entropy in nats of the shares (column ``log_share``) raised to an exponent."""
    power = F.exp(F.col("log_share") * exponent)
    total, weighted = shares.agg(F.sum(power), F.sum(power * F.col("log_share"))).first()
    return math.log(total) - exponent * weighted / total


def _bisect(too_flat: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] that is not too flat, to a millionth."""
    if not too_flat(0.0):
        return 0.0
    low, high = 0.0, 1.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def source_weights(lengths: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """Target weights of the sources in ``lengths (source, n_tokens)``.

    Returns ``source``, ``n_tokens``, ``weight`` (the weights sum to 1) and
    ``repeats`` (how often the source is passed over; 1 at least).  With an
    ``entropy`` in nats, the shares are flattened just enough to reach it, but
    never beyond ``max_repeats``.  Sources without tokens are passed over once
    and have weight 0.
    """
    totals = staged(lengths.groupBy("source").agg(F.sum("n_tokens").alias("n_tokens")), "sources")
    tokens, most, least = totals.where("n_tokens > 0").agg(F.sum("n_tokens"), F.max("n_tokens"), F.min("n_tokens")).first()
    if not tokens:
        return totals.select("source", "n_tokens", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"))
    exponent = _bisect(lambda x: (1 - x) * math.log(most / least) > math.log(max_repeats))
    if entropy is not None:
        shares = totals.where("n_tokens > 0").select(F.log(F.col("n_tokens") / tokens).alias("log_share"))
        exponent = max(exponent, _bisect(lambda x: _entropy(shares, x) > entropy))
    present = F.col("n_tokens") > 0
    repeats = F.when(present, F.pow(most / F.col("n_tokens"), 1 - exponent)).otherwise(1.0)
    budget = totals.agg(F.sum(F.when(present, F.col("n_tokens") * repeats))).first()[0]
    return totals.select("source", "n_tokens", F.when(present, F.col("n_tokens") * repeats / budget).otherwise(0.0).alias("weight"), repeats.alias("repeats"))


def _place(doc_id: Column, turn: Column) -> Column:
    """Where a document stands in a source's permutation of one pass: a number from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, turn), 2)


def _cuts(lengths: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``cut`` to the weights: the last place that the budget of the broken pass covers."""
    part = weights.where("repeats > floor(repeats)").select(
        F.col("source").alias("name"), F.floor("repeats").alias("turn"), ((F.col("repeats") - F.floor("repeats")) * F.col("n_tokens")).alias("budget")
    )
    placed = lengths.join(part, F.col("source").eqNullSafe(F.col("name"))).select(
        "name", "budget", "n_tokens", _place(F.col("doc_id"), F.col("turn")).alias("place")
    )
    placed = placed.withColumn("bin", F.floor(F.col("place") / (2**62 / BINS)))
    bins = placed.groupBy("name", "bin").agg(F.sum("n_tokens").alias("in_bin"))
    so_far = Window.partitionBy("name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("in_bin").over(so_far), F.lit(0)))
    last = placed.alias("d").join(
        bins.alias("b"), F.col("d.name").eqNullSafe(F.col("b.name")) & (F.col("d.bin") == F.col("b.bin")) & (F.col("b.before") < F.col("d.budget")) & (F.col("b.before") + F.col("b.in_bin") >= F.col("d.budget"))
    )
    in_order = Window.partitionBy("d.name").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    reached = last.select("d.name", "place", "budget", (F.col("before") + F.sum("n_tokens").over(in_order)).alias("reached"))
    cuts = reached.where("reached <= budget").groupBy("name").agg(F.max("place").alias("within"))
    start = last.groupBy("d.name").agg((F.min("place") - 1).alias("start")).toDF("start_name", "start")
    cuts = start.join(cuts, F.col("start_name").eqNullSafe(F.col("name")), "left").select("start_name", F.coalesce("within", "start").alias("cut"))
    return weights.join(cuts, F.col("source").eqNullSafe(F.col("start_name")), "left").drop("start_name")


def mixed(documents: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """Repeat the rows of ``documents (doc_id, source, text)`` so that the sources reach their weights.

    All columns are returned, and ``mix_pass`` (0 for a document's first
    appearance) and ``mix_position`` (0 to 1).  Sorted by ``mix_position``, the
    rows are a stream in which every stretch has the target weights.  A missing
    source is a source of its own; a missing text has no tokens.  Columns of
    those two names are replaced.
    """
    lengths = documents.select(
        F.col("source").cast("string").alias("source"), F.col("doc_id"), F.coalesce(F.regexp_count("text", F.lit(_TOKEN)), F.lit(0)).cast("long").alias("n_tokens")
    )
    lengths = staged(lengths, "lengths")
    plan = staged(_cuts(lengths, staged(source_weights(lengths, max_repeats, entropy), "weights")), "mixture")
    rows = documents.select(F.struct(*(c for c in documents.columns if c not in ("mix_pass", "mix_position"))).alias("row"))
    passes = rows.join(plan, F.col("row.source").cast("string").eqNullSafe(F.col("source"))).select(
        "row", "repeats", "cut", F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)).alias("mix_pass")
    )
    place = _place(F.col("row.doc_id"), F.col("mix_pass").cast("long"))
    whole = F.col("mix_pass") < F.floor("repeats")
    length = F.floor("repeats") + F.coalesce(F.col("cut"), F.lit(0)) / F.lit(2.0**62)
    return passes.where(whole | (place <= F.col("cut"))).select(
        "row.*", "mix_pass", ((F.col("mix_pass") + place / F.lit(2.0**62)) / length).alias("mix_position")
    )
