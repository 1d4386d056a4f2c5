"""Results that must not depend on how the input is partitioned, and idempotent steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mvtariff.operators import aggregates, distributions, numbering, wide
from tests import builders


def _facts(spark, n=300, seed=11):
    rng = np.random.default_rng(seed)
    e = builders.energy(spark, [(i, int(rng.integers(1, 6)), 2021, ["ENERO", "FEBRERO"][i % 2],
                                 round(float(rng.random() * 3), 4), None if i % 7 == 0 else 1.0 + i % 5, 2.0)
                                for i in range(n)])
    d = builders.demand(spark, [(i, 1 + i % 5, 2021, "ENERO", 100.0 + i % 9, 300.0) for i in range(40)])
    loc = builders.locations(spark, [(r, "E", f"M{r}", "D" if r % 2 else None) for r in range(1, 6)])
    return e, d, loc


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def test_numbering_is_consecutive_whatever_the_partitions(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    for parts in (1, 3, 17):
        got = numbering.numbered(df.repartition(parts), ["k"]).orderBy("seq").collect()
        assert [r["seq"] for r in got] == list(range(1, 1001))
        assert [r["k"] for r in got] == list(range(1000))


def test_statistics_do_not_depend_on_partitioning(spark):
    e, d, loc = _facts(spark)
    base = _rows(aggregates.division_monthly_means(e, d, loc))
    fences = _rows(distributions.iqr_fences(e, d, loc, 2021))
    for parts in (1, 7):
        e2, d2 = e.repartition(parts), d.repartition(parts, "id_region")
        assert _rows(aggregates.division_monthly_means(e2, d2, loc)) == base
        assert _rows(distributions.iqr_fences(e2, d2, loc, 2021)) == fences


def test_histogram_counts_add_up_to_the_wide_rows(spark):
    e, d, loc = _facts(spark)
    counts = distributions.histogram(e, d, loc, 2021).groupBy("measure").agg(F.sum("count").alias("n"))
    wide_n = wide.wide_rows(e, d, loc, 2021)
    expected = {m: wide_n.where(F.col(m).isNotNull()).count() for m in ("base", "intermedia", "distribucion")}
    got = {r["measure"]: r["n"] for r in counts.collect()}
    assert {m: got[m] for m in expected} == expected
