"""Reports over prices that are missing or all equal, and over segments and years without rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mvtariff.operators import distributions
from mvtariff.tables import MEASURES


def test_histogram_has_all_bins_of_a_price_without_values(spark):
    values = spark.createDataFrame([("base", 1.0, 2), ("base", 3.0, 1)], "measure string, value double, cnt long")
    rows = distributions.histogram_from(values).groupBy("measure").agg(F.count("*").alias("bins"), F.sum("count").alias("n")).collect()
    assert {r.measure: (r.bins, r.n) for r in rows} == {m: (50, 3 if m == "base" else 0) for m in MEASURES}


def test_density_of_equal_values_is_missing(spark):
    values = spark.createDataFrame([("base", 2.0, 5)], "measure string, value double, cnt long")
    assert {r.density for r in distributions.kernel_density_from(values, points=4).collect()} == {None}
