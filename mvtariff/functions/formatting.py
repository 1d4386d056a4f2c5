"""Display labels for the price statistics."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labels of the four statistics as shown on the dashboard cards.
STAT_LABELS = (("mean", "Promedio"), ("stddev", "Std"), ("max", "Máximo"), ("min", "Mínimo"))


@F.pandas_udf(T.StringType())
def _two_decimals(values: pd.Series) -> pd.Series:
    # Python rounds the exact binary value (ties to even); Java's formatter does not.
    return values.map(lambda v: "nan" if pd.isna(v) else f"{v:.2f}")


def two_decimals(value: Column) -> Column:
    """Text of a double with exactly two decimals, correctly rounded; NULL prints as nan."""
    return _two_decimals(value.cast("double"))


def measure_label(measure: Column) -> Column:
    """First letter upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(measure, 1, 1)), F.lower(F.substr(measure, F.lit(2))))


def format_stats(summary: DataFrame) -> DataFrame:
    """Summary statistics as display texts (``Promedio: 1.23`` ...), one row per price.

    Runs on the five summary rows only; the formatting UDF never sees fact rows.
    """
    return summary.select(
        "measure", measure_label(F.col("measure")).alias("label"),
        *[F.concat(F.lit(f"{label}: "), two_decimals(F.col(stat))).alias(f"{stat}_text")
          for stat, label in STAT_LABELS])


def format_stats_sql(summary_sql: str) -> str:
    """DuckDB SQL formatting the rows of ``summary_sql`` like :func:`format_stats`."""
    texts = ",\n".join(
        f"  '{label}: ' || CASE WHEN {stat} IS NULL OR isnan({stat}) THEN 'nan' ELSE printf('%.2f', {stat}) END "
        f"AS {stat}_text" for stat, label in STAT_LABELS)
    return ("WITH s AS (" + summary_sql + ")\nSELECT measure, upper(measure[1]) || lower(measure[2:]) AS label,\n"
            + texts + "\nFROM s")
