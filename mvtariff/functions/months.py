"""Spanish month names as numbers, ordinals and dates.

Only the twelve upper-case names match; lower case, trailing blanks or the
variant spelling SETIEMBRE give NULL, so dirty months surface instead of being
silently repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar order of the month names used in the tariff tables.
MONTHS = (
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_map(values) -> Column:
    pairs = []
    for name, value in zip(MONTHS, values):
        pairs += [F.lit(name), F.lit(value)]
    return F.create_map(*pairs)


def month_ordinal(mes) -> Column:
    """1..12 for an exact upper-case month name, else NULL."""
    return F.try_element_at(_month_map(range(1, 13)), _as_col(mes)).cast("int")


def month_number(mes) -> Column:
    """'01'..'12' for an exact upper-case month name, else NULL."""
    return F.try_element_at(_month_map([f"{i:02d}" for i in range(1, 13)]), _as_col(mes))


def month_name(ordinal) -> Column:
    """The upper-case name of month 1..12."""
    arr = F.array(*[F.lit(m) for m in MONTHS])
    return F.try_element_at(arr, _as_col(ordinal).cast("int"))


def month_start_date(anio, mes) -> Column:
    """First day of the month, NULL when the name is not an exact month name."""
    ordinal = month_ordinal(mes)
    return F.when(ordinal.isNotNull(), F.make_date(_as_col(anio), ordinal, F.lit(1)))
