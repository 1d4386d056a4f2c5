"""Normal and Student-t distribution functions as JVM-side column expressions.

The inverse normal CDF is Wichura's algorithm AS 241 (1988), written as nested
polynomials so it stays inside whole-stage code generation.  Tail
probabilities call Apache Commons Math, which ships with Spark, through
``reflect``; they are only evaluated on small result rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# AS 241 (PPND16) coefficients, highest power first, for the central region
# |p - 0.5| <= 0.425 (A / B), the intermediate tail (C / D) and the far tail (E / F).
_A = (2.5090809287301226727e+3, 3.3430575583588128105e+4, 6.7265770927008700853e+4,
      4.5921953931549871457e+4, 1.3731693765509461125e+4, 1.9715909503065514427e+3,
      1.3314166789178437745e+2, 3.3871328727963666080e+0)
_B = (5.2264952788528545610e+3, 2.8729085735721942674e+4, 3.9307895800092710610e+4,
      2.1213794301586595867e+4, 5.3941960214247511077e+3, 6.8718700749205790830e+2,
      4.2313330701600911252e+1, 1.0)
_C = (7.74545014278341407640e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1,
      1.27045825245236838258e+0, 3.64784832476320460504e+0, 5.76949722146069140550e+0,
      4.63033784615654529590e+0, 1.42343711074968357734e+0)
_D = (1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2,
      1.48103976427480074590e-1, 6.89767334985100004550e-1, 1.67638483018380384940e+0,
      2.05319162663775882187e+0, 1.0)
_E = (2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3,
      2.65321895265761230930e-2, 2.96560571828504891230e-1, 1.78482653991729133580e+0,
      5.46378491116411436990e+0, 6.65790464350110377720e+0)
_F = (2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5,
      7.86869131145613259100e-4, 1.48753612908506148525e-2, 1.36929880922735805310e-1,
      5.99832206555887937690e-1, 1.0)


def horner(x: Column, coefficients) -> Column:
    """Polynomial with coefficients given highest power first."""
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def poly(x: Column, coefficients) -> Column:
    """Polynomial with coefficients given constant term first."""
    return horner(x, tuple(reversed(coefficients)))


def _ppf(p: Column, q: Column, r_central: Column, r_tail: Column) -> Column:
    central = q * horner(r_central, _A) / horner(r_central, _B)
    mid = horner(r_tail - F.lit(1.6), _C) / horner(r_tail - F.lit(1.6), _D)
    far = horner(r_tail - F.lit(5.0), _E) / horner(r_tail - F.lit(5.0), _F)
    tail = F.when(r_tail <= 5.0, mid).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    value = F.when(F.abs(q) <= 0.425, central).otherwise(tail)
    return F.when((p > 0) & (p < 1), value)


def _ppf_parts(p: Column) -> tuple[Column, Column, Column]:
    q = p - F.lit(0.5)
    return q, F.lit(0.180625) - q * q, F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))


def norm_ppf(p: Column) -> Column:
    """Inverse standard normal CDF (AS 241); NULL outside (0, 1).

    A single expression, for a few rows; over many rows use :func:`with_norm_ppf`.
    """
    p = p.cast("double")
    return _ppf(p, *_ppf_parts(p))


_PARTS = ("__ppf_p", "__ppf_q", "__ppf_rc", "__ppf_rt")


def with_norm_ppf(df: DataFrame, p: Column, name: str) -> DataFrame:
    """``df`` with a column ``name`` holding the inverse normal CDF of ``p``.

    The argument and the polynomial variables are projected first, so each
    polynomial step reads a column instead of repeating the expression it
    stands for; one inline expression would grow with every step and fall out
    of whole-stage code generation, which is an order of magnitude slower.
    """
    staged = df.withColumn(_PARTS[0], p.cast("double"))
    parts = _ppf_parts(F.col(_PARTS[0]))
    staged = staged.select("*", *[c.alias(n) for c, n in zip(parts, _PARTS[1:])])
    return staged.withColumn(name, _ppf(*[F.col(n) for n in _PARTS])).drop(*_PARTS)


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def norm_sf(z: Column) -> Column:
    """Upper tail 1 - Phi(z), accurate far into the tail."""
    return F.lit(0.5) * _reflect_double(
        "org.apache.commons.math3.special.Erf", "erfc", z / F.lit(2.0 ** 0.5))


def norm_cdf(z: Column) -> Column:
    """Standard normal CDF Phi(z)."""
    return F.lit(0.5) * _reflect_double(
        "org.apache.commons.math3.special.Erf", "erfc", -z / F.lit(2.0 ** 0.5))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student-t p-value: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = df / (df + t * t)
    return _reflect_double(
        "org.apache.commons.math3.special.Beta", "regularizedBeta", x, df / 2.0, F.lit(0.5))
