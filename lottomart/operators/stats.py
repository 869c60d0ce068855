"""Statistics Spark SQL lacks, written as built-in expressions.

The chi-square upper tail probability is the regularised upper incomplete
gamma function Q(k/2, x/2). It is evaluated with ``aggregate`` over a fixed
iteration sequence (a power series below a + 1, a Lentz continued fraction
above), so it runs inside the JVM with no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ITERATIONS = 600
_TINY = 1e-300


def _log_gamma_half_integer(a: Column) -> Column:
    """log Gamma(a) for a positive integer or half-integer a (a = dof / 2)."""
    whole = a == F.floor(a)
    a0 = F.when(whole, F.lit(1.0)).otherwise(F.lit(0.5))
    base = F.when(whole, F.lit(0.0)).otherwise(F.lit(0.5 * math.log(math.pi)))
    n = (a - a0).cast("int")
    steps = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    return base + F.aggregate(steps, F.lit(0.0),
                              lambda acc, j: acc + F.when(j < n, F.log(a0 + j)).otherwise(F.lit(0.0)))


def chi_square_upper_tail(statistic: Column | str, dof: Column | str,
                          iterations: int = ITERATIONS) -> Column:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom (NULL if dof < 1)."""
    s = F.col(statistic) if isinstance(statistic, str) else statistic
    k = F.col(dof) if isinstance(dof, str) else dof
    a = k.cast("double") / 2
    x = s.cast("double") / 2
    front = F.exp(-x + a * F.log(x) - _log_gamma_half_integer(a))
    steps = F.sequence(F.lit(1), F.lit(iterations))

    series = F.aggregate(
        steps, F.struct((1 / a).alias("term"), (1 / a).alias("total")),
        lambda acc, i: F.struct((acc["term"] * x / (a + i)).alias("term"),
                                (acc["total"] + acc["term"] * x / (a + i)).alias("total")))
    lower = F.greatest(F.lit(0.0), 1 - series["total"] * front)

    def lentz(acc, i):
        an = -i * (i - a)
        b = acc["b"] + 2
        d = an * acc["d"] + b
        d = F.when(F.abs(d) < _TINY, F.lit(_TINY)).otherwise(d)
        c = b + an / acc["c"]
        c = F.when(F.abs(c) < _TINY, F.lit(_TINY)).otherwise(c)
        d = 1 / d
        return F.struct(b.alias("b"), c.alias("c"), d.alias("d"), (acc["h"] * d * c).alias("h"))

    b0 = x + 1 - a
    fraction = F.aggregate(steps, F.struct(b0.alias("b"), F.lit(1 / _TINY).alias("c"),
                                           (1 / b0).alias("d"), (1 / b0).alias("h")), lentz)
    upper = front * fraction["h"]
    return (F.when(k.isNull() | s.isNull() | (k < 1), F.lit(None).cast("double"))
            .when(x <= 0, F.lit(1.0))
            .when(x < a + 1, lower)
            .otherwise(upper))
