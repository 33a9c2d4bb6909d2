"""Log-likelihood ratio scores of a word pair's 2x2 contingency table.

For counts c12 (pair), c1 (left word), c2 (right word) and n (decade total)
the score is Dunning's log likelihood ratio without the -2 factor:

    log_lambda = -sum(O * ln(O / E))

over the four cells c12, c1 - c12, c2 - c12 and n - c1 - c2 + c12, with E
taken from the margins.  It is at most 0; 0 means the words are independent
and a more negative score is stronger evidence of association.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloscope.functions.once import with_column_once

INF = float("inf")
NAN = float("nan")


def round_score(score: Column, digits: int | None) -> Column:
    """Round to a fixed number of places and clear a negative zero."""
    if digits is None:
        return score
    return F.round(score, digits) + F.lit(0.0)


# Dekker's splitter for IEEE doubles, 2^27 + 1: splits a double into two 26-bit halves.
SPLITTER = 134217729.0


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(SPLITTER)
    hi = c - (c - a)
    return hi, a - hi


def _two_product(a: Column, b: Column) -> tuple[Column, Column]:
    """a * b as p + e exactly (Dekker), for doubles holding integers below 2^53."""
    p = a * b
    ah, al = _split(a)
    bh, bl = _split(b)
    return p, ((ah * bh - p) + ah * bl + al * bh) + al * bl


def impossible_reason(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """First reason the counts cannot form a contingency table, or NULL."""
    return (
        F.when(n <= 0, F.lit("no_total"))
        .when(c12 > c1, F.lit("left_short"))
        .when(c12 > c2, F.lit("right_short"))
        .when(n - c1 - c2 + c12 < 0, F.lit("overfull"))
    )


def with_log_likelihood(df: DataFrame, name: str = "log_lambda", digits: int | None = 6,
                        counts: tuple[str, str, str, str] = ("c12", "c1", "c2", "n")) -> DataFrame:
    """df plus the numerically stable score; NULL unless n > 0 and every cell is >= 0.

    Since the four cells' O - E sum to zero, -sum O ln(O/E) equals
    -sum [O ln(O/E) - (O - E)], a sum of non-negative cell divergences.
    Writing 1 + d = O/E = O n / (r k), a cell's divergence is
    O log1p(d) - (O n - r k)/n (or E for an empty cell), and O n - r k is
    formed exactly from Dekker two-products.  Both parts agree to first
    order, so the result is accurate to about 1e-16 of |O - E| rather than
    of O: nothing cancels between cells, the score is never above 0, and
    near-independent pairs with corpus-sized counts stay exact to the sixth
    decimal, where products of probabilities would underflow.

    The work is staged over three projections (casts, exact differences,
    score) so that each generated function stays small and fast.
    """
    c12, c1, c2, n = (F.col(c) for c in counts)
    cells = {
        "a": (c12, c1, c2),
        "b": (c1 - c12, c1, n - c2),
        "c": (c2 - c12, n - c1, c2),
        "d": (n - c1 - c2 + c12, n - c1, n - c2),
    }
    tag = "__ll_"
    staged = df.select("*", n.cast("double").alias(f"{tag}n"), *(
        x.cast("double").alias(f"{tag}{cell}{part}")
        for cell, values in cells.items() for part, x in zip("ork", values)))
    nd = F.col(f"{tag}n")
    exact = []
    for cell in cells:
        o, r, k = (F.col(f"{tag}{cell}{part}") for part in "ork")
        on, on_err = _two_product(o, nd)
        rk, rk_err = _two_product(r, k)
        exact += [((on - rk) + (on_err - rk_err)).alias(f"{tag}{cell}diff"), (rk + rk_err).alias(f"{tag}{cell}rk")]
    staged = staged.select("*", *exact)
    divergence = []
    for cell in cells:
        o, diff, rk = (F.col(f"{tag}{cell}{part}") for part in ("o", "diff", "rk"))
        divergence.append(F.when(o > 0, o * F.log1p(diff / rk) - diff / nd).otherwise(rk / nd))
    b, c, d = c1 - c12, c2 - c12, n - c1 - c2 + c12
    valid = (n > 0) & (c12 >= 0) & (b >= 0) & (c >= 0) & (d >= 0)
    score = F.when(valid, round_score(-(divergence[0] + divergence[1] + divergence[2] + divergence[3]), digits))
    keep = [x for x in df.columns if x != name]
    return with_column_once(staged, name, score).select(*keep, name)


def _ieee_divide(a: Column, b: Column) -> Column:
    # a / b as IEEE doubles: x/0 is +-Infinity, 0/0 is NaN.
    return F.coalesce(F.try_divide(a, b), a * F.lit(INF))


def _ieee_ln(v: Column) -> Column:
    # ln as IEEE doubles: ln 0 = -Infinity, ln of a negative or NaN is NaN.
    return F.coalesce(F.ln(v), F.when(v == 0, F.lit(-INF)).otherwise(F.lit(NAN)))


def _likelihood(k: Column, m: Column, x: Column) -> Column:
    # Binomial likelihood x^k * (1 - x)^(m - k), with 0^0 = 1.
    return F.pow(x, k) * F.pow(F.lit(1.0) - x, m - k)


def log_likelihood_product(c12: Column, c1: Column, c2: Column, n: Column, digits: int | None = 6) -> Column:
    """The score with probabilities multiplied before the log, in IEEE doubles.

    This is the textbook evaluation order.  It underflows for frequent words,
    giving NaN or -Infinity, and it never returns NULL; it exists to
    reproduce reports computed that way.  Finite values are rounded.
    """
    a, c1d, c2d, nd = (x.cast("double") for x in (c12, c1, c2, n))
    p = _ieee_divide(c2d, nd)
    p1 = _ieee_divide(a, c1d)
    p2 = _ieee_divide(c2d - a, nd - c1d)
    score = (
        _ieee_ln(_likelihood(a, c1d, p))
        + _ieee_ln(_likelihood(c2d - a, nd - c1d, p))
        - _ieee_ln(_likelihood(a, c1d, p1))
        - _ieee_ln(_likelihood(c2d - a, nd - c1d, p2))
    )
    return round_score(score, digits)


def probabilities(c12: Column, c1: Column, c2: Column, n: Column) -> dict[str, Column]:
    """P(w2), P(w2 after w1) and P(w2 after another word); NULL on a zero divisor."""
    return {
        "p": F.try_divide(c2.cast("double"), n.cast("double")),
        "p1": F.try_divide(c12.cast("double"), c1.cast("double")),
        "p2": F.try_divide((c2 - c12).cast("double"), (n - c1).cast("double")),
    }


def score_text(score: Column) -> Column:
    """The score printed as the shortest decimal that reads back to it.

    Magnitudes below 1e-3 or at least 1e7 use scientific form (-9.5E-4),
    others plain form (-145.178849, 0.0); NaN and infinities are spelled out.
    """
    return score.cast("string")
