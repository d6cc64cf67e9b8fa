"""Similarity score expressions over the columns ``n_common``, ``degree_1`` and ``degree_2``."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import asc, expr

RANKING_DECIMALS = 9


def cosine_similarity() -> Column:
    """Compute the cosine similarity of two binary vectors. It is not clamped, so 1 can be off by one ULP."""
    return expr("n_common / (sqrt(degree_1) * sqrt(degree_2))")


def meets_cosine_threshold(threshold: float, n_common: str = "n_common") -> Column:
    """Check whether ``n_common`` shared contracts (a SQL expression) give a cosine of at least ``threshold``.

    Both sides are squared and scaled to integers, so a score equal to the threshold always passes.
    The comparison uses doubles, which are exact up to 2**53 and avoid integer overflow.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    ratio = Fraction(str(threshold))
    return expr(
        f"{ratio.denominator**2}D * {n_common} * {n_common} >= {ratio.numerator**2}D * degree_1 * degree_2"
    )


def cosine_bucket(n_buckets: int) -> Column:
    """Return the bucket index ``b`` such that ``(b - 1) / n_buckets < cosine <= b / n_buckets``.

    A score can fall on a bucket boundary only if the product of the degrees is a perfect square.
    Taking a single square root and dividing last is exact in that case.
    """
    return expr(
        f"int(ceil(n_common * {n_buckets} / sqrt(double(degree_1) * degree_2)))"
    )


def order_by_score_desc(score: str, tie_break: str) -> list[Column]:
    """Return sort keys: ``score`` descending, rounded to ignore floating-point noise, then ``tie_break``."""
    return [
        expr(f"floor({score} * 1e{RANKING_DECIMALS} + 0.5D)").desc(),
        asc(tie_break),
    ]
