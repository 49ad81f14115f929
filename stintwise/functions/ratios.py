"""Ratios with exact rounding (half away from zero) that return null on division by zero.

Floating-point quotients can round incorrectly on ties: 23 points on 160 possessions is a rating of
14.375, but evaluates to 14.37499... with doubles. To avoid this, quotients are rounded using
integer arithmetic, and rounded values are summed and compared as integer hundredths.

Operands are column names or SQL expressions, such as ``"sum(plus_minus)"``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide


def rounded_quotient(numerator: str, denominator: str | int) -> Column:
    """Divide two integers and round to the nearest integer."""
    doubled_quotient = (
        f"(2L * ({numerator}) div if(({denominator}) = 0, NULL, {denominator}))"
    )
    return expr(f"{doubled_quotient} - {doubled_quotient} div 2")


def ratio(numerator: str, denominator: str | int, per: int = 1) -> Column:
    """Compute ``per * numerator / denominator`` for integers, rounded to two decimal places."""
    return rounded_quotient(f"{100 * per}L * ({numerator})", denominator) / 100


def rating(points: str, possessions: str) -> Column:
    """Compute points per 100 possessions."""
    return ratio(points, possessions, per=100)


def seconds_to_minutes(seconds: str) -> Column:
    """Convert seconds to minutes."""
    return ratio(seconds, 60)


def per_minute(points: str, seconds: str) -> Column:
    """Compute points per minute."""
    return ratio(points, seconds, per=60)


def to_hundredths(value: str) -> Column:
    """Convert a two-decimal value to exact integer hundredths."""
    return expr(f"CAST(rint(100 * ({value})) AS BIGINT)")


def exact_difference(left: str, right: str) -> Column:
    """Subtract one two-decimal value from another without floating-point error."""
    return (to_hundredths(left) - to_hundredths(right)) / 100


def exact_sum(name: str) -> Column:
    """Sum a two-decimal column exactly, so the result is independent of row order."""
    return F.sum(to_hundredths(name)) / 100


def exact_mean(name: str) -> Column:
    """Compute the unrounded mean of a two-decimal column, ignoring nulls."""
    return try_divide(F.sum(to_hundredths(name)), count(name) * 100)
