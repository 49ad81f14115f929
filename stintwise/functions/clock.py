"""Convert periods and countdown clocks to game time. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, when

from stintwise import rules
from stintwise.functions.ratios import rounded_quotient

# Minutes, seconds and hundredths left in the period, such as PT00M43.50S.
CLOCK_PATTERN = r"\APT[0-9]{2}M[0-9]{2}\.[0-9]{2}S\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def tenths_left_in_period(period: str, clock: str) -> Column:
    """Parse the clock into tenths of a second, rounding half up.

    Returns null if the clock or period is invalid.
    """
    minutes, seconds, hundredths = (
        f"try_cast(substring({clock}, {position}, 2) AS BIGINT)"
        for position in (3, 6, 9)
    )
    is_valid = expr(f"{period} >= 1 AND {clock} RLIKE r'{CLOCK_PATTERN}'")
    return when(
        is_valid, expr(f"600 * {minutes} + 10 * {seconds} + ({hundredths} + 5) div 10")
    )


def tenths_into_game(period: str, remaining_tenths: str) -> Column:
    """Return the elapsed time since tip-off, including overtime."""
    overtimes = f"({period} - {rules.REGULATION_PERIODS}L)"
    period_length = (
        f"if({overtimes} > 0, {rules.OVERTIME_TENTHS}, {rules.PERIOD_TENTHS})"
    )
    return expr(
        f"{rules.REGULATION_TENTHS} + {overtimes} * {period_length} - {remaining_tenths}"
    )


def period_end(period: str) -> Column:
    """Return the elapsed game time at the end of a period."""
    return tenths_into_game(period, "0")


def period_at(tenths: str) -> Column:
    """Return the period at an elapsed game time. A boundary belongs to the later period."""
    overtime_index = (
        f"({tenths} - {rules.REGULATION_TENTHS}) div {rules.OVERTIME_TENTHS}"
    )
    return expr(
        f"try_cast(1 + if({tenths} < {rules.REGULATION_TENTHS}, {tenths} div {rules.PERIOD_TENTHS},"
        f" {rules.REGULATION_PERIODS} + {overtime_index}) AS INT)"
    )


def tenths_left_in_game(period: str, remaining_tenths: str) -> Column:
    """Return the time left in regulation, or in the current overtime once regulation is over."""
    remaining_periods = f"greatest({rules.REGULATION_PERIODS}L - {period}, 0)"
    return expr(f"{remaining_tenths} + {remaining_periods} * {rules.PERIOD_TENTHS}")


def tenths_to_seconds(tenths: str) -> Column:
    """Convert tenths to whole seconds, rounding half away from zero."""
    return rounded_quotient(tenths, rules.TENTHS_PER_SECOND)


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    midnight_micros = (
        f"unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {MICROS_PER_DAY})"
    )
    return date_from_unix_date(
        expr(f"({midnight_micros}) div {MICROS_PER_DAY}").cast("int")
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from the ``start`` timestamp to ``end``."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) div {MICROS_PER_SECOND}")
