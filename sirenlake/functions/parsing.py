"""Lenient parsers for source strings. Unparseable values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\u00a0"
ISO_TIMESTAMP_PATTERN = (
    r"^ *+\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+)?+ *+\z"
)
NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# Magnitudes below NEGLIGIBLE round to 0; those at or above EXCESSIVE overflow an int.
NEGLIGIBLE, EXCESSIVE = 0.4, 3e9


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing spaces and no-break spaces. Tabs are preserved."""
    fully_trimmed = F.btrim(text, F.lit(" " + NO_BREAK_SPACE))
    return F.when(text.contains(NO_BREAK_SPACE), fully_trimmed).otherwise(F.trim(text))


def standard_spelling(text: Column) -> Column:
    """Trim and upper-case a name or code."""
    return F.upper(trim_padding(text))


def parse_time(text: Column) -> Column:
    """Parse an ISO date or datetime as ``TIMESTAMP_NTZ``.

    The format is validated first because a plain cast would also accept ``2025`` as January 1
    and silently drop a time zone offset.
    """
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_int(text: Column) -> Column:
    """Parse a string such as ``+7``, ``12.5`` or ``1e2`` as an int, rounding half away from zero.

    The exact decimal cast is limited to ASCII numbers of moderate magnitude. Otherwise it would
    accept any Unicode digits, and fail or take minutes on an extreme exponent.
    """
    magnitude = F.abs(text.try_cast("double"))
    rounded = F.when(magnitude < NEGLIGIBLE, 0).when(
        magnitude < EXCESSIVE, text.try_cast("decimal(10,0)")
    )
    return F.coalesce(
        text.try_cast("int"),
        F.when(text.rlike(NUMBER_PATTERN), rounded.try_cast("int")),
    )
