"""Numeric SQL expressions that treat NaN as missing and never raise, with ANSI mode on or off."""

from riskloom.functions.sql_text import literal

INFINITY = "double('inf')"

# An ASCII decimal number with optional sign, decimal point and exponent.
DECIMAL_NUMBER_PATTERN = (
    r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)


def present(value: str) -> str:
    """Cast to double, replacing NaN with null."""
    return f"nanvl(double({value}), NULL)"


def finite(value: str) -> str:
    """Cast to double, replacing NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs(double({value})) < {INFINITY}, double({value}), NULL)"


def is_infinite(value: str) -> str:
    """Check whether the value is positive or negative infinity."""
    return f"(abs(double({value})) = {INFINITY})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide, returning null for a missing operand or 0/0, and infinity with the numerator's sign for x/0.

    The infinity is deliberate. It propagates to an applicant's means and sums and marks them as invalid, whereas a
    null would be silently skipped by the aggregation.
    """
    return present(
        f"IF({denominator} = 0, {numerator} * {INFINITY}, try_divide({numerator}, {denominator}))"
    )


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide two counts, returning 0 when the denominator is 0."""
    return f"coalesce(try_divide(double({numerator}), double({denominator})), 0D)"


def positive_part(value: str) -> str:
    """Return the value if it is positive, or 0 if it is negative or missing."""
    return f"greatest({present(value)}, 0D)"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"1 / (1 + exp(-({log_odds})))"


def parse_number(text: str) -> str:
    """Parse a decimal number or infinity, ignoring surrounding spaces. Any other string gives null.

    A plain cast would also accept Java literals such as ``1d`` and ``0x1p3``.
    """
    pattern = rf"\A *(?:{DECIMAL_NUMBER_PATTERN}|[+-]?(?i:inf|infinity)) *\z"
    return f"IF({text} RLIKE {literal(pattern)}, try_cast({text} AS DOUBLE), NULL)"
