"""Expressions for parsing numbers from dirty text and rounding statistics for reports."""

# An optional sign, digits and an optional fraction, optionally padded with spaces.
PLAIN_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"

INFINITY = "double('infinity')"


def is_plain_number(text: str) -> str:
    """Check for a plain number such as ``87``, `` +87.5 `` or ``-1``.

    Values such as ``NaN``, ``1e3`` and ``$25`` do not match.
    """
    return f"rlike({text}, r'{PLAIN_NUMBER_PATTERN}')"


def parse_int(text: str) -> str:
    """Parse the integer part of a plain number; null for invalid input or 32-bit overflow."""
    return f"if({is_plain_number(text)}, try_cast(substring_index({text}, '.', 1) AS int), NULL)"


def parse_double(text: str) -> str:
    """Parse a plain number as a double; null for invalid input or overflow."""
    value = f"try_cast({text} AS double)"
    # Adding zero normalizes -0.0 to 0.0.
    return f"if({is_plain_number(text)}, if(abs({value}) < {INFINITY}, {value} + 0, NULL), NULL)"


def settled(value: str) -> str:
    """Round half up to eight decimal places; null for NaN or overflow.

    This removes floating-point error caused by summation order, so a mean on a half-cent
    boundary rounds the same way regardless of partitioning.
    """
    return f"try_cast({value} AS decimal(30, 8))"


def round_decimal(value: str) -> str:
    """Round half up to eight decimal places and then to two; null for NaN or overflow."""
    return f"try_cast({settled(value)} AS decimal(10, 2))"


def pearson(covariance: str, x_variance: str, y_variance: str) -> str:
    """Compute the Pearson correlation, clamped to [-1, 1]; null if either variance is zero."""
    ratio = f"nanvl(try_divide({covariance}, sqrt({x_variance}) * sqrt({y_variance})), NULL)"
    return f"if(abs({ratio}) > 1, signum({ratio}), {ratio})"
