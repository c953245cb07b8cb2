"""Numeric expressions that always represent missing values as null."""

from market_signals.functions.text import WHITE_SPACE

_DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
_PADDING_PATTERN = f"[{WHITE_SPACE}]*"


def finite(number: str) -> str:
    """Convert to double, mapping NaN and infinities to null. Only these yield NaN when multiplied by 0."""
    return f"nanvl(({number}) * 0D + ({number}), double(NULL))"


def decimal_text(text: str) -> str:
    """Parse a decimal string as a finite double, or return null if it is invalid.

    Surrounding whitespace and exponents are allowed. The pattern rejects JVM-specific numeric
    literals such as ``12f`` or ``0x1p3``.
    """
    numeric_text = f"regexp_extract({text}, '^{_PADDING_PATTERN}({_DECIMAL_PATTERN}){_PADDING_PATTERN}$', 1)"
    return finite(f"try_cast({numeric_text} AS DOUBLE)")


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null when the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def share(condition: str) -> str:
    """Build an aggregate for the fraction of rows in a group that satisfy ``condition``."""
    return ratio(f"count_if({condition})", "count(*)")
