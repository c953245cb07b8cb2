"""Expressions that normalize text and ticker symbols."""

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def stripped(text: str) -> str:
    """Strip leading and trailing whitespace. Plain ``trim`` would leave tabs and no-break spaces."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def non_empty(text: str) -> str:
    """Convert empty strings to null."""
    return f"nullif({text}, '')"


def ticker(symbol: str) -> str:
    """Trim and uppercase a symbol. Blank values become null, but ``NA`` is a valid ticker."""
    return non_empty(f"upper({stripped(symbol)})")


def listed_ticker(symbol: str) -> str:
    """Normalize an index member's symbol to match price sources, which hyphenate the share class."""
    return f"replace({ticker(symbol)}, '.', '-')"
