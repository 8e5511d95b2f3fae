"""Code normalisation: control-character trimming and zero stripping."""

from __future__ import annotations

# Leading or trailing characters at or below U+0020 (space and all ASCII
# control characters), the set Java's String.trim removes. Written as a SQL
# string literal, whose backslashes are unescaped once by the parser.
_EDGE_CONTROL = r"'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"


def trim_sql(x: str) -> str:
    """Remove leading and trailing characters at or below U+0020.

    Spark's ``trim`` only removes spaces, so a ``\\r`` or tab would survive.
    """
    return f"regexp_replace({x}, {_EDGE_CONTROL}, '')"


def strip_zeros_sql(x: str) -> str:
    """Drop leading ``0`` characters; a code of zeros only becomes ``''``."""
    return f"regexp_replace({x}, '^0+', '')"
