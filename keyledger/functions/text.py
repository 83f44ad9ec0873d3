"""Text predicates and case mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's white space (Character.isWhitespace): tab to carriage return, the four
# separators U+001C-U+001F, and the Unicode space, line and paragraph
# separators other than the three no-break spaces.
JAVA_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                   "\u2008\u2009\u200a\u2028\u2029\u205f\u3000")
# Characters Java's String.trim removes: everything up to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def is_blank(s: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return s.isNull() | (F.btrim(s, F.lit(JAVA_WHITESPACE)) == "")


def upper_root(s: Column) -> Column:
    """Full Unicode upper-casing of no particular locale ('ß' -> 'SS',
    dotless 'ı' -> 'I'), whatever the machine's own locale; null stays null;
    nothing is trimmed."""
    return F.collate(F.upper(F.collate(s, "UNICODE")), "UTF8_BINARY")


def java_trim(s: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, like Java's trim."""
    return F.btrim(s, F.lit(TRIM_CHARS))
