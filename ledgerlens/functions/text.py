"""String helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts: ASCII controls and
# space, the information separators, NEL, no-break space, and the Unicode
# space separators. Written as a regular-expression class that both Java and
# RE2 understand, so SQL checks can use the same pattern.
BLANK_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
STRIP_PATTERN = f"^{BLANK_CLASS}+|{BLANK_CLASS}+$"

# The same characters as a plain set, for Spark's btrim, which removes any of
# them from both ends without a regular expression.
BLANK_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_blank(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; nulls stay null.

    Spark's ``trim`` removes only the ASCII space, so tabs and no-break
    spaces would survive it. Most texts have nothing to remove, which their
    first and last characters tell sooner than a trim.
    """
    c = F.col(col) if isinstance(col, str) else col
    padded = F.substring(c, 1, 1).isin(*BLANK_CHARS) | F.substring(c, -1, 1).isin(*BLANK_CHARS)
    return F.when(padded, F.btrim(c, F.lit(BLANK_CHARS))).otherwise(c)
