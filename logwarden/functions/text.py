"""Line cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a text decoder inserts for undecodable bytes.
REPLACEMENT_CHAR = "�"

# Unicode white space as Python's str.strip() sees it: tab, line feed, vertical
# tab, form feed, carriage return, the four information separators, space,
# next line, no-break space, ogham space mark, the en quad to hair space run,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def clean_line(line: Column) -> Column:
    """Remove U+FFFD marks, then strip leading and trailing Unicode white space.

    Inner white space and every other character (a byte-order mark included)
    are kept, so cleaning twice changes nothing. Both steps are plain
    character operations (no regular expression).
    """
    no_marks = F.replace(line, F.lit(REPLACEMENT_CHAR), F.lit(""))
    return F.trim(no_marks, F.lit(WHITE_SPACE))


def is_content(cleaned: Column) -> Column:
    """True for a cleaned line that is neither empty nor a '#' comment."""
    return (F.length(cleaned) > 0) & ~cleaned.startswith("#")


def _char_class(chars: str) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in chars)


# The first character of a cleaned line is the first raw character that is
# neither white space nor U+FFFD, so content lines are recognisable on the raw
# text with one anchored scan.
_SKIP = _char_class(WHITE_SPACE + REPLACEMENT_CHAR)
CONTENT_PATTERN = f"^[{_SKIP}]*[^{_SKIP}#]"


def is_content_raw(line: Column) -> Column:
    """is_content(clean_line(line)), evaluated on the raw line."""
    return line.rlike(CONTENT_PATTERN)


def nonempty_or_null(c: Column) -> Column:
    """regexp_extract gives '' for no match; turn that into null."""
    return F.when(c != "", c)
