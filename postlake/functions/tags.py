"""Tag list functions: a post's tags are one comma-separated string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between tags: a comma plus any white space directly after it.  The
# white space class is Java's \s: space, tab, newline, vertical tab, form feed
# and carriage return (a no-break space is not white space).
TAG_SEPARATOR = ",[ \\t\\n\\x0B\\f\\r]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_count(c: Column | str, if_null: int = -1) -> Column:
    """Number of comma-separated pieces: commas + 1.

    Empty and repeated pieces count, so '' gives 1 and ',' gives 2.  A null
    tag list gives ``if_null`` (-1, as the keyed and append tables store it).
    Counted from the string length, so no array is built.
    """
    c = _col(c)
    commas = F.length(c) - F.length(F.replace(c, F.lit(","), F.lit("")))
    return F.coalesce((commas + 1).cast("int"), F.lit(if_null).cast("int"))


def tag_split(c: Column | str) -> Column:
    """Split at each comma plus the white space after it.

    Keeps order, repeats, empty pieces (also a trailing one) and white space
    before a comma or at the start.  For a non-null input the array length
    equals :func:`tag_count`.
    """
    return F.split(_col(c), TAG_SEPARATOR, -1)


def distinct_tags(c: Column | str) -> Column:
    """The distinct pieces of a tag list, for counting rows that carry a tag."""
    return F.array_distinct(tag_split(c))
