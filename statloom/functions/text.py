"""Text cleaning, pattern matching and pseudonymization."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sha1,
    when,
)

from statloom.functions import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` strips only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return coalesce(trim(text) == "", lit(True))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def paste(*parts: ColumnOrName, sep: str = " ") -> Column:
    """Cast values to strings and concatenate them with ``sep``, skipping nulls."""
    return concat_ws(sep, *(as_column(part).cast("string") for part in parts))


def format_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values`` or the column of that name. Nulls render as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(values.get(name, name))
    return paste(*parts, sep="")


def detect(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text, preserving nulls."""
    return as_column(text).rlike(pattern)


def extract(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first regex match. Return null for no match and an empty string for an empty match."""
    return when(detect(text, pattern), regexp_extract(text, pattern, group))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into an array of lowercase words, each a maximal sequence of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), lit(0))


def pseudonymize(value: ColumnOrName, salt: str) -> Column:
    """Return the SHA-1 hex digest of the salt followed by the value. Preserves nulls and works as a join key."""
    return sha1(concat(lit(salt), as_column(value).cast("string")))
