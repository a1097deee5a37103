"""Column expressions for raw delimited lines.

A delimited line is split with JVM-side expressions only: lines without a
double quote take the ``split`` fast path; quoted lines are validated against
the full-line CSV grammar and tokenised with one regular expression.  Quotes
are removed only from the fields that are actually selected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a double-quoted run where "" is a literal quote, or an
# unquoted run free of commas and quotes.  Possessive quantifiers keep the JVM
# regex engine from recursing over long free-text fields.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
PLAIN_FIELD = r'[^,"]*+'
FIELD = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
LINE_GRAMMAR = f"^{FIELD}(?:,{FIELD})*+\\z"

BOM = "\ufeff"


def strip_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_leading_bom(c: Column) -> Column:
    """Remove a leading byte-order mark (U+FEFF)."""
    return F.when(c.startswith(BOM), c.substr(F.lit(2), F.length(c))).otherwise(c)


def has_quote(c: Column) -> Column:
    return F.instr(c, '"') > 0


def well_quoted(c: Column) -> Column:
    """True when the line follows the CSV quoting grammar."""
    return c.rlike(LINE_GRAMMAR)


def split_fields(c: Column) -> Column:
    """Raw CSV fields of a line as an array of strings, quotes still on.

    Null when a quoted field is not closed or a quote appears inside an
    unquoted field.
    """
    tokenised = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(f",({FIELD})"), 1)
    return (
        F.when(~has_quote(c), F.split(c, ",", -1))
        .when(well_quoted(c), tokenised)
    )


def strip_quotes(c: Column) -> Column:
    """Field text without its surrounding quotes; "" inside becomes "."""
    inner = F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.when(c.startswith('"') & (F.length(c) >= 2) & c.endswith('"'), inner).otherwise(c)


def unquote(c: Column) -> Column:
    """Field value: quotes removed, and an empty field (quoted or not) is null."""
    return F.nullif(strip_quotes(c), F.lit(""))


def ascii_trim(c: Column) -> Column:
    """Trim ASCII spaces only; a no-break space is kept."""
    return F.trim(c)
