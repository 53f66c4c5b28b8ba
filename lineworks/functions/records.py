"""Parsers for the line layouts of the export files, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\\z"
# A plain integer: optional sign and digits.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
# A calendar date yyyy-mm-dd, optionally followed by a space and a clock time.
DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?\\z"
# An integer padded with spaces, as read from a fixed-width slice.
PADDED_INTEGER_PATTERN = "^ *[+-]?[0-9]+ *\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF line ends."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def year_after_marker(line: Column | str, marker: str = "year", skip: int = 6, width: int = 4) -> Column:
    """Integer read at a fixed offset after the first ``marker`` in the line.

    With the marker's first occurrence at character p (1-based), the
    characters p+skip to p+skip+width-1 (fewer at the line's end), with
    surrounding spaces removed, must form a base-10 integer; anything else,
    including a missing marker, gives NULL.  Matching is case-sensitive.
    """
    c = _col(line)
    p = F.instr(c, marker)
    piece = F.substring(c, p + F.lit(skip), width)
    return F.when((p > 0) & piece.rlike(PADDED_INTEGER_PATTERN), F.trim(piece).cast("int"))


def first_split(line: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before, text after or '' if absent)."""
    c = _col(line)
    at = F.instr(c, sep)
    key = F.when(at > 0, F.substring(c, F.lit(1), at - 1)).otherwise(c)
    value = F.when(at > 0, F.substring(c, at + F.lit(len(sep)), F.lit(1 << 30))).otherwise(F.lit(""))
    return key, value


def drop_trailing_empty_split(text: Column | str, sep: str = ",") -> Column:
    """Split at every ``sep`` and drop trailing empty pieces.

    The empty text gives one empty piece; a text of separators only gives
    none.  ``sep`` is a literal single character.
    """
    c = _col(text)
    quoted = "\\" + sep if not sep.isalnum() else sep
    trimmed = F.regexp_replace(c, f"{quoted}+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted, -1))
    )


def basket_record(line: Column | str) -> Column:
    """Parse ``customer:[p1,p2,...]`` into ``struct(customer, products)``.

    The customer is the text before the first ':'.  The text between the
    first and second ':' (or to the end) must hold a '[' and a later ']',
    else the result is NULL.  The product list lies between that part's first
    '[' and last ']' and is split at ',' with trailing empty items removed;
    an empty list is one empty product.  Nothing is trimmed.
    """
    c = _col(line)
    colon = F.instr(c, ":")
    customer = F.substring(c, F.lit(1), colon - 1)
    after = F.substring(c, colon + 1, F.lit(1 << 30))
    part = F.substring_index(after, ":", 1)
    lb = F.instr(part, "[")
    rb_from_end = F.instr(F.reverse(part), "]")
    rb = F.length(part) - rb_from_end + 1
    listing = F.substring(part, lb + 1, rb - lb - 1)
    ok = (colon > 0) & (lb > 0) & (rb_from_end > 0) & (rb > lb)
    return F.when(ok, F.struct(customer.alias("customer"), drop_trailing_empty_split(listing, ",").alias("products")))


def basket_products(line: Column | str) -> Column:
    """Only the product array of :func:`basket_record` (NULL for bad lines)."""
    return basket_record(line)["products"]


def strict_double(text: Column | str) -> Column:
    """A plain decimal number as double, NULL for anything else."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def strict_int(text: Column | str) -> Column:
    """A plain integer as int, NULL for anything else or on overflow."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def strict_date(text: Column | str) -> Column:
    """A valid yyyy-mm-dd date, optionally followed by a time; else NULL."""
    c = _col(text)
    return F.when(c.rlike(DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))
