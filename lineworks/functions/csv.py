"""Field splitting for delimited export lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_fields(line: Column | str, sep: str = ",") -> Column:
    """Split at every ``sep``, ignoring quotes; trailing empty fields stay."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, re.escape(sep), -1)


def quoted_fields(line: Column | str, sep: str = ",") -> Column:
    """Split at the character ``sep`` honouring double quotes; NULL when the line is malformed.

    A field that starts with a double quote runs to its closing quote and may
    hold separators; a doubled quote inside stands for one quote and the
    enclosing quotes are removed.  Other fields end at the next separator.  A line
    with an unclosed quote, or with text after a closing quote before the next
    separator, gives NULL.
    """
    c = F.col(line) if isinstance(line, str) else line
    # One field after its leading separator: a quoted field (doubled quotes inside)
    # or an unquoted field that does not start with a quote.  Possessive
    # quantifiers keep very long fields from exhausting the regex stack.
    s = re.escape(sep)
    field = f'(?:"(?:[^"]++|"")*+"|(?!")[^{s}]*+)'
    prefixed = F.concat(F.lit(sep), c)
    raw = F.regexp_extract_all(prefixed, F.lit(f"{s}({field})"), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    return F.when(prefixed.rlike(f"^(?:{s}{field})++\\z"), unquoted)
