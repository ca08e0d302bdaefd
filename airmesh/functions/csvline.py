"""Column expressions that split delivered CSV lines into fields inside the JVM.

A field is either double-quoted, holding commas and ``""`` for a quote mark, or unquoted text
without commas or quotes; blanks around a field are dropped. The line is prefixed with a comma
so that every field, including an empty first one, starts with a comma: that keeps every regular
expression match non-empty. All quantifiers are possessive, so a malformed line fails in linear
time instead of backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
MISSING = "\\N"

# One field after its leading comma: blanks, then a quoted run or an unquoted run, then blanks.
_FIELD = r',[ ]*+("(?:[^"]|"")*+"|[^,"]*+)[ ]*+'
_LINE = r'^(?:,[ ]*+(?:"(?:[^"]|"")*+"[ ]*+|[^,"]*+))*+$'


def strip_line(line: Column) -> Column:
    """Drops one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, f"^{BOM}", ""), "\r$", "")


def well_formed(clean: Column) -> Column:
    """True when every quote that opens a field also closes it, so the line splits into fields."""
    return F.concat(F.lit(","), clean).rlike(_LINE)


def raw_fields(clean: Column) -> Column:
    """The fields of a well-formed line as written, quotes kept, surrounding blanks removed."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(_FIELD), 1)
    return F.transform(tokens, lambda t: F.rtrim(t))


def values(fields: Column) -> Column:
    """The values of a raw field array: a quoted field loses its quotes and ``""`` becomes ``"``
    (an empty quoted field is the empty string); an unquoted empty field or ``\\N`` is null."""
    def one(t: Column) -> Column:
        quoted = t.startswith('"')
        inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
        return (F.when(quoted, inner)
                .when((t == F.lit("")) | (t == F.lit(MISSING)), F.lit(None).cast("string"))
                .otherwise(t))
    return F.transform(fields, one)


INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_number(text: Column, dtype: str) -> Column:
    """Text as a number of ``dtype`` ('bigint', 'int' or 'double'); null when it is not plainly a
    number of that type (``'1.5'`` is no integer; an integer out of range is null)."""
    pattern = DECIMAL_TEXT if dtype == "double" else INTEGER_TEXT
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def is_bad_number(text: Column, dtype: str) -> Column:
    """A present value that is not a valid number of ``dtype``."""
    return text.isNotNull() & as_number(text, dtype).isNull()


def trim_controls(text: Column) -> Column:
    """Removes every character up to U+0020 from both ends, as Java's ``String.trim`` does."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
