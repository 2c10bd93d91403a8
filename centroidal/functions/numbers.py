"""Column expressions for delimited landing text and its numeric fields.

A landing line is split on ``,`` with no quoting, and trailing empty fields are
dropped, which is how ``String.split(",")`` behaves on the JVM.  A field counts
as numeric when, after trimming the characters ``U+0000``..``U+0020`` from both
ends, it is a Java double literal.  Everything here is a built-in Spark
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by Java's String.trim(): every code point up to U+0020.
_PAD = r"[\x00-\x20]"

# Java's Double.valueOf grammar (after trimming):
#   optional sign, then NaN or Infinity spelt exactly,
#   or decimal digits with optional point and exponent,
#   or a hexadecimal float with a binary exponent,
#   each of the last two with an optional f/F/d/D suffix.
JAVA_DOUBLE_PATTERN = (
    r"[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
)

_NUMERIC_FIELD = "^" + _PAD + "*" + JAVA_DOUBLE_PATTERN + _PAD + r"*\z"


def split_fields(value: Column, limit: int = -1) -> Column:
    """Split a line on commas, dropping trailing empty fields.

    ``\\z`` anchors at the very end: ``$`` would also match before a final
    carriage return and strip commas that are not trailing.  ``limit`` keeps
    the tail after ``limit - 1`` commas in one element, which is enough when
    only the first few fields are needed and the rest is a long note.
    """
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", limit)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, or null when the line is too short."""
    return F.get(fields, position)


# Every code point up to U+0020, the characters Java's String.trim() removes.
_PAD_CHARS = "".join(chr(i) for i in range(0x21))


def trim_java(text: Column) -> Column:
    """Trim every character up to U+0020 from both ends, as Java's trim does."""
    return F.trim(text, F.lit(_PAD_CHARS))


def head_fields(value: Column, count: int) -> Column:
    """The first ``count`` comma-separated fields (fewer when the line is short).

    ``substring_index`` cuts the line after the ``count``-th field with a plain
    byte scan, so a long tail (a note of several kilobytes) is never split.
    Trailing empty fields are not dropped: use this where an empty field
    fails the check anyway, and ``split_fields`` where the count must follow
    the JVM rule exactly.
    """
    return F.split(F.substring_index(value, ",", count), ",")


def is_java_double(text: Column) -> Column:
    """True when the text (padding allowed) is a Java double literal; null-safe."""
    return F.coalesce(text.rlike(_NUMERIC_FIELD), F.lit(False))


def parse_double(text: Column) -> Column:
    """The double value of a field already known to be a Java double literal.

    Spark's cast accepts the same suffixes and hexadecimal floats as Java, and
    the grammar check above rules out the spellings only Spark accepts
    (``nan``, ``inf``).
    """
    return trim_java(text).try_cast("double")


def is_blank(value: Column) -> Column:
    """True when the line holds nothing but characters up to U+0020."""
    return trim_java(value) == F.lit("")


def is_finite(x: Column) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
