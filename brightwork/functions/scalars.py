"""Column expressions used across the jobs.

All of them are built-in Spark expressions except :func:`java_double_string`,
which formats doubles the way report readers expect (Java's notation with the
shortest round-tripping digits).  Spark's own cast keeps Java's notation but
on Java 17 sometimes prints more digits than needed (``1e23`` comes out as
``9.999999999999999E22``), so the digits come from Python's shortest repr in
an Arrow-batched pandas UDF.  It only ever runs over aggregated output rows.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The token separators of the word count: space, tab, LF, CR and form feed.
# No other character separates, so a no-break space stays inside a token.
WHITESPACE_PATTERN = "[ \\t\\n\\r\\f]+"

# A decimal number as the checklist reader accepts it: optional sign, digits,
# optional fraction, optional exponent, and nothing after it, not even a line
# end.  NaN, Infinity and empty text fail.
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def is_eight_digits(col: Column | str) -> Column:
    """True when the text is exactly eight ASCII digits."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) == 8) & c.rlike("^[0-9]{8}$")


def is_decimal(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(DECIMAL_PATTERN)


def tokenize(col: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters of a line."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, WHITESPACE_PATTERN), lambda t: t != F.lit(""))


def decode_form_or_raw(col: Column | str) -> Column:
    """Form-decode UTF-8 text ('+' is a space, %XX are bytes), else keep it raw.

    Malformed UTF-8 becomes U+FFFD.  The text stays raw where any '%' is not
    followed by a two-character hexadecimal number of zero or more; as in
    Java's decoder, the first character may be a sign.
    """
    raw = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_url_decode(raw), raw)


_REPR = re.compile(r"^(-?)(\d+)(?:\.(\d*))?(?:e([+-]?\d+))?$")


def format_java_double(x: float | None) -> str | None:
    """Render a double as Java prints it, with the shortest round-trip digits.

    Plain notation with at least one fraction digit when 1e-3 <= |x| < 1e7,
    otherwise ``d.dddEn`` with no plus sign in the exponent.
    """
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, int_part, frac_part, exp = _REPR.match(repr(x)).groups()
    frac_part = frac_part or ""
    exp10 = int(exp or 0)
    digits = (int_part + frac_part).lstrip("0")
    # Decimal exponent of the first significant digit.
    point = len(int_part) + exp10 - (len(int_part + frac_part) - len((int_part + frac_part).lstrip("0")))
    digits = digits.rstrip("0") or "0"
    magnitude = abs(x)
    if 1e-3 <= magnitude < 1e7:
        if point <= 0:
            whole, frac = "0", "0" * (-point) + digits
        elif point >= len(digits):
            whole, frac = digits + "0" * (point - len(digits)), ""
        else:
            whole, frac = digits[:point], digits[point:]
        return f"{sign}{whole}.{frac or '0'}"
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{point - 1}"


@pandas_udf(StringType())
def _java_double_udf(values: pd.Series) -> pd.Series:
    return pd.Series([format_java_double(float(v)) for v in values], dtype=object)


def java_double_string(col: Column | str) -> Column:
    """Java's ``Double.toString`` layout with shortest digits; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(_java_double_udf(c))


def null_as_none(text: Column) -> Column:
    """Write a missing value as the word None, as the reports do."""
    return F.coalesce(text, F.lit("None"))
