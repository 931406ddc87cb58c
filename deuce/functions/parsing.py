"""Strict text-to-value parsing and the derived values of the load.

Spark's casts are lenient: they trim spaces and accept words such as
``Infinity``.  The feed rules are stricter, so every conversion first checks
the whole text against a pattern and only then casts.  All functions return
NULL for NULL input and never raise, so one bad cell cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a whole cell must look like.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"
COMPACT_DATE_PATTERN = r"[0-9]{8}"

# Numbers beyond the range of the stored integer columns count as untypeable.
LARGEST_NUMBER = 2**31 - 1


def _whole(c: Column, pattern: str) -> Column:
    """Whether all of the text matches, a final line break included."""
    return c.rlike(rf"\A(?:{pattern})\z")


def is_decimal_text(c: Column) -> Column:
    return _whole(c, DECIMAL_PATTERN)


def is_integer_text(c: Column) -> Column:
    return _whole(c, INTEGER_PATTERN)


OTHER_THAN_DECIMAL = "[^0-9+.eE-]"


def parse_decimal(c: Column) -> Column:
    """Decimal text ('12', '12.0', '90.6', '1e3') as a double; NULL for
    other text and for numbers beyond ``LARGEST_NUMBER``.

    Text made only of digits, signs, points and exponent marks that also
    casts to a double is exactly the text matching ``DECIMAL_PATTERN``; the
    search for any other character is cheaper than matching the whole pattern and
    rules out the words, spaces and suffixes a plain cast would accept.
    """
    value = F.when(~c.rlike(OTHER_THAN_DECIMAL), c.try_cast("double"))
    return F.when(F.abs(value) <= LARGEST_NUMBER, value)


def parse_integer(c: Column) -> Column:
    """Integer text as an int; NULL for other text or values out of range."""
    return F.when(is_integer_text(c), c.try_cast("int"))


def parse_compact_date(c: Column) -> Column:
    """``yyyyMMdd`` text as a date; NULL for other text or impossible dates."""
    return F.when(_whole(c, COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def round_to_int(c: Column) -> Column:
    """Round to the nearest integer, halves to even (90.6 -> 91, 2.5 -> 2)."""
    return F.bround(c, 0).cast("int")


def birth_year_from_age(season: Column, age: Column) -> Column:
    """Season minus the whole years of age; NULL when the age is missing."""
    return (season - F.floor(age)).cast("int")


def fit_length(c: Column, limit: int) -> Column:
    """Cut trailing spaces that exceed a column's length limit.

    A text column of limited length stores a longer value only when the
    excess characters are all spaces; those are cut.  Longer values with other
    characters are rejected by the max-length check, not altered here.
    """
    return (
        F.when((F.char_length(c) > limit) & (F.char_length(F.rtrim(c)) <= limit), F.substring(c, 1, limit))
        .otherwise(c)
    )
