"""Strict parsers for the codes, dates and numbers that the sources send as strings.

Each returns null for malformed input, where a cast would raise or silently coerce it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.numeric import finite_or_null

# The patterns end in \z because $ would also accept a trailing line break.
PERIOD_PATTERN = r"^[0-9]{4}M(0[1-9]|1[0-2])\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
FIRST_WORD_PATTERN = r"^[^ \t\n\f\r]+[ \t\n\f\r]"

HEADER_SEPARATOR = " - "


def is_period(text: Column) -> Column:
    """Check whether the text is a monthly period such as `2024M03`. Never returns null."""
    return text.isNotNull() & text.rlike(PERIOD_PATTERN)


def period_start(text: Column) -> Column:
    """Return the first day of a period such as `2024M03`."""
    year = text.substr(1, 4).try_cast("int")
    month = text.substr(6, 2).try_cast("int")
    return F.when(is_period(text), F.make_date(year, month, F.lit(1)))


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and space padding. Reject `NaN` and `101,4`."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def header_name(header: Column) -> Column:
    """Flatten a (fuel, measure) column header to one name, skipping empty levels."""
    levels = (F.nullif(header[level], F.lit("")) for level in ("fuel", "measure"))
    return F.when(header.isNotNull(), F.trim(F.concat_ws(HEADER_SEPARATOR, *levels)))


def before_first_space(text: Column) -> Column:
    return F.substring_index(text, " ", 1)


def after_first_word(text: Column) -> Column:
    """Strip the first word. Text that is a single word or starts with whitespace is unchanged."""
    return F.regexp_replace(text, FIRST_WORD_PATTERN, "")
