"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions run inside whole-stage code generation with no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text placed before a date by ``prefix_label`` ("Datas" is Portuguese for "dates").
DATE_LABEL_PREFIX = "Datas: "

# Strict forms accepted in delivered files: a year-month-day date with four
# year digits and one- or two-digit month and day, and a decimal measure that
# may carry an exponent and surrounding spaces.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
NUMBER_TEXT_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
NAN_TEXT_PATTERN = r"^ *nan *\z"

# Coordinates as delivered: degrees with decimals and a hemisphere letter
# (S and W mark negative values).
COORDINATE_PATTERN = r"^([0-9]+\.[0-9]+)([A-Za-z])\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable(c: str | Column) -> Column:
    """True for a reading that is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def zero_if_null(c: str | Column) -> Column:
    """An empty reading taken as 0.0, as the panel mean does by default."""
    return F.coalesce(col_of(c), F.lit(0.0))


def abs_gap(a: str | Column, b: str | Column) -> Column:
    """Absolute difference of two measures."""
    return F.abs(col_of(a) - col_of(b))


def exceeds(gap: str | Column, threshold: float) -> Column:
    """Strictly above the threshold and not NaN (NaN compares greater in Spark)."""
    gap = col_of(gap)
    return (gap > F.lit(threshold)) & ~F.isnan(gap)


def decade_of(dt: str | Column) -> Column:
    """floor(year / 10) * 10 as INT."""
    return (F.floor(F.year(col_of(dt)) / 10) * 10).cast("int")


def month_index(dt: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    dt = col_of(dt)
    return F.year(dt) * 12 + F.month(dt) - 1


def in_reference_period(dt: str | Column, first_year: int = 1951, last_year: int = 1980) -> Column:
    """dt within [first_year-01-01, last_year-12-01]; comparable on the raw column
    so that Parquet row-group statistics can skip other years."""
    dt = col_of(dt)
    return (dt >= F.lit(f"{first_year}-01-01").cast("date")) & \
        (dt <= F.lit(f"{last_year}-12-01").cast("date"))


def split_fields(line: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty fields (no quote handling)."""
    import re
    return F.split(col_of(line), re.escape(sep), -1)


def field_at(fields: str | Column, index: int, strict: bool = False) -> Column:
    """Zero-based field access. A shorter record gives NULL, or with
    ``strict`` fails the job (ANSI array indexing)."""
    fields = col_of(fields)
    return fields[index] if strict else F.get(fields, index)


def parse_date_text(text: str | Column) -> Column:
    """A real calendar date written y-m-d with a four-digit year and one- or
    two-digit month and day; NULL for anything else (month 13, Feb 30, ...)."""
    text = col_of(text)
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, "y-M-d"))


def strict_date(text: str | Column) -> Column:
    """Year-month-day text (one- or two-digit month and day) as a DATE; an
    impossible or malformed date fails the job under ANSI mode."""
    return F.to_date(col_of(text), "y-M-d")


def is_measure_text(text: str | Column) -> Column:
    """Empty, a decimal number (exponent and surrounding spaces allowed) or nan."""
    text = col_of(text)
    return (text == "") | text.rlike(NUMBER_TEXT_PATTERN) | text.rlike(NAN_TEXT_PATTERN)


def parse_measure_text(text: str | Column) -> Column:
    """Typed value of a measure accepted by ``is_measure_text``: empty gives NULL,
    nan gives NaN; anything not accepted gives NULL."""
    text = col_of(text)
    return (F.when(text.rlike(NUMBER_TEXT_PATTERN), F.trim(text).cast("double"))
            .when(text.rlike(NAN_TEXT_PATTERN), F.lit(float("nan"))))


def strict_measure(text: str | Column) -> Column:
    """Measure parsed the strict way: empty is 0.0, anything else must cast
    (ANSI mode makes a malformed value fail the job)."""
    text = col_of(text)
    return F.coalesce(F.nullif(text, F.lit("")).cast("double"), F.lit(0.0))


def epoch_seconds(dt: str | Column) -> Column:
    """Whole days since 1970-01-01 times 86400, negative before 1970."""
    return F.unix_date(col_of(dt)).cast("long") * F.lit(86400)


def year_label(dt: str | Column) -> Column:
    return F.date_format(col_of(dt), "yyyy")


def date_label(dt: str | Column) -> Column:
    return F.date_format(col_of(dt), "yyyy-MM-dd")


def value_label(value: str | Column) -> Column:
    """Two-decimal label rounded half away from zero from the value's decimal
    text form (so 2.675 gives 2.68), NaN as 'NaN'. Spark rounds a double
    through its decimal text with HALF_UP, with no intermediate rounding."""
    value = col_of(value)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(value), F.lit("NaN"))
            .otherwise(F.format_string("%.2f", F.round(value, 2))))


def prefix_label(c: str | Column, prefix: str = DATE_LABEL_PREFIX) -> Column:
    """A fixed text before the column's text form."""
    return F.concat(F.lit(prefix), F.date_format(col_of(c), "yyyy-MM-dd"))


def signed_coordinate(text: str | Column) -> Column:
    """'39.69N' -> 39.69, '51.11S' -> -51.11, '138.17W' -> -138.17; NULL when
    the text is not digits, point, digits, letter."""
    text = col_of(text)
    number = F.regexp_extract(text, COORDINATE_PATTERN, 1)
    letter = F.regexp_extract(text, COORDINATE_PATTERN, 2)
    magnitude = number.cast("double")
    return F.when(text.rlike(COORDINATE_PATTERN),
                  F.when(letter.isin("S", "W"), -magnitude).otherwise(magnitude))


def hemisphere(latitude: str | Column) -> Column:
    """'N' or 'S' from the last letter of a latitude text."""
    latitude = col_of(latitude)
    return (F.when(latitude.endswith("N"), F.lit("N"))
            .when(latitude.endswith("S"), F.lit("S")))


def fold_case(c: str | Column) -> Column:
    """Case folding: upper then lower maps e.g. 'ß' and 'SS' to 'ss'."""
    return F.lower(F.upper(col_of(c)))
