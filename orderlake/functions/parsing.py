"""Typing of landed text fields.

Landed records carry every business field as text exactly as delivered.
These helpers turn that text into typed values with built-in Spark
expressions only, so they stay inside whole-stage code generation.
Unparsable text becomes NULL; nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by `trim_ws`: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"

# A year-month-day date written with '-' or '/', month and day with or
# without a leading zero.
DATE_PATTERN = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$"

# Date text as accepted by `parse_date_text`: the date, then optionally a 'T'
# or a space and anything (DOTALL, and \z so a trailing line break is not skipped).
DATE_TEXT_PATTERN = r"(?s)^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}([T ].*)?\z"

# A plain decimal number with a dot separator, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# A floating-point number: as above, optionally with an exponent ('1e3').
FLOAT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Statuses that the dashboard groups as cancelled orders, compared after
# trimming and lower-casing.
CANCELLED_STATUSES = ("cancelled", "canceled", "annulée", "annulee", "cancel", "refunded", "rejected")
CANCELLED_GROUP = "Commandes annulées"
VALIDATED_GROUP = "Commandes validées"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF at both ends (``trim`` removes only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_date_text(c: Column | str) -> Column:
    """Parse the text before any 'T' or space as year-month-day.

    '-' or '/' separate the parts and leading zeros are optional; impossible
    dates such as 2025-02-30 and anything else give NULL. A pattern check
    admits only that shape (with any suffix starting at a 'T' or space);
    Spark's date cast, which reads ``yyyy-[m]m-[d]d`` and ignores such a
    suffix, then does the calendar check without a per-row formatter.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.translate(c, "/", "-").try_cast("date"))


def parse_number_text(c: Column | str) -> Column:
    """A dot-decimal number as ``decimal(38,10)``; NULL for 'NaN', '12,50', words or blanks."""
    text = trim_ws(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,10)"))


def parse_double_text(c: Column | str) -> Column:
    """A number as a double, white space around it ignored; 0 for anything else, infinity and NULL included."""
    text = F.btrim(_col(c), F.lit(WHITESPACE + "\v\f"))
    number = F.when(text.rlike(FLOAT_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)


def parse_quantity_text(c: Column | str) -> Column:
    """A number truncated toward zero to an int ('3.7' is 3); NULL when unparsable."""
    return parse_number_text(c).try_cast("int")


def to_cents(c: Column) -> Column:
    """Round a decimal half up to two places as ``decimal(12,2)``; NULL on overflow."""
    return F.round(c, 2).try_cast("decimal(12,2)")


def money(c: Column, precision: int = 18) -> Column:
    """Cast an exact money total to ``decimal(precision,2)``, rounding half up."""
    return F.round(c, 2).cast(f"decimal({precision},2)")


def mean_cents(total: Column, count: Column) -> Column:
    """Exact mean of money rounded half up to cents: ``total / count`` in decimals.

    Spark divides decimals exactly (to at least six places) before rounding, so
    a mean landing on half a cent rounds away from zero, as integer cents would.
    """
    return F.when(count > 0, F.round(total / count, 2).cast("decimal(18,2)"))


def status_group(c: Column | str) -> Column:
    """Dashboard status group: cancelled-like words versus everything else (NULL included).

    White space around the word doesn't count, whether ASCII or not.
    """
    s = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(s.isin(*CANCELLED_STATUSES), F.lit(CANCELLED_GROUP)).otherwise(F.lit(VALIDATED_GROUP))
