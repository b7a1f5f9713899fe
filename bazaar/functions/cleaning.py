"""Cleaning rules for raw text columns.

All helpers take and return Columns and use only Spark built-ins, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that a raw CSV reader treats as missing (pandas' defaults
# that occur in delivered files). A field equal to one of these becomes NULL.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Country spellings (lower-cased, trimmed) and the ISO code each maps to.
COUNTRY_ALIASES = {
    "azerbaijan": "AZ", "az": "AZ",
    "turkey": "TR", "tr": "TR",
    "russia": "RU", "ru": "RU",
    "united states": "US", "usa": "US", "us": "US",
    "germany": "DE", "de": "DE",
    "georgia": "GE", "ge": "GE",
}

# Wide exact decimal used to read numeric text before validating or rounding.
EXACT_DECIMAL = "decimal(38,18)"
MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"
REVENUE = "decimal(38,2)"
PERCENT = "decimal(10,2)"

ID_MAX_CHARS = 50


def nullify_tokens(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """NULL when the whole field equals a missing-value token; text unchanged otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def clean_id(c: Column | str) -> Column:
    """Trim spaces and keep the first 50 characters; case is kept, '' stays ''."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(F.trim(col), 1, ID_MAX_CHARS)


def clean_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col)


def clean_code(c: Column | str) -> Column:
    """Upper-cased, trimmed code (status, segment, currency); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def normalize_country(c: Column | str, aliases: dict | None = None) -> Column:
    """Map known country spellings to ISO codes; other text is trimmed and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    table = aliases or COUNTRY_ALIASES
    lookup = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.lower(F.trim(col))), F.upper(F.trim(col)))


def parse_mixed_date(c: Column | str) -> Column:
    """Text with two dots is day.month.year, anything else an ISO date; midnight.

    Malformed text raises (ANSI casts), so a bad file fails the job loudly.
    """
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.like("%.%.%"), F.to_timestamp_ntz(col, F.lit("d.M.yyyy")))
        .otherwise(col.cast("timestamp_ntz"))
    )


def parse_order_ts(c: Column | str) -> Column:
    """ISO order time text to a zoneless timestamp; a zone suffix is ignored."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "T", " ").cast("timestamp_ntz")


def day_text(c: Column | str) -> Column:
    """The first ten characters of a timestamp text (its yyyy-MM-dd day)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring(col, 1, 10)


def day_of(c: Column | str) -> Column:
    return day_text(c).cast("date")


def as_decimal(c: Column | str) -> Column:
    """Numeric text read as an exact decimal (fails on malformed text)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(EXACT_DECIMAL)


def to_money(c: Column | str) -> Column:
    """Numeric text to money: rounded half away from zero to 2 places."""
    return F.round(as_decimal(c), 2).cast(MONEY)


def to_quantity(c: Column | str) -> Column:
    """Numeric text to an integer quantity, rounded half to even."""
    return F.bround(as_decimal(c), 0).cast("int")


def plain_decimal_text(c: Column) -> Column:
    """A decimal written without trailing zeros or point: 2.0 -> '2', 12.50 -> '12.5'."""
    text = c.cast(EXACT_DECIMAL).cast("string")
    return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")


def month_of(c: Column | str) -> Column:
    """First day of the month of a timestamp or date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col.cast("date"), "month")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp (no zone applied)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
