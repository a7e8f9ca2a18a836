"""Strict parsing of raw input text and human-readable number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept "NaN", "1f", "0x1p3" or "2024-1-1T05".
_DECIMAL_PATTERN = r"\A *([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?) *\z"
_ISO_DATE_PATTERN = r"\A *((?!0000)\d{4}-\d{2}-\d{2}) *\z"

# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign, exponent and outer spaces; null if invalid."""
    number = F.regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN. A conditional
    # would reference the expression twice and therefore parse it twice.
    return F.nanvl(number % float("inf"), F.lit(None))


def parse_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd date with optional outer spaces; null if invalid."""
    return F.regexp_extract(text, _ISO_DATE_PATTERN, 1).try_cast("date")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields; double-quoted fields may contain commas and escaped quotes."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return F.transform(fields, _unquote)


def label_or_all(key: Column | str) -> Column:
    """Cast a grouping key to string, using ``all`` for subtotal rows where the key is null."""
    return F.coalesce(
        (F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("all")
    )


def format_quantity(
    value: Column, unit: str, decimals: int = 0, commas: bool = False
) -> Column:
    """Format a number with its unit, e.g. ``10,964 MW``. Rounds half to even and preserves null."""
    formatted = F.format_number(F.bround(value, decimals), decimals)
    return F.concat(
        formatted if commas else F.replace(formatted, F.lit(",")), F.lit(unit)
    )
