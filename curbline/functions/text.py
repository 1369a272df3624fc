"""Strict conversions between strings and typed values.

Spark's built-in casts accept exponents, ``NaN``, partial dates and more. These indicate a
malformed feed, so strings are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\r\n\f\v"

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(ASCII_WHITE_SPACE)), F.lit(""))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse trimmed text as a string, int, double, decimal or timestamp_ntz; null if invalid."""
    if data_type == "string":
        return text
    pattern = {"int": INTEGER_PATTERN, "timestamp_ntz": TIMESTAMP_PATTERN}.get(
        data_type, DECIMAL_PATTERN
    )
    value = text.try_cast(data_type)
    return F.when(
        text.rlike(pattern), finite(value) if data_type == "double" else value
    )


def format_value(value: Column, data_type: str) -> Column:
    """Format a value as text that :func:`parse_value` accepts; null for null, NaN and infinity."""
    if data_type == "double":
        return _expand_scientific_notation(finite(value))
    if data_type == "timestamp_ntz":
        return F.substring_index(value.cast("string"), ".", 1)
    return value.cast("string")


def _expand_scientific_notation(number: Column) -> Column:
    """Convert Spark's ``d.dddEn`` notation to a plain decimal string without losing precision."""
    text = number.cast("string")
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    point_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    zero = F.lit("0")
    unsigned = (
        F.when(
            point_pos <= 0, F.concat(F.lit("0."), F.repeat(zero, -point_pos), digits)
        )
        .when(
            point_pos >= F.length(digits),
            F.concat(digits, F.repeat(zero, point_pos - F.length(digits))),
        )
        .otherwise(
            F.concat(
                F.left(digits, point_pos), F.lit("."), F.substr(digits, point_pos + 1)
            )
        )
    )
    sign = F.when(number < 0, "-").otherwise("")
    return F.when(text.contains("E"), F.concat(sign, unsigned)).otherwise(text)
