"""Numeric parsing for crawled text. Invalid input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number formats. For the last pattern, only the integer part (group 1) is cast.
INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
DECIMAL_PATTERN = r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*\z"
INTEGER_PART_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    # The regex check is stricter than the cast, and faster than a failed cast.
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def remove_symbol(value: Column, symbol: str) -> Column:
    """Cast a value to string and remove every occurrence of `symbol`."""
    return F.replace(value.cast("string"), F.lit(symbol))


def strict_int(value: Column) -> Column:
    """Parse a 32-bit integer. Values with a fractional part return null."""
    return _cast_if_matches(value.cast("string"), INTEGER_PATTERN, "int")


def lenient_int(value: Column, data_type: str = "int") -> Column:
    """Parse a number, truncating toward zero. Exponents and overflow return null."""
    digits = F.regexp_extract(value.cast("string"), INTEGER_PART_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast(data_type)


def parse_price(value: Column) -> Column:
    """Parse `12,900` as 12900. Prices with a currency symbol return null."""
    return lenient_int(remove_symbol(value, ","))


def parse_percent(value: Column) -> Column:
    """Parse `81%` as 81. The range is not validated."""
    return lenient_int(remove_symbol(value, "%"))


def parse_indicator(value: Column, number: Column | None = None) -> Column:
    """Map true to 1 and false to 0, whether quoted or not.

    Other values fall back to `number`, which defaults to the value parsed as a smallint.
    """
    text = value.cast("string")
    number = lenient_int(value, "smallint") if number is None else number
    one, zero = (F.lit(flag).cast("smallint") for flag in (1, 0))
    return F.when(text == "true", one).when(text == "false", zero).otherwise(number)


def fallback_original_price(original_price: Column, sale_price: Column) -> Column:
    """Return the original price, falling back to the sale price if it is null or zero."""
    return F.coalesce(F.nullif(original_price, F.lit(0)), sale_price)


def coerce_rating(value: Column) -> Column:
    """Parse the average rating as a float: 0.0 if missing, null if malformed (such as `4,5`)."""
    text = F.coalesce(F.nullif(value.cast("string"), F.lit("")), F.lit("0"))
    return _cast_if_matches(text, DECIMAL_PATTERN, "float")


def plain_decimal(value: Column) -> Column:
    """Format a double as its shortest fixed-point string with at least one decimal: `110.0`."""
    value = value.cast("double") + F.lit(0.0)
    text = value.cast("string")
    return F.when(text.contains("E"), _expand_scientific_notation(value)).otherwise(
        text
    )


def _expand_scientific_notation(value: Column) -> Column:
    magnitude = F.abs(value)
    # Before Java 19, the default string form of a large double can include redundant digits.
    text_15, text_16, text_17 = (
        F.format_string(f"%.{places}e", magnitude) for places in (14, 15, 16)
    )
    scientific = (
        F.when(text_15.try_cast("double") == magnitude, text_15)
        .when(text_16.try_cast("double") == magnitude, text_16)
        .otherwise(text_17)
    )

    def to_fixed_point(text: Column) -> Column:
        digits = F.regexp_replace(text, r"\.|0*e.*", "")
        point_pos = F.substring_index(text, "e", -1).cast("int") + 1
        padded = F.rpad(digits, F.greatest(F.length(digits), point_pos + 1), "0")
        large_form = F.concat(
            F.left(padded, point_pos), F.lit("."), F.substr(padded, point_pos + 1)
        )
        small_form = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
        return F.when(point_pos > 0, large_form).otherwise(small_form)

    sign = F.when(value < 0, "-").otherwise("")
    return F.concat(sign, F.transform(F.array(scientific), to_fixed_point)[0])
