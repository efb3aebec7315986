"""Parse pack sizes from free text such as `50ml*2 + 10g`."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The keyword that precedes each product variant, and the regex for a single quantity:
# an amount (group 1), a unit and an optional count (group 2).
OPTION_MARKER = "옵션"
QUANTITY_PATTERN = r"([0-9]+(?:\.[0-9]+)?) *(?:ml|mL|g)(?: *\* *([0-9]+))?"


def first_option_segment(
    text: Column, marker: str = OPTION_MARKER, whole_marker: bool = False
) -> Column:
    """Extract the first variant's text, or return the full text if there are no variants.

    By default the segment ends at any single character of the marker, so words that contain one,
    like 로션 (lotion), truncate it. With `whole_marker` it ends only at the next full marker.
    """
    escaped_marker = re.escape(marker)
    body_pattern = (
        rf"(?s:.*?)(?={escaped_marker}|\z)" if whole_marker else f"[^{escaped_marker}]*"
    )
    return F.when(
        text.contains(marker), F.regexp_extract(text, escaped_marker + body_pattern, 0)
    ).otherwise(text)


def extract_quantities(text: Column) -> Column:
    """Extract all quantity substrings verbatim, in order of appearance."""
    return F.regexp_extract_all(text, F.lit(QUANTITY_PATTERN), F.lit(0))


def sum_quantities(text: Column) -> Column:
    """Sum amount times count over all quantities, treating millilitres and grams as equivalent."""
    amounts, counts = (
        F.regexp_extract_all(text, F.lit(QUANTITY_PATTERN), F.lit(group))
        for group in (1, 2)
    )

    def add_quantity(total: Column, quantity: Column) -> Column:
        count = F.when(quantity["count"] == "", 1.0).otherwise(
            quantity["count"].cast("double")
        )
        return total + quantity["amount"].cast("double") * count

    return F.aggregate(
        F.arrays_zip(amounts.alias("amount"), counts.alias("count")),
        F.lit(0.0),
        add_quantity,
    )


def total_capacity(text: Column, whole_marker: bool = False) -> Column:
    """Return the first variant's total size: 0.0 if it has no quantity, null for null input."""
    return sum_quantities(
        first_option_segment(text.cast("string"), whole_marker=whole_marker)
    )
