"""Column expressions that use only built-in Spark functions and behave the same in ANSI mode."""

from shelfline.functions.capacity import (
    extract_quantities,
    first_option_segment,
    total_capacity,
)
from shelfline.functions.names import (
    clean_name,
    collapse_whitespace,
    strip_bracket_tags,
)
from shelfline.functions.numbers import (
    coerce_rating,
    fallback_original_price,
    lenient_int,
    parse_indicator,
    parse_percent,
    parse_price,
    plain_decimal,
    strict_int,
)
from shelfline.functions.paths import (
    directory_of,
    file_name,
    snapshot_time,
    source_stem,
)
from shelfline.functions.reviews import clean_review_gauges
from shelfline.functions.times import restamp_created_at, strict_timestamp

__all__ = [
    "clean_name",
    "clean_review_gauges",
    "coerce_rating",
    "collapse_whitespace",
    "directory_of",
    "extract_quantities",
    "fallback_original_price",
    "file_name",
    "first_option_segment",
    "lenient_int",
    "parse_indicator",
    "parse_percent",
    "parse_price",
    "plain_decimal",
    "restamp_created_at",
    "snapshot_time",
    "source_stem",
    "strict_int",
    "strict_timestamp",
    "strip_bracket_tags",
    "total_capacity",
]
