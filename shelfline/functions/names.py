"""Product name normalization and marketing tag extraction.

Whitespace means ASCII whitespace throughout, so non-breaking spaces are preserved.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bracket pairs that enclose tags, in removal order.
TAG_BRACKETS = ("[]", "{}", "()")


def strip_bracket_tags(name: Column) -> Column:
    """Remove each single-line bracketed span and the whitespace after it, then trim.

    Matching is non-greedy: `[a[b]c] d` becomes `c] d`. Unclosed brackets are kept.
    """
    for opening, closing in TAG_BRACKETS:
        name = F.regexp_replace(name, rf"\{opening}.*?\{closing}\s*", "")
    return F.trim(name)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space, then trim."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def clean_name(name: Column) -> Column:
    """Normalize a product name for storage by removing tags and extra whitespace."""
    return collapse_whitespace(strip_bracket_tags(name.cast("string")))


def extract_square_bracket_tags(name: Column) -> Column:
    """Return the distinct non-empty `[...]` tags in a raw name, trimmed and ASCII-lowercased."""
    lowercase_name = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    tags = F.transform(
        F.regexp_extract_all(lowercase_name, F.lit(r"\[(.*?)\]")),
        lambda tag: F.trim(tag),
    )
    return F.array_distinct(F.array_remove(tags, ""))
