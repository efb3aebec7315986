"""Metadata extracted from snapshot paths: directory, capture time, date and category."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.config import CURATED_AREA, FEED_FOLDERS, RAW_AREA, CategoryRule

UNDATED = "none"


def relative_path(uri: Column, root: str) -> Column:
    """Decode a percent-encoded file URI into a path relative to the absolute folder `root`."""
    encoded_path = F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded_path, F.lit(len(root) + 2))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def directory_of(path: Column) -> Column:
    """Return the parent directory, or an empty string for a bare file name."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def source_stem(name: Column) -> Column:
    """Strip the last extension from a file name. Leading dots do not start an extension."""
    return F.regexp_replace(name, r"(?s)\A(\.*[^.].*)\.[^.]*\z", "$1")


def snapshot_time(name: Column) -> Column:
    """Format the six digits ending a file name (before any `.json`) as `HH:mm:ss`.

    Defaults to midnight. The digits are not validated, so a name that ends in a date produces a
    time like `25:07:16`.
    """
    suffix = F.right(name, F.lit(len("000000.json")))
    digits = F.lpad(F.regexp_extract(suffix, r"([0-9]{6})(?:\.json)?\z", 1), 6, "0")
    return F.concat_ws(":", *(F.substring(digits, start, 2) for start in (1, 3, 5)))


def parse_compact_date(digits: Column) -> Column:
    """Parse eight digits as `yyyyMMdd`. Invalid dates return null."""
    iso_date = F.concat_ws(
        "-", *(F.substring(digits, *part) for part in ((1, 4), (5, 2), (7, 2)))
    )
    return F.when(
        (F.length(digits) == 8) & ~digits.startswith("0000"), iso_date.try_cast("date")
    )


def name_date(name: Column) -> Column:
    """Parse the first sequence of exactly eight digits in a file or folder name as a date."""
    return parse_compact_date(F.regexp_extract(name, r"(?<![0-9])[0-9]{8}(?![0-9])", 0))


def run_dates(name: Column) -> Column:
    """Return the distinct `yyyyMMdd` dates in a name (usually one) joined by `-`, or `none`.

    A daily run reads the files whose names contain its date, so partitioning by this value isolates
    the run's output from the output of files it does not read.
    """
    month_and_day = "(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"
    dates = F.regexp_extract_all(name, F.lit(f"(?=([0-9]{{4}}{month_and_day}))"))
    return F.coalesce(
        F.nullif(F.array_join(F.array_distinct(dates), "-"), F.lit("")), F.lit(UNDATED)
    )


def extract_feed(path: Column) -> Column:
    """Return the feed whose folder contains the path, or null if there is none."""
    feeds = (
        F.when(path.startswith(f"{RAW_AREA}/{folder}/"), feed)
        for feed, folder in FEED_FOLDERS.items()
    )
    return F.coalesce(*feeds)


def build_snapshot_folder_name(path: Column, kind: str) -> Column:
    """Build the Parquet folder name for a snapshot's rows of the given `kind`."""
    return F.concat(F.lit("pp_"), source_stem(file_name(path)), F.lit(f"_{kind}"))


def extract_snapshot_stem(folder: Column) -> Column:
    """Extract a snapshot's file stem from the name of one of its Parquet folders."""
    return F.regexp_replace(folder, r"\App_|_[^_]*\z", "")


def curated_directory(directory: Column) -> Column:
    """Map a raw directory to the corresponding curated output directory."""
    return F.regexp_replace(directory, rf"\A{RAW_AREA}(?=/|\z)", CURATED_AREA)


def category_label(lowered: Column, rules: Iterable[CategoryRule]) -> Column:
    """Return the label of the first rule whose keyword appears in a lowercased path, or null.

    Rules are evaluated in ascending order of `priority`.
    """
    sorted_rules = sorted(rules, key=lambda rule: rule.priority)
    labels = [
        F.when(lowered.contains(rule.keyword), rule.label) for rule in sorted_rules
    ]
    return F.coalesce(*labels, F.lit(None).cast("string"))
