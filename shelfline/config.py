"""Configuration for the crawler's output: feeds, field names and category rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

RANK_FEED = "rank"
BRAND_FEED = "pb"

# Top-level data lake folders and each feed's subfolder.
RAW_AREA = "raw_data"
CURATED_AREA = "preprocessed_data"
FEED_FOLDERS = {RANK_FEED: "non_pb", BRAND_FEED: "pb"}

# The three tables that every snapshot is split into.
PRODUCT_KIND = "product"
FLAG_KIND = "flag"
REVIEW_KIND = "reviewDetail"
TABLE_KINDS = (PRODUCT_KIND, FLAG_KIND, REVIEW_KIND)

# File name prefix that identifies category rankings.
RANKING_FILE_PREFIX = "rank"

# Raw fields, grouped by role. Names are matched case-insensitively.
REQUIRED_FIELDS = (
    "goodsname",
    "createdat",
    "saleprice",
    "originalprice",
    "ispb",
    "issoldout",
)
INDICATOR_FIELDS = ("ispb", "issoldout")
COUNT_FIELDS = ("rank", "numofreviews")
STAR_SHARE_FIELDS = ("pctof5", "pctof4", "pctof3", "pctof2", "pctof1")
OPTIONAL_TEXT_FIELDS = (
    "brandname",
    "category",
    "totalcomment",
    "avgreview",
    "capacity",
    "detail",
    "ingredients",
)
LIST_FIELDS = ("flaglist", "reviewdetail")

# Legacy field names that some crawlers still use, mapped to their canonical names.
FIELD_ALIASES = {
    "review_detail": "reviewdetail",
    "ingredient": "ingredients",
    "totalcoment": "totalcomment",
}

# Fields excluded from all output tables.
DROPPED_FIELDS = (
    "convenience",
    "durability",
    "exp",
    "package",
    "refreshing",
    "skin_type",
    "stimulate",
    "taste",
    "vitality",
    "link",
)

RETAINED_FIELDS = (
    *REQUIRED_FIELDS,
    *COUNT_FIELDS,
    *STAR_SHARE_FIELDS,
    *OPTIONAL_TEXT_FIELDS,
    *LIST_FIELDS,
    *FIELD_ALIASES,
)
KNOWN_FIELDS = (*RETAINED_FIELDS, *DROPPED_FIELDS)

# Row lineage columns. Those present in the input are propagated to all three tables.
LINEAGE_COLUMNS = ("feed", "source_group", "source_path", "record_id")

# Map columns for a product's unknown fields: their string values and their per-file inferred types.
EXTRA_FIELDS = "extra_fields"
EXTRA_TYPES = "extra_types"


@dataclass(frozen=True)
class CategoryRule:
    """A rule that assigns `label` to records whose lowercased path contains `keyword`.

    The matching rule with the lowest `priority` value takes precedence. Every rule fills in missing
    categories; a rule with `overrides` set also replaces existing categories in ranking files.
    """

    priority: int
    keyword: str
    label: str
    overrides: bool = True


# The shop's path keywords and their category labels.
CATEGORY_RULES = (
    CategoryRule(1, "skincare", "스킨케어"),
    CategoryRule(2, "manscare", "맨즈케어"),
    CategoryRule(3, "idealforman", "맨즈케어", overrides=False),
    CategoryRule(4, "cleansing", "클렌징"),
    CategoryRule(5, "food", "푸드"),
    CategoryRule(6, "haircare", "헤어케어"),
    CategoryRule(7, "suncare", "선케어"),
)


@dataclass(frozen=True)
class FeedGroup:
    """A category or brand directory that the daily jobs process, relative to the lake root."""

    feed: str
    name: str
    raw_dir: str

    @classmethod
    def standard(cls, feed: str, name: str) -> FeedGroup:
        """Create a group with the default path, `raw_data/<feed folder>/<name>`."""
        return cls(feed, name, f"{RAW_AREA}/{FEED_FOLDERS.get(feed, feed)}/{name}")

    @property
    def directory(self) -> str:
        return self.raw_dir.strip("/")

    @property
    def curated_directory(self) -> str:
        """The directory containing the group's per-snapshot Parquet folders."""
        area, separator, subpath = self.directory.partition("/")
        return (CURATED_AREA if area == RAW_AREA else area) + separator + subpath


def get_feed_names(groups: Iterable[FeedGroup]) -> list[str]:
    return sorted({group.feed for group in groups})


def filter_groups_by_feed(feed: str, groups: Iterable[FeedGroup]) -> list[FeedGroup]:
    return [group for group in groups if group.feed == feed]
