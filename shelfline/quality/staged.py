"""Data quality checks to run on the staged tables before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfline.config import PRODUCT_KIND, RANK_FEED, STAR_SHARE_FIELDS
from shelfline.functions.paths import extract_snapshot_stem, name_date
from shelfline.operators.columns import get_column_types
from shelfline.operators.normalize import union_table_kinds, union_all
from shelfline.schemas import COLUMNS, WarehouseColumn

GROUP_KEY = ["feed", "source_group"]

# Allow for rounding: star shares are published as whole percentages and ratings to one decimal.
SHARE_TOTAL_RANGE = (98, 102)
RATING_TOLERANCE = 0.255


def find_width_violations(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count values over the column width, in bytes and characters, per kind, feed and column."""

    def build_width_stats(column: WarehouseColumn) -> Column:
        byte_length = F.octet_length(column.name)
        exceeds_width = byte_length > column.width
        return F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(column.width).alias("width"),
            F.count_if(exceeds_width).alias("over_bytes"),
            F.count_if(exceeds_width & (F.length(column.name) > column.width)).alias(
                "over_chars"
            ),
            F.max(byte_length).alias("max_bytes"),
        )

    def check_table(kind: str, df: DataFrame) -> DataFrame:
        column_types = get_column_types(df)
        string_columns = [
            c
            for c in COLUMNS[kind]
            if c.width and isinstance(column_types.get(c.name), StringType)
        ]
        stats_df = df.groupBy("feed").agg(
            F.array(*map(build_width_stats, string_columns)).alias("columns")
        )
        return stats_df.select(F.lit(kind).alias("kind"), "feed", F.inline("columns"))

    return union_all(check_table(kind, df) for kind, df in staged_tables.items())


def find_orphan_rows(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count flag and review rows with no parent product, per affected snapshot and kind."""
    snapshot_key = [*GROUP_KEY, "stem"]
    product_key = [*snapshot_key, "goodsname", "createdat"]
    # An unparseable timestamp is null in child rows but an empty string in the product row.
    created_at = F.coalesce("createdat", F.lit("")).alias("createdat")
    stem = extract_snapshot_stem(F.col("folder")).alias("stem")
    combined_df = union_table_kinds(
        staged_tables, *GROUP_KEY, stem, "goodsname", created_at
    )
    kind_counts_df = combined_df.groupBy(*product_key).agg(
        *(F.count_if(F.col("kind") == k).alias(k) for k in staged_tables)
    )
    child_kinds = [kind for kind in staged_tables if kind != PRODUCT_KIND]
    has_parent = F.col(PRODUCT_KIND) > 0
    child_counts = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.sum(kind).alias("child_rows"),
            F.sum(F.when(~has_parent, F.col(kind))).alias("orphan_rows"),
        )
        for kind in child_kinds
    )
    snapshots_df = kind_counts_df.groupBy(*snapshot_key).agg(
        F.array(*child_counts).alias("tallies"),
        F.bool_or(has_parent).alias("has_products"),
    )
    return (
        snapshots_df.select(*snapshot_key, F.inline("tallies"), "has_products")
        .filter(F.col("orphan_rows") > 0)
        .select("kind", *snapshot_key, "child_rows", "orphan_rows", "has_products")
    )


def find_ranking_gaps(products_df: DataFrame) -> DataFrame:
    """Count unranked rows, missing ranks, duplicate ranks and appends per ranking folder."""
    folder_key = ["source_group", "folder"]
    rank_feed_df = products_df.filter(F.col("feed") == RANK_FEED)
    valid_rank = F.when(F.col("rank") > 0, F.col("rank")).alias("place")
    rank_stats_df = rank_feed_df.groupBy(*folder_key, valid_rank).agg(
        F.count("*").alias("rows"),
        (F.min("goodsname") != F.max("goodsname")).alias("shared"),
    )
    is_ranked = F.col("place").isNotNull()
    last_rank = F.coalesce(F.max("place"), F.lit(0))
    folder_stats_df = rank_stats_df.groupBy(*folder_key).agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_ranked, 0).otherwise(F.col("rows"))).alias("unranked_rows"),
        last_rank.alias("last_rank"),
        (last_rank - F.count("place")).alias("missing_ranks"),
        F.count_if(is_ranked & F.col("shared")).alias("shared_ranks"),
    )
    append_counts_df = rank_feed_df.groupBy(*folder_key).agg(
        F.count_distinct("written_at").alias("appends")
    )
    violation_count = (
        F.col("unranked_rows") + F.col("missing_ranks") + F.col("shared_ranks")
    )
    return folder_stats_df.join(append_counts_df, folder_key).withColumn(
        "complete", violation_count == 0
    )


def find_missing_days(products_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Find each configured group's gaps in daily snapshots within the table's date range."""
    folders_df = products_df.select(*GROUP_KEY, "folder").distinct()
    delivered_df = folders_df.select(
        *GROUP_KEY, name_date(F.col("folder")).alias("day")
    ).distinct()
    # Add a sentinel date just outside each end of the range to detect leading and trailing gaps.
    sentinel_dates = delivered_df.agg(
        F.array(F.date_sub(F.min("day"), 1), F.date_add(F.max("day"), 1))
    ).scalar()
    group_keys_df = groups_df.select(*GROUP_KEY)
    sentinels_df = group_keys_df.withColumn("ends", sentinel_dates).select(
        *GROUP_KEY, F.explode("ends").alias("day")
    )
    days_df = (
        delivered_df.join(group_keys_df, GROUP_KEY, "left_semi")
        .union(sentinels_df)
        .filter(F.col("day").isNotNull())
    )
    next_delivery_day = F.lead("day").over(
        Window.partitionBy(*GROUP_KEY).orderBy("day")
    )
    gaps_df = days_df.select(
        *GROUP_KEY,
        F.date_add("day", 1).alias("first_day"),
        F.date_sub(next_delivery_day, 1).alias("last_day"),
        (F.datediff(next_delivery_day, "day") - 1).alias("days"),
    )
    return gaps_df.filter(F.col("days") > 0)


def count_rating_violations(products_df: DataFrame) -> DataFrame:
    """Count rated rows with invalid or inconsistent star shares and ratings, per feed and group."""
    shares = {int(name[-1]): F.col(name).cast("bigint") for name in STAR_SHARE_FIELDS}
    total = sum(shares.values())
    min_share = F.least(*shares.values())
    max_share = F.greatest(*shares.values())
    is_rated = total.isNotNull() & ((min_share != 0) | (max_share != 0))
    rating = F.col("avgreview").cast("double")
    violations = {
        "bad_share": (min_share < 0) | (max_share > 100),
        "bad_total": ~total.between(*SHARE_TOTAL_RANGE),
        "bad_rating": rating.isNull() | ~rating.between(1, 5),
    }
    expected_rating = F.try_divide(
        sum(stars * share for stars, share in shares.items()), total
    )
    is_valid = (
        ~violations["bad_share"] & ~violations["bad_total"] & ~violations["bad_rating"]
    )
    violations["mismatch"] = is_valid & (
        F.abs(rating - expected_rating) > RATING_TOLERANCE
    )
    return products_df.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_rated).alias("rated"),
        *(
            F.count_if(is_rated & condition).alias(name)
            for name, condition in violations.items()
        ),
    )
