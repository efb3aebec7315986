"""Match private-brand listings to ranking entries whose names are written differently.

Names are normalized into join keys and matched with an equi-join, avoiding pairwise comparison.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import BRAND_FEED, RANK_FEED
from shelfline.functions import strip_bracket_tags
from shelfline.session import checkpoint_dataframe

# Words that mark an edition of a product: renewal, n-th generation, limited, edition, new.
EDITION_WORDS = (
    "리뉴얼",
    "[0-9]+세대",
    "한정",
    "한정판",
    "에디션",
    "renewal",
    "limited",
    "edition",
    "new",
)

# Fragments of nested and unclosed tags left after cleaning: the text up to an unmatched closing
# bracket, or an unmatched opening bracket and the word attached to it.
PARTIAL_TAG_PATTERN = r"\A[^\[({]*[\])}]|[\[({]\S*"

# Ordered from highest to lowest confidence.
MATCH_KINDS = ("exact", "normalised", "extra_word")
MIN_SHARED_WORDS = 3


def _normalize_nfkc(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFKC")


def tokenize_name(name: Column) -> Column:
    """Split a name into lowercase, NFKC-normalized tokens, dropping tags and edition words."""
    normalized = F.lower(F.pandas_udf(_normalize_nfkc, "string")(name))
    untagged = F.regexp_replace(
        strip_bracket_tags(normalized), PARTIAL_TAG_PATTERN, " "
    )
    tokens = F.regexp_extract_all(untagged, F.lit(r"([\p{L}\p{N}]+)"))
    return F.filter(
        tokens, lambda token: ~token.rlike(rf"\A({'|'.join(EDITION_WORDS)})\z")
    )


def _build_match_keys(names: DataFrame) -> DataFrame:
    """Return one row per name and join `key`.

    `level` is 0 for the exact name, 1 for its tokens, and 2 for its tokens minus the first or last.
    """
    tokens = F.col("words")
    num_tokens = F.size("words")

    def build_key(level: int, text: Column, condition: Column) -> Column:
        return F.when(
            condition, F.struct(F.lit(level).alias("level"), text.alias("key"))
        )

    truncated_names = (
        F.array_join(F.slice(tokens, start, F.greatest(num_tokens - 1, F.lit(0))), " ")
        for start in (1, 2)
    )
    keys = F.array(
        build_key(0, F.concat(F.lit("="), "goodsname"), F.lit(True)),
        build_key(1, F.array_join(tokens, " "), num_tokens > 0),
        *(
            build_key(2, text, num_tokens > MIN_SHARED_WORDS)
            for text in truncated_names
        ),
    )
    return names.select("goodsname", "rows", F.inline(F.array_compact(keys)))


def match_listings(products_df: DataFrame) -> DataFrame:
    """Return each brand-feed name with its best `ranked_name`, if any, and the `match` kind.

    A match is `exact`, `normalised` (the same tokens), or `extra_word` (one name has an extra
    leading or trailing token). Ties are broken in favour of the name with the most ranking rows.
    """
    names_df = products_df.groupBy("goodsname").agg(
        F.count_if(F.col("feed") == RANK_FEED).alias("rows"),
        F.bool_or(F.col("feed") == BRAND_FEED).alias("listed"),
    )
    names_df = checkpoint_dataframe(
        names_df.withColumn("words", tokenize_name(F.col("goodsname")))
    )
    listings_df = names_df.where("listed")
    sort_key = F.struct(
        (-F.col("rows")).alias("order"), F.col("goodsname").alias("name")
    )
    ranked_keys = _build_match_keys(names_df.where(F.col("rows") > 0)).groupBy(
        "key", F.col("level").alias("ranked_level")
    )
    ranked_keys = ranked_keys.agg(F.min(sort_key).alias("choice"))

    # Dropping a token from both names would match two variants of a product line.
    match_kind = F.when(
        F.least("level", "ranked_level") < 2, F.greatest("level", "ranked_level")
    )
    candidates_df = _build_match_keys(listings_df).join(ranked_keys, "key", "left")
    valid_match = F.when(
        match_kind.isNotNull() & F.col("choice").isNotNull(),
        F.struct(match_kind.alias("kind"), "choice"),
    )
    best_matches_df = candidates_df.groupBy("goodsname").agg(
        F.min(valid_match).alias("best")
    )
    return best_matches_df.select(
        "goodsname",
        F.col("best.choice.name").alias("ranked_name"),
        F.get(F.lit(list(MATCH_KINDS)), F.col("best.kind")).alias("match"),
        (-F.col("best.choice.order")).alias("ranking_rows"),
    )
