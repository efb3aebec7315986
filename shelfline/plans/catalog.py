"""Current product catalog with one row per feed and product, maintained by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.times import epoch_seconds
from shelfline.operators.sequences import filter_dated_rows
from shelfline.sinks.batches import BatchStore, every_partition

CATALOG = "catalog"
CATALOG_KEY = ["feed", "goodsname"]
OFFER_COLUMNS = ["saleprice", "originalprice", "issoldout"]


def get_latest_offers(products: DataFrame) -> DataFrame:
    """Return each product's `first_seen`, `last_seen` and latest offer; lowest price wins ties."""
    sort_key = F.struct(-epoch_seconds(F.col("createdat")), *OFFER_COLUMNS)
    latest = (
        filter_dated_rows(products)
        .groupBy(*CATALOG_KEY)
        .agg(
            F.min("createdat").alias("first_seen"),
            F.max("createdat").alias("last_seen"),
            F.min(sort_key).alias("offer"),
        )
    )
    return latest.select(
        *CATALOG_KEY,
        "first_seen",
        "last_seen",
        *(f"offer.{name}" for name in OFFER_COLUMNS),
    )


def merge_offers(catalog: DataFrame, offers: DataFrame) -> DataFrame:
    """Merge offers into the catalog, with `action` set to `inserted`, `updated` or `kept`.

    An offer replaces the stored one only if it is strictly newer, so late-arriving rows cannot
    overwrite more recent data.
    """
    old, new = F.col("old"), F.col("new")
    join_inputs = (
        df.select(
            *CATALOG_KEY,
            F.struct("first_seen", "last_seen", *OFFER_COLUMNS).alias(name),
        )
        for df, name in ((catalog, "old"), (offers, "new"))
    )
    joined = next(join_inputs).join(next(join_inputs), CATALOG_KEY, "full")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new["last_seen"] > old["last_seen"], "updated")
        .otherwise("kept")
    )
    current = F.when(action == "kept", old).otherwise(new)
    return joined.select(
        *CATALOG_KEY,
        action.alias("action"),
        F.least(old["first_seen"], new["first_seen"]).alias("first_seen"),
        *(current[name].alias(name) for name in ("last_seen", *OFFER_COLUMNS)),
    )


def upsert_catalog(store: BatchStore, products: DataFrame) -> DataFrame:
    """Upsert cleaned product rows into the stored catalog, creating it if needed, and return it."""
    offers = get_latest_offers(products)
    merged = merge_offers(store.read(CATALOG, schema=offers.schema), offers)
    store.commit({CATALOG: merged}, replace={CATALOG: every_partition})
    return store.read(CATALOG)
