"""Alerts on the staged streams for sharp price drops and promotions of sold-out products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.analytics.facts import filter_valid_flags, filter_priced_rows
from shelfline.operators.joins import join_aggregate
from shelfline.operators.sequences import filter_dated_rows, with_previous_value
from shelfline.session import cached
from shelfline.sinks.batches import BatchStore, build_partition_filter
from shelfline.streaming.runner import start_foreach_batch

PRODUCT_KEY = ["feed", "goodsname"]
PRICE_POINT_COLUMNS = [*PRODUCT_KEY, "createdat", "saleprice"]

OBSERVATIONS = "observations"
LATEST_PRICES = "latest"
PRICE_DROPS = "price_drops"
OBSERVATION_SCHEMA = (
    "feed string, goodsname string, createdat timestamp_ntz, previous_at timestamp_ntz, "
    "previous_price int, saleprice int, day date, sign int"
)

SIGHTINGS = "sightings"
PROMOTED_SOLDOUTS = "promoted_soldouts"
LISTING_KEY = ["feed", "goodsname", "createdat"]
SIGHTING_SCHEMA = (
    "feed string, goodsname string, createdat timestamp_ntz, flag string, day date"
)
# Sentinel flag value for sold-out listings; real labels are never empty.
SOLD_OUT_FLAG = ""


def _lowest_prices(points: DataFrame) -> DataFrame:
    return points.groupBy(*LISTING_KEY).agg(F.min("saleprice").alias("saleprice"))


def start_price_drops(
    products: DataFrame,
    store: BatchStore,
    percent: int = 20,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each observation priced at least `percent` below the previous one.

    Late rows are ordered by event time and can invalidate alerts, so each batch recomputes its
    products from its earliest day onward. Older partitions are not needed: each observation stores
    its predecessor, and `latest` holds each product's most recent one. Only changes are written,
    with a `sign` of 1 for an insert and -1 for a retraction.
    """
    price, previous_price = (
        F.col(name).cast("bigint") for name in ("saleprice", "previous_price")
    )
    is_drop = price * 100 <= previous_price * (100 - percent)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(_lowest_prices(batch_df)) as incoming_df:
            start_date = incoming_df.agg(F.min("createdat").cast("date")).first()[0]
            if start_date is None:
                return
            batch_latest_df = _latest_price_points(incoming_df)

            def filter_to_batch_products(df: DataFrame) -> DataFrame:
                return join_aggregate(
                    df, batch_latest_df.select(*PRODUCT_KEY), PRODUCT_KEY, "left_semi"
                )

            def is_affected(partition) -> bool:
                return partition["day"] >= start_date.isoformat()

            stored_df = _apply_retractions(
                filter_to_batch_products(
                    store.read(OBSERVATIONS, is_affected, OBSERVATION_SCHEMA)
                )
            )
            previous_df = stored_df.filter(F.col("previous_at").isNotNull()).select(
                *PRODUCT_KEY, "previous_at", "previous_price"
            )
            stored_latest_df = filter_to_batch_products(
                store.read(LATEST_PRICES, schema=incoming_df.schema)
            )
            points_df = (
                stored_df.select(*PRICE_POINT_COLUMNS)
                .union(previous_df)
                .union(stored_latest_df)
                .union(incoming_df)
            )
            recomputed_df = _with_previous_price(_lowest_prices(points_df)).filter(
                F.col("day") >= start_date
            )
            inserts_df = recomputed_df.withColumn("sign", F.lit(1))
            with cached(
                _apply_retractions(
                    inserts_df.unionByName(stored_df.withColumn("sign", F.lit(-1)))
                )
            ) as changes_df:
                tables = {
                    OBSERVATIONS: changes_df,
                    PRICE_DROPS: changes_df.filter(is_drop),
                }
                store.commit(
                    {**tables, LATEST_PRICES: batch_latest_df}, batch_key, ["day"]
                )
        store.tidy(LATEST_PRICES, fold=_latest_price_points)
        for table in (OBSERVATIONS, PRICE_DROPS):
            store.tidy(table, ["day"], _apply_retractions)

    return start_foreach_batch(
        filter_priced_rows(products).select(*PRICE_POINT_COLUMNS),
        store,
        process_batch,
        interval,
    )


def _latest_price_points(points: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("createdat", (-F.col("saleprice")).alias("minus_price"))
    ).alias("last")
    latest_df = points.groupBy(*PRODUCT_KEY).agg(latest)
    price = (-F.col("last.minus_price")).alias("saleprice")
    return latest_df.select(*PRODUCT_KEY, "last.createdat", price)


def _apply_retractions(signed: DataFrame) -> DataFrame:
    """Sum `sign` over otherwise identical rows and drop those that net to zero."""
    net_sign = F.sum("sign").cast("int").alias("sign")
    return (
        signed.groupBy(signed.drop("sign").columns)
        .agg(net_sign)
        .filter(F.col("sign") != 0)
    )


def _with_previous_price(points: DataFrame) -> DataFrame:
    lagged_df = with_previous_value(
        points, PRODUCT_KEY, "createdat", F.struct("createdat", "saleprice")
    )
    return lagged_df.select(
        *LISTING_KEY,
        F.col("previous.createdat").alias("previous_at"),
        F.col("previous.saleprice").alias("previous_price"),
        "saleprice",
        F.col("createdat").cast("date").alias("day"),
    )


def read_price_drops(store: BatchStore) -> DataFrame:
    return _apply_retractions(store.read(PRICE_DROPS, schema=OBSERVATION_SCHEMA)).drop(
        "day", "sign"
    )


def start_promoted_soldouts(
    products: DataFrame,
    flags: DataFrame,
    store: BatchStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit an alert for each label on a sold-out listing, whichever of the two arrives first.

    Both join sides are buffered in `sightings`, partitioned by capture day, which must match.
    """
    sold_out_df = filter_dated_rows(
        products.filter(F.col("issoldout") != 0)
    ).withColumn("flag", F.lit(SOLD_OUT_FLAG))
    columns = [*LISTING_KEY, "flag", "day"]
    stream_df = (
        filter_valid_flags(flags).select(*columns).union(sold_out_df.select(*columns))
    )
    is_label = F.col("flag") != SOLD_OUT_FLAG

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            partition_filter = build_partition_filter(incoming_df, "day")
            buffered_df = store.read(SIGHTINGS, partition_filter, SIGHTING_SCHEMA)
            reported_df = store.read(
                PROMOTED_SOLDOUTS, partition_filter, SIGHTING_SCHEMA
            )
            combined_df = buffered_df.unionByName(incoming_df)
            matched_df = combined_df.filter(is_label).join(
                combined_df.filter(~is_label), LISTING_KEY, "left_semi"
            )
            tables = {
                SIGHTINGS: incoming_df.join(buffered_df, columns, "left_anti"),
                PROMOTED_SOLDOUTS: matched_df.distinct().join(
                    reported_df, columns, "left_anti"
                ),
            }
            store.commit(tables, batch_key, ["day"])

    return start_foreach_batch(stream_df, store, process_batch, interval)


def read_promoted_soldouts(store: BatchStore) -> DataFrame:
    return store.read(PROMOTED_SOLDOUTS, schema=SIGHTING_SCHEMA).drop("day")
