"""Detect likely crawler failures by comparing each snapshot with its list's baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import (
    clean_name,
    directory_of,
    file_name,
    parse_price,
    strict_timestamp,
)
from shelfline.operators.columns import applied
from shelfline.operators.joins import join_aggregate
from shelfline.session import checkpoint_dataframe

# Extracts the list ID from a file name; one directory can hold several lists.
LIST_ID_PATTERN = r"_(l[0-9]+)_"

DELIVERY_KEY = ["feed", "list", "source_path", "landed_at"]
# A delivery is compared with the narrowest scope that has enough snapshots to form a baseline.
BASELINE_SCOPES = ("list", "directory", "feed")
MIN_SNAPSHOTS = 5
# The standard cutoff for modified z-scores (Iglewicz and Hoaglin, 1993), and the factor that
# makes the median absolute deviation (MAD) comparable to a standard deviation.
Z_SCORE_THRESHOLD = 3.5
MAD_TO_SIGMA = 1.4826

# Lower bounds on the spread, so that a low-variance list is not flagged for a minor change:
# about 10% of the size or price (log scale), and five percentage points for rates.
MIN_LOG_SPREAD = 0.1
MIN_RATE_SPREAD = 0.05


@dataclass(frozen=True)
class AnomalyThresholds:
    """Maximum deviations from a list's baseline before a delivery is flagged as broken."""

    least_size: float = 0.6
    price_factor: float = 2.0
    rate_rise: float = 0.3


def flag_anomalous_deliveries(
    records_df: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Return metrics and a `broken` flag per `source`, `source_path` and `landed_at`.

    The metrics are the record count (`records`), the `median_price` of priced records, and the
    rates of values that cleaning cannot use (`bad_names`, `bad_prices` and `bad_times`). The
    baseline is each metric's exact median over deliveries with the same source, directory and
    list. Lists with fewer than `MIN_SNAPSHOTS` deliveries are never flagged.
    """
    price = applied(parse_price, "saleprice")
    path = F.col("source_path")
    invalid_conditions = {
        "bad_names": F.coalesce(applied(clean_name, "goodsname"), F.lit("")) == "",
        "bad_prices": F.col("price").isNull(),
        "bad_times": applied(strict_timestamp, "createdat").isNull(),
    }
    priced_df = records_df.withColumn("price", F.when(price > 0, price))
    metrics_df = priced_df.groupBy("source", "source_path", "landed_at").agg(
        F.count("*").alias("records"),
        F.median("price").alias("median_price"),
        *(
            F.avg(condition.cast("int")).alias(name)
            for name, condition in invalid_conditions.items()
        ),
    )
    list_name = F.concat_ws(
        "/", directory_of(path), F.regexp_extract(file_name(path), LIST_ID_PATTERN, 1)
    )
    deliveries_df = checkpoint_dataframe(metrics_df.withColumn("list", list_name))
    medians = (
        F.median(name).alias(name)
        for name in ("records", "median_price", *invalid_conditions)
    )
    baselines_df = deliveries_df.groupBy("source", "list").agg(
        F.count("*").alias("deliveries"), F.struct(*medians).alias("usual")
    )

    median_price = F.col("median_price")
    baseline = F.col("usual")
    anomaly_flags = F.array(
        F.col("records") < thresholds.least_size * baseline["records"],
        median_price * thresholds.price_factor < baseline["median_price"],
        median_price > thresholds.price_factor * baseline["median_price"],
        *(
            F.col(name) > baseline[name] + thresholds.rate_rise
            for name in invalid_conditions
        ),
    )
    is_broken = (F.col("deliveries") >= MIN_SNAPSHOTS) & F.array_max(anomaly_flags)
    joined_df = join_aggregate(deliveries_df, baselines_df, ["source", "list"])
    return joined_df.select(*metrics_df.columns, is_broken.alias("broken"))


def _compute_delivery_metrics(records_df: DataFrame) -> DataFrame:
    path = F.col("source_path")
    price = parse_price(F.col("saleprice"))
    list_name = F.concat_ws(
        "/",
        directory_of(path),
        F.nullif(F.regexp_extract(file_name(path), LIST_ID_PATTERN, 1), F.lit("")),
    )
    enriched_df = records_df.withColumns(
        {"list": list_name, "price": F.when(price > 0, price)}
    )

    def rate(condition: Column) -> Column:
        return F.avg(condition.cast("int"))

    return enriched_df.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("records"),
        F.exp(F.avg(F.log("price"))).alias("price_level"),
        F.stddev(F.log("price")).alias("price_scatter"),
        rate(F.coalesce(F.trim("goodsname"), F.lit("")) == "").alias("no_name"),
        rate(F.col("price").isNull()).alias("no_price"),
        rate(strict_timestamp(F.col("createdat")).isNull()).alias("no_time"),
    )


def score_snapshots(records_df: DataFrame) -> DataFrame:
    """Compute an anomaly score for each file delivery relative to the deliveries of its list.

    The metrics are the record count, the price level, and the missing rates of names, prices and
    timestamps. `score` is the largest modified z-score among them, and `reasons` lists the metrics
    above the threshold. A list with too few deliveries falls back to its directory, then its feed,
    and `compared_with` records the scope used. If the feed also has too few deliveries, `broken`
    is null.
    """
    record_count = F.col("records")

    def build_metric_struct(
        name: str, value: Column, min_spread: Column, upper_tail_only: bool
    ) -> Column:
        fields = {"measure": F.lit(name), "value": value, "least_spread": min_spread}
        fields["only_above"] = F.lit(upper_tail_only)
        return F.struct(*(field.alias(key) for key, field in fields.items()))

    # Widen the spread for small snapshots: averages are noisy and one bad record skews a rate.
    min_price_spread = F.greatest(
        F.lit(MIN_LOG_SPREAD), F.col("price_scatter") / F.sqrt(record_count)
    )
    min_rate_spread = F.greatest(F.lit(MIN_RATE_SPREAD), 0.5 / record_count)
    metrics = F.array(
        build_metric_struct("size", F.log(record_count), F.lit(MIN_LOG_SPREAD), False),
        build_metric_struct(
            "price_level", F.log("price_level"), min_price_spread, False
        ),
        *(
            build_metric_struct(name, F.col(name), min_rate_spread, True)
            for name in ("no_name", "no_price", "no_time")
        ),
    )
    metric_columns = ["records", "price_level", "no_name", "no_price", "no_time"]
    peer_groups = (F.col("list"), directory_of(F.col("source_path")), F.lit(""))
    scopes = F.array(
        *(
            F.struct(F.lit(i).alias("scope"), group.alias("peers"))
            for i, group in enumerate(peer_groups)
        )
    )
    metrics_df = (
        checkpoint_dataframe(_compute_delivery_metrics(records_df))
        .select(*DELIVERY_KEY, *metric_columns, F.inline(metrics))
        .select("*", F.inline(scopes))
    )

    baseline_key = ["feed", "scope", "peers", "measure"]
    medians_df = metrics_df.groupBy(*baseline_key).agg(
        F.percentile_approx("value", 0.5).alias("usual"),
        F.count("*").alias("snapshots"),
    )
    deviation = F.col("value") - F.col("usual")
    with_medians_df = join_aggregate(metrics_df, medians_df, baseline_key)
    spreads_df = with_medians_df.groupBy(*baseline_key).agg(
        (MAD_TO_SIGMA * F.percentile_approx(F.abs(deviation), 0.5)).alias("spread")
    )
    distance = F.when(F.col("only_above"), F.greatest(deviation, F.lit(0.0))).otherwise(
        F.abs(deviation)
    )
    has_baseline = F.col("snapshots") >= MIN_SNAPSHOTS
    score = F.when(has_baseline, distance / F.greatest("spread", "least_spread"))
    scored_df = join_aggregate(with_medians_df, spreads_df, baseline_key).withColumn(
        "score", score
    )

    def get_baseline(name: str) -> Column:
        return F.exp(F.max(F.when(F.col("measure") == name, F.col("usual"))))

    reasons = F.sort_array(
        F.collect_list(F.when(F.col("score") > Z_SCORE_THRESHOLD, F.col("measure")))
    )
    scope_results_df = scored_df.groupBy(*DELIVERY_KEY, "scope").agg(
        F.struct(
            *(F.max(name).alias(name) for name in metric_columns),
            F.round(get_baseline("size")).cast("bigint").alias("usual_records"),
            get_baseline("price_level").alias("usual_price_level"),
            F.max("score").alias("score"),
            (F.max("score") > Z_SCORE_THRESHOLD).alias("broken"),
            F.array_join(reasons, ",").alias("reasons"),
            F.when(
                F.max(has_baseline), F.lit(list(BASELINE_SCOPES))[F.col("scope")]
            ).alias("compared_with"),
        ).alias("verdict")
    )
    scope_priority = F.struct(F.col("verdict.compared_with").isNull(), "scope")
    result_df = scope_results_df.groupBy(*DELIVERY_KEY).agg(
        F.min_by("verdict", scope_priority).alias("verdict")
    )
    return result_df.select(*DELIVERY_KEY, "verdict.*")
