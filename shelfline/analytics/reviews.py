"""Review reports: review count growth as a proxy for demand, and top answers per aspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.times import epoch_seconds
from shelfline.operators.sequences import filter_dated_rows


def compute_review_count_growth(products: DataFrame) -> DataFrame:
    """Compute reviews gained per day and the number of decreases for products seen on multiple days."""
    reviewed_products = filter_dated_rows(products.filter(F.col("numofreviews") > 0))
    daily_counts = reviewed_products.groupBy("goodsname", "day").agg(
        F.max("numofreviews").alias("reviews")
    )
    prev_count = F.lag("reviews").over(Window.partitionBy("goodsname").orderBy("day"))
    growth_stats = (
        daily_counts.withColumn("fell", F.col("reviews") < prev_count)
        .groupBy("goodsname")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min_by("reviews", "day").alias("first_count"),
            F.max_by("reviews", "day").alias("last_count"),
            F.count_if("fell").alias("drops"),
        )
    )
    reviews_per_day = (F.col("last_count") - F.col("first_count")) / F.datediff(
        "last_day", "first_day"
    )
    return growth_stats.filter(F.col("last_day") > F.col("first_day")).select(
        "goodsname",
        "first_day",
        "last_day",
        "first_count",
        "last_count",
        reviews_per_day.alias("per_day"),
        "drops",
    )


def count_top_review_answers(reviews: DataFrame) -> DataFrame:
    """Count products by the top answer in their latest review summary, per category and aspect."""
    is_valid = (
        (F.col("type") != "") & (F.col("value") != "") & F.col("gauge").between(0, 100)
    )
    valid_reviews = filter_dated_rows(reviews.filter(is_valid)).withColumn(
        "category", F.coalesce("category", F.lit(""))
    )
    sort_key = F.struct(
        -epoch_seconds(F.col("createdat")), -F.col("gauge"), "value", "gauge"
    )
    top_answers = valid_reviews.groupBy("category", "type", "goodsname").agg(
        F.min(sort_key).alias("summary")
    )
    answer_stats = top_answers.groupBy("category", "type", "summary.value").agg(
        F.count("*").alias("names"), F.avg("summary.gauge").alias("mean_gauge")
    )
    aspect_totals = (
        top_answers.filter(F.col("summary").isNotNull())
        .groupBy("category", "type")
        .count()
    )
    share = F.col("names") / F.col("count")
    return answer_stats.join(aspect_totals, ["category", "type"]).select(
        "category", "type", "value", "names", "mean_gauge", share.alias("share")
    )
