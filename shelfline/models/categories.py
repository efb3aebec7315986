"""Predict private-brand product categories with multinomial naive Bayes trained on the rankings.

The model is a distributed table of word and label counts, so neither the vocabulary nor the label
set has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.analytics.facts import get_latest_formulas
from shelfline.config import BRAND_FEED, RANK_FEED
from shelfline.operators.joins import join_aggregate
from shelfline.session import checkpoint_dataframe

SMOOTHING = 1.0


def get_name_labels(products_df: DataFrame) -> DataFrame:
    """Return each product name's most frequent category per feed, with an `in_brand_feed` flag.

    `ranked` comes from the ranking feed and `stated` from the brand feed.
    """
    category = F.nullif(F.col("category"), F.lit("")).alias("category")
    counts_df = products_df.groupBy("goodsname", "feed", category).count()

    def most_frequent_category(feed: str):
        is_labelled = (F.col("feed") == feed) & F.col("category").isNotNull()
        return F.min(F.when(is_labelled, F.struct(-F.col("count"), "category")))[
            "category"
        ]

    return counts_df.groupBy("goodsname").agg(
        most_frequent_category(RANK_FEED).alias("ranked"),
        most_frequent_category(BRAND_FEED).alias("stated"),
        F.bool_or(F.col("feed") == BRAND_FEED).alias("in_brand_feed"),
    )


def add_word_features(names_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add `words`: the name's tokens plus its ingredients, prefixed with `+` to avoid clashes."""
    name_tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("goodsname"), F.lit(r"([\p{L}\p{N}]+)"))
    )
    ingredient_tokens = F.transform(
        F.coalesce("items", F.array()), lambda item: F.concat(F.lit("+"), item)
    )
    enriched_df = names_df.join(get_latest_formulas(products_df), "goodsname", "left")
    return enriched_df.withColumn(
        "words", F.concat(name_tokens, ingredient_tokens)
    ).drop("items")


def classify(training_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Train on `label` and `words`, then add `predicted` to rows of `goodsname` and `words`.

    A row is scored only against labels that share a word with it, and falls back to the most
    common label if there are none. The result is empty if there are no training rows.
    """
    word_counts_df = (
        training_df.select("label", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
    )
    vocab_size = word_counts_df.agg(F.count_distinct("word")).scalar()
    label_stats_df = training_df.groupBy("label").agg(
        F.count("*").alias("names"), F.sum(F.size("words")).alias("words")
    )
    priors_df = label_stats_df.select(
        "label",
        F.log("names").alias("prior"),
        (-F.log(F.col("words") / SMOOTHING + vocab_size)).alias("unseen"),
    )

    matched_words_df = unlabelled_df.select(
        "goodsname", F.explode("words").alias("word")
    ).join(word_counts_df, "word")
    in_vocab_counts_df = matched_words_df.groupBy("goodsname").agg(
        F.count_distinct("word").alias("known")
    )
    word_scores_df = matched_words_df.groupBy("goodsname", "label").agg(
        F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("evidence")
    )
    score = F.col("prior") + F.col("evidence") + F.col("known") * F.col("unseen")
    best_labels_df = (
        join_aggregate(
            word_scores_df.join(in_vocab_counts_df, "goodsname"), priors_df, ["label"]
        )
        .groupBy("goodsname")
        .agg(F.min(F.struct(-F.round(score, 9), "label"))["label"].alias("best"))
    )
    most_common_label = label_stats_df.agg(
        F.min(F.struct(-F.col("names"), "label"))["label"]
    ).scalar()
    predictions_df = unlabelled_df.join(best_labels_df, "goodsname", "left").withColumn(
        "predicted", F.coalesce("best", most_common_label)
    )
    return predictions_df.filter(F.col("predicted").isNotNull()).drop("best")


def predict_categories(products_df: DataFrame) -> DataFrame:
    """Return a `predicted` category for each brand product that has no label in the rankings.

    `stated` is the brand feed's own label. It is included for comparison and unused by the model.
    """
    names_df = checkpoint_dataframe(
        add_word_features(get_name_labels(products_df), products_df)
    )
    is_ranked = F.col("ranked").isNotNull()
    training_df = names_df.filter(is_ranked).select(
        F.col("ranked").alias("label"), "words"
    )
    unlabelled_df = names_df.filter(F.col("in_brand_feed") & ~is_ranked)
    return classify(training_df, unlabelled_df).select(
        "goodsname", "predicted", "stated"
    )
