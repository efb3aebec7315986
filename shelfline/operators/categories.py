"""Assign categories by matching keywords in a snapshot's path.

The rules are static configuration, so they compile into a projection with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.config import CATEGORY_RULES, RANKING_FILE_PREFIX, CategoryRule
from shelfline.functions.paths import category_label, file_name
from shelfline.operators.columns import applied, existing_columns

LOWERCASE_PATH_COLUMN = "_lowered_path"


def _record_category(frame: DataFrame) -> Column:
    return (
        F.col("category") if existing_columns(frame, ["category"]) else F.lit(None)
    ).cast("string")


def _override_category(stem: Column, rules: Sequence[CategoryRule]) -> Column:
    label = _category_from_path([rule for rule in rules if rule.overrides])
    return F.when(stem.startswith(RANKING_FILE_PREFIX), label)


def _category_from_path(rules: Sequence[CategoryRule]) -> Column:
    return applied(category_label, LOWERCASE_PATH_COLUMN, tuple(rules))


def _with_path_derived_columns(
    frame: DataFrame, path: Column, **columns: Column
) -> DataFrame:
    # Use a temporary column so the path is lowercased once per row rather than once per rule.
    return (
        frame.withColumn(LOWERCASE_PATH_COLUMN, F.lower(path))
        .withColumns(columns)
        .drop(LOWERCASE_PATH_COLUMN)
    )


def default_category(
    frame: DataFrame, path: Column, rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> DataFrame:
    """Fill null categories from the path, leaving them null if no rule matches."""
    return _with_path_derived_columns(
        frame,
        path,
        category=F.coalesce(_record_category(frame), _category_from_path(rules)),
    )


def override_rank_category(
    frame: DataFrame,
    path: Column,
    stem: Column,
    rules: Sequence[CategoryRule] = CATEGORY_RULES,
) -> DataFrame:
    """Replace the category of rows from ranking files when an override rule matches the path."""
    category = F.coalesce(_override_category(stem, rules), _record_category(frame))
    return _with_path_derived_columns(frame, path, category=category)


def assign_categories(
    frame: DataFrame, rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> DataFrame:
    """Apply category defaults and then overrides, using the `source_path` column."""
    path = F.col("source_path")
    filled_df = default_category(frame, path, rules)
    return override_rank_category(filled_df, path, file_name(path), rules)


def explain_categories(
    frame: DataFrame, rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> DataFrame:
    """Assign categories and add `decided_by`: `override`, `record`, `default` or `none`."""
    path = F.col("source_path")
    decided_by = (
        F.when(_override_category(file_name(path), rules).isNotNull(), "override")
        .when(_record_category(frame).isNotNull(), "record")
        .when(_category_from_path(rules).isNotNull(), "default")
        .otherwise("none")
    )
    return assign_categories(
        _with_path_derived_columns(frame, path, decided_by=decided_by), rules
    )
