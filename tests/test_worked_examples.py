"""Test audits and reports on small synthetic inputs with hand-calculated expected results.

The inputs cover ties, gaps and nulls in each query definition. Unlike the SQL comparison tests,
these cannot pass merely because two implementations share the same misreading of a definition.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfline.analytics import queries as reports
from shelfline.models import queries as models
from shelfline.operators import previews
from shelfline.quality import queries as audits
from tests.compare import assert_rows_equal

TABLES = {
    "products": "staged_products",
    "flags": "staged_flags",
    "reviews": "staged_reviews",
    "rankings": "rank_listings",
    "brands": "brand_listings",
    "groups": "feed_groups",
}
INVALID_TIMESTAMP = "2025-06-31 09:00:00"


def day(day_of_month: int) -> dt.date:
    """Return a date in June 2025. June 2 and June 9 are Mondays."""
    return dt.date(2025, 6, day_of_month)


def make_timestamp(day_of_month: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2025, 6, day_of_month, hour)


def at(day_of_month: int, hour: int = 9) -> str:
    return str(make_timestamp(day_of_month, hour))


DEFAULTS = {
    "feed": "rank",
    "source_group": "g",
    "folder": "f",
    "written_at": make_timestamp(2),
    "goodsname": "a",
    "createdat": at(2),
    "saleprice": 100,
    "originalprice": 100,
    "rank": 1,
    "ispb": 0,
    "issoldout": 0,
    "detail": "",
    "ingredients": "",
}
RAW_DEFAULTS = {"record_id": 1, "source_path": "p", "landed_at": make_timestamp(2)}


def table(columns: str, *rows, **constants) -> list[dict]:
    column_names = columns.split()
    return [
        dict(zip(column_names, row if len(column_names) > 1 else [row], strict=True))
        | constants
        for row in rows
    ]


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a function that runs a query on only the given rows, with defaults for other columns."""

    def run_query(query, **rows_by_table):
        for alias, table_name in TABLES.items():
            defaults = RAW_DEFAULTS if table_name.endswith("listings") else DEFAULTS
            schema = pq.read_schema(Path(odd_dir, f"{table_name}.parquet"))
            arrow_table = pa.Table.from_pylist(
                [defaults | row for row in rows_by_table.get(alias, [])], schema
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_cleaning_loss_report(run):
    prices = table(
        "saleprice",
        None,
        "",
        " ",
        "9원",
        "2147483648",
        "1,2.5",
        " 1,200 ",
        "7.00",
        "7.",
    )
    result = run(
        audits.cleaning_loss_report, rankings=prices + table("pctof1", "8%%", "8,0")
    )
    assert result.count() == 8
    assert_rows_equal(
        result.filter("field in ('saleprice', 'pctof1')"),
        [("rank", "saleprice", 4, 3, 1, 3), ("rank", "pctof1", 9, 1, 0, 1)],
    )


def test_name_collisions(run):
    rows = [
        ("[x] a", "l"),
        ("a (y)", ""),
        ("a (y)", "l"),
        ("b", "m"),
        ("b", "n"),
        ("[x]", None),
    ]
    records = table("goodsname link", *rows, ("[y]", None))
    other_file_records = table("goodsname source_path", ("a", "q"))
    result = run(audits.name_collisions, rankings=records + other_file_records)
    assert_rows_equal(result, [("rank", "p", "a", 3, 2, 1, "[x] a")])


def test_unread_capacity_texts(run):
    rankings = table(
        "capacity", "옵션1 로션 150ml", "1L", "1L", "50ml", "small", None, "0ml"
    )
    brands = table("capacity source_path", ("1L", "q"))
    assert_rows_equal(
        run(audits.unread_capacity_texts, rankings=rankings, brands=brands),
        [
            ("옵션1 로션 150ml", "option_cut", 1, 1),
            ("1L", "no_amount", 3, 2),
            ("0ml", "no_amount", 1, 1),
        ],
    )


def test_warehouse_width_violations(run):
    reviews = table("category", "가" * 7, "x" * 21, "x" * 20, None)
    assert_rows_equal(
        run(audits.warehouse_width_violations, reviews=reviews),
        [
            ("reviewDetail", "rank", "goodsname", 500, 0, 0, 1),
            ("reviewDetail", "rank", "type", 50, 0, 0, None),
            ("reviewDetail", "rank", "value", 50, 0, 0, None),
            ("reviewDetail", "rank", "category", 20, 2, 1, 21),
        ],
    )


def test_ranking_completeness(run):
    incomplete_rows = table(
        "goodsname rank", ("a", 1), ("b", 1), ("c", 4), ("d", 0), ("e", None)
    )
    duplicate_writes = table(
        "written_at", make_timestamp(2), make_timestamp(3), folder="twice"
    )
    other_rows = table("rank", -1, folder="none") + table("feed", "pb")
    assert_rows_equal(
        run(
            audits.ranking_completeness,
            products=incomplete_rows + duplicate_writes + other_rows,
        ),
        [
            ("g", "f", 5, 2, 4, 2, 1, 1, False),
            ("g", "twice", 2, 0, 1, 0, 0, 2, True),
            ("g", "none", 1, 1, 0, 0, 0, 1, False),
        ],
    )


def test_missing_snapshot_days(run):
    folders = table(
        "folder", "pp_20250602_x", "pp_20250605_x", "pp_202506031_x", "pp_20250631_x"
    )
    unlisted = table("folder", "pp_20250606_x", source_group="unlisted")
    groups = table("source_group raw_dir", ("g", "d"), ("silent", "e"))
    assert_rows_equal(
        run(audits.missing_snapshot_days, products=folders + unlisted, groups=groups),
        [
            ("rank", "g", day(3), day(4), 2),
            ("rank", "g", day(6), day(6), 1),
            ("rank", "silent", day(2), day(6), 5),
        ],
    )


def test_rating_share_check(run):
    rows = [
        (50, 50, 4.75),
        (50, 50, 4.8),
        (98, 0, 5.0),
        (97, 0, 5.0),
        (101, -1, None),
        (0, 0, 9.0),
    ]
    products = table(
        "pctof5 pctof4 avgreview", *rows, (None, 9, 1.0), pctof3=0, pctof2=0, pctof1=0
    )
    result = run(audits.rating_share_check, products=products)
    assert_rows_equal(result, [("rank", "g", 7, 5, 1, 1, 1, 1)])


def test_price_history_versions(run):
    rows = [
        (at(2), 100),
        (at(2), 120),
        (at(12), 100),
        (at(13), 0),
        (INVALID_TIMESTAMP, 5),
        (at(14), 80),
    ]
    products = table("createdat saleprice", *rows, (at(14, 10), 100))
    assert_rows_equal(
        run(reports.price_history_versions, products=products).drop(
            "feed", "goodsname"
        ),
        [
            (1, 100, make_timestamp(2), make_timestamp(14), 2),
            (2, 80, make_timestamp(14), make_timestamp(14, 10), 1),
            (3, 100, make_timestamp(14, 10), None, 1),
        ],
    )


def test_daily_price_panel(run):
    products = table(
        "createdat saleprice", (at(2), 50), (at(2, 10), 60), (at(3), 90), (at(9), 95)
    )
    forward_filled = [
        (day(day_of_month), 90, day_of_month - 3, 50) for day_of_month in range(3, 9)
    ]
    assert_rows_equal(
        run(reports.daily_price_panel, products=products).drop("goodsname"),
        [(day(2), 50, 0, 50), *forward_filled, (day(9), 95, 0, 90)],
    )


def test_category_price_rollup(run):
    rows = [
        (None, at(2), 10, 20),
        ("", at(2), 20, 20),
        ("", at(3), 90, 0),
        ("", at(3), 0, 9),
    ]
    products = table("category createdat saleprice originalprice", *rows)
    total = (3, 1, 40.0, 20.0, 1, 0.5)
    assert_rows_equal(
        run(reports.category_price_rollup, products=products),
        [
            (3, "rank", "", day(2), 2, 1, 15.0, 15.0, 1, 0.5),
            (3, "rank", "", day(3), 1, 1, 90.0, 90.0, 0, None),
            (2, "rank", "", None, *total),
            (1, "rank", None, None, *total),
            (0, None, None, None, *total),
        ],
    )


def test_unit_price_leaders(run):
    rows = [("b", at(2), 1, 9.0), ("b", at(3), 50, 50.0), ("b", at(3), 50, 100.0)]
    rows += [
        ("b", at(3), 60, 900.0),
        ("B", at(2), 25, 50.0),
        ("no size", at(2), 1, None),
    ]
    rows += [(f"n{n}", at(2), 100 + n, 100.0) for n in range(9)]
    products = table("goodsname createdat saleprice capacity", *rows, category="c")
    higher_priced = [(n + 3, f"n{n}", 100 + n, 100.0, 100.0 + n) for n in range(8)]
    products += table("capacity", 9.0, category="")
    result = run(reports.unit_price_leaders, products=products)
    assert_rows_equal(
        result.drop("category"),
        [(1, "B", 25, 50.0, 50.0), (2, "b", 50, 100.0, 50.0), *higher_priced],
    )


def test_inflated_discounts(run):
    rows = [("a", at(2), 80, 80), ("a", at(3), 100, 150), ("a", at(3), 100, 200)]
    rows += [("gap", at(2), 80, 80), ("gap", at(4), 70, 200)]
    rows += [("honest", at(2), 80, 80), ("honest", at(3), 40, 80)]
    rows += [("ongoing", at(2), 70, 80), ("ongoing", at(3), 70, 90)]
    products = table("goodsname createdat saleprice originalprice", *rows)
    result = run(reports.inflated_discounts, products=products)
    assert_rows_equal(result, [("a", day(3), 80, 100, 200, 0.5, -0.25)])


def test_category_price_index(run):
    rows = [("a", at(2), 10), ("b", at(2), 10), ("a", at(5), 40), ("a", at(5), 99)]
    rows += [("b", at(5), 10), ("c", at(6), 7), ("a", at(7), 1), ("c", at(7), 21)]
    products = table("goodsname createdat saleprice", *rows)
    result = run(reports.category_price_index, products=products)
    assert_rows_equal(
        result.drop("source_group"),
        [
            (day(2), 0, 1.0, 100.0),
            (day(5), 2, 2.0, 200.0),
            (day(6), 0, 1.0, 200.0),
            (day(7), 1, 3.0, 600.0),
        ],
    )


def test_brand_listing_latest_rank(run):
    rows = [
        (at(3), 5, "z"),
        (at(3), 5, "y"),
        (at(3), 6, "x"),
        (at(3, 8), 1, "x"),
        (at(4), 0, "x"),
    ]
    listings = table("createdat", at(2), at(3), at(3), at(5), at(5, 10), feed="pb")
    products = table("createdat rank source_group", *rows) + listings
    matched = (make_timestamp(3), 5, "y")
    unmatched = (None, None, None)
    assert_rows_equal(
        run(reports.brand_listing_latest_rank, products=products).drop("goodsname"),
        [
            (make_timestamp(2), *unmatched),
            (make_timestamp(3), *matched),
            (make_timestamp(5), *matched),
            (make_timestamp(5, 10), *unmatched),
        ],
    )


def test_daily_rank_movers(run):
    rank_changes = {
        "a": (9, 2),
        "c": (8, 1),
        "b": (8, 1),
        "d": (7, 6),
        "e": (6, 5),
        "f": (5, 4),
    }
    rank_changes |= {"same": (3, 3), "fell": (1, 9)}
    rows = [
        (name, at(2 + n), rank)
        for name, ranks in rank_changes.items()
        for n, rank in enumerate(ranks)
    ]
    products = table(
        "goodsname createdat rank", *rows, ("fell", at(3, 10), 4), ("a", at(5), 50)
    )
    risers = [
        (1, "b", 8, 1, 7),
        (2, "c", 8, 1, 7),
        (3, "a", 9, 2, 7),
        (4, "f", 5, 4, 1),
    ]
    assert_rows_equal(
        run(reports.daily_rank_movers, products=products).drop("source_group", "day"),
        [("up", *row) for row in [*risers, (5, "e", 6, 5, 1)]]
        + [("down", 1, "fell", 1, 4, 3)],
    )


def test_top_ten_streaks(run):
    rows = [(at(2), 10), (at(4), 9), (at(5), 3), (at(5, 10), 4), (at(6), 11)]
    rows += [(at(7), 5), (at(8), 5)]
    result = run(
        reports.top_ten_streaks, products=table("createdat rank", *rows, (at(3), 0))
    )
    assert_rows_equal(result, [("g", "a", 5, 3, 3, 2, day(4))])


def test_private_brand_share(run):
    rows = [
        ("a", 12, 0, 30),
        ("a", 10, 2, 0),
        ("b", 11, 1, 50),
        ("c", 1, 0, 0),
        ("d", 2, 0, -5),
    ]
    products = table("goodsname rank ispb saleprice", *rows, ("unranked", 0, 1, 9))
    result = run(reports.private_brand_share, products=products)
    assert_rows_equal(result, [("g", day(2), 4, 2, 0.5, 1, 40.0, None)])


def test_brand_concentration(run):
    rows = [(" x ", at(2)), ("x", at(2, 10)), ("x", at(8)), ("X", at(3)), ("X", at(4))]
    products = table(
        "brandname createdat", *rows, (" ", at(2)), (None, at(2)), ("y", at(9))
    )
    assert_rows_equal(
        run(reports.brand_concentration, products=products),
        [("g", day(2), 4, 2, 0.5, "X", 0.5), ("g", day(9), 1, 1, 1.0, "y", 1.0)],
    )


def test_ranking_retention(run):
    rows = [("g", "a", at(2)), ("g", "b", at(2)), ("g", "a", at(4)), ("h", "a", at(5))]
    products = table("source_group goodsname createdat", *rows)
    result = run(reports.ranking_retention, products=products)
    cohort_rows = [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5), (3, 2, 0, 0.0)]
    assert_rows_equal(
        result,
        [*(("g", day(2), *row) for row in cohort_rows), ("h", day(5), 0, 1, 1, 1.0)],
    )


def test_promotion_spells(run):
    rows = [("sale", at(2)), (" sale", at(2)), ("sale", at(3)), ("sale", at(3, 10))]
    rows += [("sale", at(5)), ("Sale", at(4)), (" ", at(2)), ("sale", None)]
    flags = table("flagname createdat", *rows)
    assert_rows_equal(
        run(reports.promotion_spells, flags=flags).drop("goodsname"),
        [
            ("sale", day(2), day(3), 2, 3),
            ("sale", day(5), day(5), 1, 1),
            ("Sale", day(4), day(4), 1, 1),
        ],
    )


def test_flag_effect_on_rank(run):
    rows = [("a", at(2), 2), ("a", at(2, 10), 9), ("a", at(3), 4), ("a", at(4), 11)]
    rows += [("b", at(2), 5), ("b", at(3), 5), ("always", at(2), 1)]
    flagged_rows = [("a", at(2, 23)), ("a", at(3)), ("b", at(2)), ("always", at(2))]
    flags = table("goodsname createdat", *flagged_rows, flagname="sale")
    flags += table("createdat", at(4), flagname="sale", feed="pb")
    products = table("goodsname createdat rank", *rows)
    result = run(reports.flag_effect_on_rank, products=products, flags=flags)
    assert_rows_equal(result, [("sale", 2, 4.0, 8.0, 1)])


def test_flag_pairs(run):
    rows = [
        ("1", "a"),
        ("1", "a "),
        ("1", "B"),
        ("2", "a"),
        ("3", "c"),
        ("4", "c"),
        ("5", ""),
    ]
    flags = table("goodsname flagname", *rows) + table("flagname", "a", feed="pb")
    assert_rows_equal(
        run(reports.flag_pairs, flags=flags), [("rank", "B", "a", 1, 1, 2, 2.0)]
    )


def test_name_tag_usage(run):
    names = [
        ("[NEW] x [ new ]", "p"),
        ("[New][]", "q"),
        ("[a[b]c] [É] [x\ny]", "p"),
        (None, "p"),
    ]
    assert_rows_equal(
        run(
            reports.name_tag_usage, rankings=table("goodsname source_path", *names)
        ).drop("feed"),
        [("new", 2, 2, 0.5), ("a[b", 1, 1, 0.25), ("É", 1, 1, 0.25)],
    )


def test_review_growth(run):
    rows = [
        (at(2), 10),
        (at(2, 10), 30),
        (at(3), 0),
        (at(4), 20),
        (at(5), 20),
        (at(6), 24),
    ]
    products = table("createdat numofreviews", *rows, (at(7), None))
    single_day_rows = table("numofreviews", 5, 6, goodsname="one day")
    result = run(reports.review_growth, products=products + single_day_rows)
    assert_rows_equal(result, [("a", day(2), day(6), 30, 24, -1.5, 1)])


def test_review_gauge_profile(run):
    rows = [("a", at(2), "old", 99), ("a", at(3), "y", 60), ("a", at(3), "x", 60)]
    rows += [("a", at(3), "w", 50), ("a", at(4), "over", 101), ("b", at(2), "x", 0)]
    rows += [("c", at(2), "y", 100), ("d", at(2), "y", 50), ("e", at(2), "", 5)]
    reviews = table("goodsname createdat value gauge", *rows, type="t")
    assert_rows_equal(
        run(reports.review_gauge_profile, reviews=reviews),
        [("", "t", "x", 2, 30.0, 0.5), ("", "t", "y", 2, 75.0, 0.5)],
    )


def test_daily_listing_changes(run):
    rows = [
        ("gone", at(2), 5),
        ("new", at(5), 0),
        ("dearer", at(2), 5),
        ("dearer", at(5), 7),
    ]
    rows += [("dearer", at(5), 0), ("unknown", at(2), 5), ("unknown", at(5), 0)]
    products = table("goodsname createdat saleprice", *rows, feed="pb") + table(
        "createdat", at(3)
    )
    assert_rows_equal(
        run(reports.daily_listing_changes, products=products).drop("source_group"),
        [
            (day(5), "gone", "removed", day(2), 5, None),
            (day(5), "new", "added", day(2), None, None),
            (day(5), "dearer", "repriced", day(2), 5, 7),
        ],
    )


def test_soldout_spells(run):
    rows = [
        (at(2), 1),
        (at(10), 2),
        (at(10, 12), 1),
        (at(10, 12), 0),
        (at(11), 1),
        (at(11), 1),
    ]
    assert_rows_equal(
        run(reports.soldout_spells, products=table("createdat issoldout", *rows)),
        [
            ("a", make_timestamp(2), make_timestamp(10, 12), 2, 195.0),
            ("a", make_timestamp(11), None, 1, None),
        ],
    )


def test_product_identity_groups(run):
    rankings = table(
        "goodsname link", ("[x] c", "1"), ("b", "1"), ("d", ""), ("[x]", "2")
    )
    brands = table("goodsname link", ("b", "2"), ("B", "2"), ("e", ""), ("e", None))
    assert_rows_equal(
        run(reports.product_identity_groups, rankings=rankings, brands=brands),
        [*((name, "B", 3, 2) for name in "Bbc"), ("d", "d", 1, 0), ("e", "e", 1, 0)],
    )


def test_ingredient_usage(run):
    rows = [("g", "a", at(2), "old"), ("g", "a", at(3), "z"), ("g", "a", at(4), "")]
    rows += [
        ("g", "b", at(2), "x"),
        ("h", "c", at(2), "y"),
        ("h", "blank", at(2), " ,"),
    ]
    products = table("source_group goodsname createdat ingredients", *rows)
    brands = [("a", "x, y,x"), ("d", "x")]
    products += table("goodsname ingredients", *brands, feed="pb", createdat=at(3))
    assert_rows_equal(
        run(reports.ingredient_usage, products=products),
        [("g", "x", 2, 1.0, 1.5), ("g", "y", 1, 0.5, 0.75), ("h", "y", 1, 1.0, 1.5)],
    )


def test_frequent_ingredient_sets(run):
    ingredient_lists = ["c,a, b"] * 5 + ["a,d"] * 4 + ["b,a,a", " , "]
    products = table(
        "goodsname ingredients",
        *((str(n), text) for n, text in enumerate(ingredient_lists)),
    )
    assert_rows_equal(
        run(reports.frequent_ingredient_sets, products=products),
        [
            ("a,b", 2, 6, 0.6),
            ("a,c", 2, 5, 0.5),
            ("b,c", 2, 5, 0.5),
            ("a,b,c", 3, 5, 0.5),
        ],
    )


def test_fair_price_model(run):
    rows = [
        ("g", "a", 1.0, 10),
        ("g", "a", 1.0, 99),
        ("g", "b", 100.0, 100),
        ("g", "b", 50.0, 100),
    ]
    rows += [("flat", "a", 5.0, 10), ("flat", "b", 5.0, 40), ("flat", "c", None, 7)]
    products = table("source_group goodsname capacity originalprice", *rows)
    assert_rows_equal(
        run(models.fair_price_model, products=products),
        [
            ("g", "a", 1.0, 10, 0.5, 10.0, 1.0),
            ("g", "b", 100.0, 100, 0.5, 100.0, 1.0),
            ("flat", "a", 5.0, 10, 0.0, 20.0, 0.5),
            ("flat", "b", 5.0, 40, 0.0, 20.0, 2.0),
        ],
    )


def test_add_missing_columns_preview_preserves_existing_ingredients(run):
    brands = table("ingredients ingredient", ("oil", "old"))
    result = run(
        previews.add_missing_columns,
        rankings=table("ingredient", "water"),
        brands=brands,
    )
    assert_rows_equal(
        result.select("feed", "ingredients"), [("rank", "water"), ("pb", "oil")]
    )


def test_profile_input_reports_row_count_partitions_and_schema(spark, odd_dir):
    profiles = {
        row.table_name: row for row in previews.profile_input(spark, odd_dir).collect()
    }
    for table_name, profile in profiles.items():
        assert (
            profile.row_count
            == pq.read_metadata(Path(odd_dir, f"{table_name}.parquet")).num_rows
        )
    snapshot_profile = profiles["snapshot_files"]
    assert (
        len(profiles),
        snapshot_profile.partitions,
        snapshot_profile.column_count,
    ) == (6, 1, 3)
    assert (
        snapshot_profile.columns == "path string, landed_at timestamp_ntz, body string"
    )
